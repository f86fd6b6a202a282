"""Fast exact encoding with the tokenizers library, word by word.

A byte-level BPE tokenizer never joins the end of a word with the space after it, so a text can be
cut before every single space and its words encoded apart. Words repeat, so each distinct one is
encoded once and remembered. A text where such a cut could change the result, one with runs of white
space, is encoded whole.
"""

from __future__ import annotations

import os

import numpy as np

#: Characters that some versions of Unicode count as white space and others do not.
UNSURE = "\u180e\u200b\u2060\ufeff"
#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"


def _solid(char: str) -> bool:
    return not char.isspace() and char not in UNSURE


class _Words(dict):
    """Number of each word; 0 marks one that must not be encoded apart.

    ``new`` lists the pieces numbered since it was last emptied: words with the space before them, and
    pieces that stand as they are.
    """

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str | tuple[str]] = []
        self.count = 1

    def __missing__(self, word: str | tuple[str]) -> int:
        if type(word) is tuple:  # a piece as it stands, without a space before it
            self.new.append(word)
        elif word and word == word.strip() and word[0] not in UNSURE and word[-1] not in UNSURE:
            self.new.append(word)
        else:
            self[word] = 0
            return 0
        number = self[word] = self.count
        self.count += 1
        return number


class WordEncoder:
    """Encodes texts to token ids, remembering up to ``most_words`` distinct words between calls."""

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith(SPACE)]] = True
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.words = _Words()
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the new pieces. Words go in as one text, since only their first tokens begin with a space."""
        new, self.words.new = self.words.new, []
        whole = [k for k, piece in enumerate(new) if type(piece) is tuple]
        parts, ends = [self.ids], [self.ends]

        def add(ids: np.ndarray, sizes: np.ndarray) -> None:
            parts.append(ids)
            ends.append(ends[-1][-1] + np.cumsum(sizes))

        start = 0
        for at, ids in zip([*whole, len(new)], [*self._encode([new[k][0] for k in whole]), None]):
            for low in range(start, at, 5_000):
                words = self._encode([" " + " ".join(new[low : min(low + 5_000, at)])])[0]
                add(words, np.diff(np.append(np.flatnonzero(self.spaced[words]), len(words))))
            if ids is not None:
                add(ids, np.array([len(ids)]))
            start = at + 1
        self.ids, self.ends = np.concatenate(parts), np.concatenate(ends)

    def _numbers(self, text: str) -> np.ndarray:
        body = text.rstrip(" \n\r\t")
        words: list = body.split(" ")
        if len(words) > 1 and words[0] and not _solid(words[0][-1]):
            return np.zeros(1, np.int64)
        words[0] = (words[0],)
        if len(body) < len(text):
            if body and not _solid(body[-1]):
                return np.zeros(1, np.int64)
            words.append((text[len(body) :],))
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if self.words.count > self.most_words:
            self._forget()
        numbers = [self._numbers(t) for t in texts]
        for k, found in enumerate(numbers):
            if not found.all():
                numbers[k] = np.array([self.words[(texts[k],)]])
        self._learn()
        if not numbers:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        flat = np.concatenate(numbers)
        starts = self.ends[flat - 1]
        sizes = self.ends[flat] - starts
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        return ids, np.diff(total[np.concatenate([[0], np.cumsum([len(x) for x in numbers])])])


_ENCODERS: dict[tuple[int, int], WordEncoder] = {}


def encoder(tokenizer_json: str, most_words: int = 1_000_000) -> WordEncoder:
    """This process's encoder for a tokenizer; a Python worker keeps it from task to task."""
    key = hash(tokenizer_json), most_words
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json, most_words)
    return _ENCODERS[key]


def text_slices(texts: list[str], chars: int = 4_000_000):
    """Index ranges of texts of about so many characters together, to bound what one step holds."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)
