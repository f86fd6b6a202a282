"""Personal data in texts: emails, ip addresses, payment cards and phone numbers.

Strict patterns with their checks give the base spans. Wide generators then propose overlapping spans
that merely look like personal data. Boosted trees, which see the form and surroundings of a span but
not the checks, learn from the base spans of a sample what such data looks like; a span is added where
their probability passes a threshold that was right often enough on texts held back.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.boosted_trees import BoostedTrees
from pitlane.llm.tables import hash_fraction, read, small_batches, whole_text
from pitlane.session import cut_lineage

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No digit may stand before an address; the pattern would have begun there. Runs are never given back.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Wide generators: runs of digit groups, words around an at sign, and spelt-out addresses.
DIGIT_GROUPS = re.compile(r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
SPELT = re.compile(r"(?<!\w)[\w.]{1,64}+ ?[(\[]at[)\]] ?\w{1,64}+(?: ?[(\[]dot[)\]] ?\w{1,64}+)++")
#: Ways to spell out the at sign and the dots of an address.
SPELLINGS = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "[dot]"))
ENDING = re.compile(r"[^\W\d_]+(?=[^\w]*$)")
WORDS = re.compile(r"[^\W\d_]+")
LEAST_DIGITS = 7
HINTS = re.compile(r"(?i)(?:mail|contact)|(?:tel|phone|call|mobile)|(?:card|visa|credit)|(?:ip|host|server)")
TRAINING_TEXTS = 8_000
#: As many texts more for each kind, chosen among those that hold a base span of it.
KIND_TEXTS = 2_000
PRECISION = 0.98
#: Fewer spans of a kind than this on the texts held back set no threshold.
LEAST_PROOF = 20
SEED = 42
#: Numbers that describe a proposed span.
FEATURES = 18


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with the longest local part before it and a domain after it, from left to right."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Kind, start and end (exclusive) of all strict matches, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[tuple[int, int]]:
    """Overlapping spans that could be personal data: whole runs, and runs without their first group."""
    found = [m.span() for m in SPELT.finditer(text)] if "at" in text else []
    if DIGIT.search(text):
        for match in DIGIT_GROUPS.finditer(text):
            if match.end() - match.start() >= LEAST_DIGITS and len(DIGIT.findall(match[0])) >= LEAST_DIGITS:
                found.append(match.span())
                rest = re.search(r"[0-9][ ).-]+(?=[(0-9])", match[0])
                if rest and len(DIGIT.findall(match[0], rest.end())) >= LEAST_DIGITS:
                    found.append((match.start() + rest.end(), match.end()))
    return found + list(emails(text))


def free_spans(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """The proposals that overlap no base span, and the digit runs that base spans leave of the others."""
    found = set()
    for start, end in proposed_spans(text):
        taken = sorted((s, e) for _, s, e in base if start < e and s < end)
        if not taken:
            found.add((start, end))
            continue
        for s, e in [*taken, (end, end)]:
            found |= {m.span() for m in DIGIT_GROUPS.finditer(text, start, max(start, s)) if len(DIGIT.findall(m[0])) >= LEAST_DIGITS}
            start = max(start, e)
    return sorted(found)


def features(text: str, start: int, end: int) -> list[int]:
    """Form of a span and what stands around it, as small numbers."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    hint = list(HINTS.finditer(before))
    signs = [span.count(c) for c in "@+(-. "]
    around = [(0 if not c else 1 if c.isspace() else 2 if c.isalnum() else 3) for c in (before[-1:], after)]
    letters = sum(map(str.isalpha, span))
    ending = ENDING.search(span)
    name = ending[0].lower() if ending else ""
    # Two small numbers tell most endings apart: the trees see no more than 32 levels of each.
    code = zlib.crc32(name.encode()) if name else 0
    return [len(name), code % 31, code // 31 % 31, letters, sum(groups), len(groups), groups[0], groups[-1], max(groups), *signs, *around, 1 + len(hint[-1][0]) if hint else 0]


def examples(text: str) -> Iterator[tuple[int, int, str, list[int]]]:
    """Start, end, kind (empty for none) and features of the spans to learn from.

    The strict pattern finds every address with an at sign, so trees are needed for spelt-out ones alone.
    No check tells which of those are real: they teach nothing themselves, and each strict address is
    learned as it would look spelt out, with some more digits, since a table's addresses may all have few.
    Ordinary words near it, put together in the same way, show what is no address.
    """
    base = base_spans(text)
    for start, end in proposed_spans(text):
        span = text[start:end]
        if "@" in span:
            at, dot = SPELLINGS[start % len(SPELLINGS)]
            local, domain = span.split("@")
            digits = "7" * (start % 13)
            before = text[max(0, start - 24) : start]
            words = WORDS.findall(text, end, end + 200)[-3:]
            for kind, spelt in (("email", local + digits + at + domain.replace(".", dot)), ("", words[0] + digits + at + words[1] + dot + words[2] if len(words) == 3 else "")):
                rewritten = before + spelt + text[end : end + 1]
                match = SPELT.search(rewritten, len(before))
                if match:
                    yield start, end, kind, features(rewritten, *match.span())
        elif not SPELT.fullmatch(span):
            kind = next((k for k, s, e in base if 2 * (min(e, end) - max(s, start)) > max(e - s, end - start)), "")
            yield start, end, kind, features(text, start, end)


class SpanModel:
    """Boosted trees for each kind, with the probability from which a proposed span is taken.

    ``texts`` numbers the text of each example from 0. Every third text is held back to set the thresholds.
    """

    def __init__(self, x: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> None:
        held = texts % 3 == 0
        self.trees: dict[str, tuple[BoostedTrees, float]] = {}
        for kind in KINDS:
            is_kind = kinds == kind
            if is_kind[held].sum() < LEAST_PROOF or is_kind[~held].sum() < LEAST_PROOF:
                continue
            trees = BoostedTrees(x[~held], is_kind[~held].astype(float))
            sure = trees.probabilities(x[held])
            order = np.argsort(-sure, kind="stable")
            right = np.cumsum(is_kind[held][order]) / np.arange(1, len(order) + 1)
            last = np.append(sure[order][1:] < sure[order][:-1], True)  # equal probabilities stand or fall together
            good = np.flatnonzero(last & (right >= PRECISION) & (np.arange(len(order)) + 1 >= LEAST_PROOF))
            if len(good):
                # Half way to the next lower probability: both sides of that gap are equally unproven.
                border = np.append(sure[order], 0.0)[good[-1] : good[-1] + 2].mean()
                self.trees[kind] = trees, max(0.5, float(border))

    def spans(self, text: str) -> list[Span]:
        """The base spans and those the trees add, by kind, then start; added ones overlap no other."""
        base = base_spans(text)
        places = free_spans(text, base) if self.trees else []
        if not places:
            return base
        x = np.array([features(text, *p) for p in places])
        sure = [(float(p), kind, *place) for kind, (trees, least) in self.trees.items() for p, place in zip(trees.probabilities(x), places) if p >= least]
        added: list[Span] = []
        for _, kind, start, end in sorted(sure, key=lambda s: (-s[0], s[2], -s[3])):
            if not any(start < e and s < end for _, s, e in added):
                added.append((kind, start, end))
        return sorted(base + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def training_texts(df: DataFrame, most_texts: int, kind_texts: int) -> DataFrame:
    """``doc_id`` and ``text`` of a bounded sample in which kinds that are rare in the table are not rare.

    About ``most_texts`` documents of any content, and for each kind about ``kind_texts`` of all documents
    that hold a base span of it. Repeated rows count once.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            keys, texts = batch.column("key").to_pylist(), batch.column("text").to_pylist()
            found = [(key, kind) for key, text in zip(keys, texts) for kind in sorted({k for k, _, _ in base_spans(text)})]
            yield pa.RecordBatch.from_pydict({"key": [f[0] for f in found], "kind": [f[1] for f in found]}, schema=schema)

    schema = pa.schema([("key", pa.int64()), ("kind", pa.string())])
    texts = df.select("doc_id", whole_text()).withColumn("key", F.xxhash64("doc_id", "text"))
    total = df.count()
    if total <= most_texts:
        return texts.dropDuplicates(["key"]).drop("key")
    place = hash_fraction(F.col("key"), SEED)
    holders = cut_lineage(texts.select("key", "text").mapInArrow(batches, "key bigint, kind string").distinct())
    counts = {row.kind: row["count"] for row in holders.groupBy("kind").count().collect()}
    chosen = F.lit(False)
    for kind, count in counts.items():
        chosen |= (F.col("kind") == kind) & (place < kind_texts / count)
    # At most a few times ``kind_texts`` keys, whatever the size of the table.
    chosen = holders.where(chosen).select("key").distinct().withColumn("chosen", F.lit(True))
    sample = texts.join(F.broadcast(chosen), "key", "left").where(F.col("chosen") | (place < most_texts / total))
    return sample.dropDuplicates(["key"]).select("doc_id", "text")


def learn(df: DataFrame, most_texts: int = TRAINING_TEXTS, kind_texts: int = KIND_TEXTS) -> SpanModel:
    """Learn what personal data looks like from the spans of a bounded sample, see ``training_texts``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                out += [dict(zip(schema.names, (doc_id, *example))) for example in examples(text)]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("x", pa.list_(pa.int32()))])
    found = training_texts(df, most_texts, kind_texts).mapInArrow(batches, "doc_id bigint, start bigint, end bigint, kind string, x array<int>").toPandas()
    found = found.sort_values(["doc_id", "start", "end", "kind"])
    x = np.array(found.x.tolist(), np.int64).reshape(len(found), FEATURES)
    return SpanModel(x, found.kind.to_numpy(), found.doc_id.factorize(use_na_sentinel=False)[0])


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(df: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in every whole text, positions in characters.

    Returns ``doc_id``, the number of base spans of each kind (``n_email`` and so on), ``base_sha256`` of
    the base spans written as kind:start:end, and ``spans``, all spans written so. A missing text counts
    as empty and has no spans.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            out = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text)
                kinds = [kind for kind, _, _ in base]
                digest = hashlib.sha256(span_text(base).encode()).hexdigest()
                out.append((*(kinds.count(k) for k in KINDS), digest, span_text(model.spans(text))))
            columns = [pa.array([r[k] for r in out], pa.int64() if k < len(KINDS) else pa.string()) for k in range(len(KINDS) + 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return df.select("doc_id", whole_text()).mapInArrow(batches, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans go together."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def redact(df: DataFrame, model: SpanModel) -> DataFrame:
    """``df`` with the personal data in ``text`` replaced; a missing text stays missing."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            texts = [t and redacted(t, model.spans(t)) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return df.mapInArrow(batches, df.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """``find_personal_data`` of the documents table."""
    documents = read(spark, data_dir, "documents")
    return find_personal_data(documents, learn(documents))
