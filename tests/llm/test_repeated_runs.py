import re
from random import Random

import numpy as np

from pitlane.llm import repeated_runs as rr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, shortest=12):
    """Every run as (start, length, period), by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = 0
        for k, alike in enumerate(same):
            if not alike:
                if k + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, k + period - start), period)
                start = k + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


def word_lists():
    """Made-up word lists: random ones of few words, periodic ones, and words of Fibonacci and Thue-Morse."""
    rng = Random(2)
    for _ in range(150):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcde") for _ in range(rng.randrange(90))]
        if rng.random() < 0.6:
            piece = rng.choices("abcxyz", k=rng.randrange(1, 30))
            at = rng.randrange(len(words) + 1)
            words[at:at] = (piece * 6)[: rng.randrange(len(piece), 5 * len(piece) + 1)]
        yield words
    old, new = ["a"], ["a", "b"]
    while len(new) < 600:
        old, new = new, new + old
    yield new
    yield [str(bin(k).count("1") % 2) for k in range(700)]
    yield ["same"] * 500


def test_runs_equal_trying_all_periods(spark):
    lists = list(word_lists())
    df = spark.createDataFrame([(k, " ".join(words), "x") for k, words in enumerate(lists)], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in rr.repeated_runs(df.repartition(3)).collect()}
    for k, words in enumerate(lists):
        runs = all_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs, words
        assert found[k].collapsed == collapsed(words, runs)


def test_other_shortest_lengths():
    rng = np.random.default_rng(1)
    for shortest in (1, 2, 5, 30):
        for _ in range(60):
            words = rng.integers(0, 3, rng.integers(0, 120))
            assert [(s, e - s, p) for s, e, p in rr.find_runs(words, len(words), shortest)] == all_runs(words.tolist(), shortest)


def test_digests_of_odd_rows(spark, odd_documents):
    rows = {r.doc_id: r for r in rr.run_digests(odd_documents).collect()}
    texts = {r.doc_id: WORD.findall(r.text or "") for r in odd_documents.collect()}
    assert rr.run_digests(odd_documents).count() == odd_documents.count()
    assert (rows[0].n_runs, rows[0].start, rows[0].exponent_milli) == (0, None, None)
    assert tuple(rows[9])[1:6] == (1, 0, 20_000, 1, 20_000_000)
    for doc_id, row in rows.items():
        if doc_id != 9:
            assert row.n_runs == len(all_runs(texts[doc_id]))
    assert rr.run_digests(odd_documents.limit(0)).collect() == []


def test_one_very_long_text_of_one_word():
    assert rr.find_runs(np.zeros(300_000, int), 300_000).tolist() == [[0, 300_000, 1]]
