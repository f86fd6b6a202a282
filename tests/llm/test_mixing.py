import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlane.llm import mixing


def targets(sizes):
    """Shares by weight; what passes three times a source's size goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full = {s for s in order if not sizes[s]}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_ = sum(weights[s] for s in order if s not in full)
        found = {s: 3 * sizes[s] if s in full else weights[s] * left / open_ for s in order}
        above = {s for s in order if s not in full and found[s] > 3 * sizes[s]}
        if not above:
            return found
        full |= above


def test_a_permutation_meets_every_place_once(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("to")).collect()
        assert sorted(r.to for r in rows) == list(range(size))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, " ".join(["w"] * (k * 37 % 900)), ("c", "a", "b", None, "d")[(k % 40) // 10 if k % 40 else 4]) for k in range(1200)]
    return spark.createDataFrame([*rows, rows[5], (5000, None, "a")], "doc_id bigint, text string, source string")


def test_sources_meet_their_targets(spark, documents):
    rows = mixing.words_taken(documents).collect()
    assert len(rows) == documents.count()
    source = {r.doc_id: r.source for r in documents.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        sizes[source[row.doc_id]] += row["size"]
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
        assert row.taken <= 3 * row["size"]
    want = targets(sizes)
    for name in sizes:
        assert target[name] == pytest.approx(want[name])
        assert abs(taken[name] - want[name]) <= max(0.02 * want[name], mixing.BLOCK_WORDS)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.words_taken(documents.repartition(7)).collect()))


def test_small_sources_come_near_their_targets_too(spark):
    sizes = {"a": 100, "b": 200, "c": 3, "d": 5000, "e": 60_000}
    rows = [(k, " ".join(["w"] * size), source) for k, (source, size) in enumerate(sizes.items())]
    for row in mixing.words_taken(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect():
        want = targets(sizes)[rows[row.doc_id][2]]
        assert row.target == pytest.approx(want) and abs(row.taken - want) <= max(0.04 * want, 1)


def test_the_mix_as_documents_has_the_words_taken(spark, documents):
    taken = Counter()
    for row in mixing.words_taken(documents).collect():
        taken[row.doc_id] += row.taken
    mixed = Counter()
    for row in mixing.mixed_documents(documents).collect():
        mixed[row.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
    assert mixed == +taken


def test_the_mix_as_documents_comes_in_the_order_of_its_slots(spark, documents, tmp_path):
    mixing.mixed_documents(documents).write.parquet(f"{tmp_path}/mixed")
    files = sorted((tmp_path / "mixed").glob("part-*.parquet"))
    written = [(r.source, len(r.text.split())) for f in files for r in spark.read.parquet(str(f)).collect()]
    slots = mixing.mix(documents)[1].orderBy("shard", "slot", "start").collect()
    assert written == [(r.source, r.words) for r in slots]


def test_odd_and_empty_tables(spark, odd_documents):
    assert mixing.words_taken(odd_documents).count() == odd_documents.count()
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.words_taken(odd_documents.limit(0)).collect() == []
    assert mixing.mixed_documents(odd_documents.limit(0)).collect() == []
