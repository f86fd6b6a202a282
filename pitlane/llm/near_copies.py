"""Near copies among documents: a Jaccard join on word shingles by chosen paths.

Every distinct shingle set has a sketch of 64 minimum hashes, so that two sets agree in a place of the
sketch with the probability of their similarity. A run splits the sets by one place; buckets that are
still large are split again by places that depend on the bucket, as long as that saves comparisons. Small
buckets are compared whole, others in parts. Runs repeat until a pair at the threshold is met with the
wanted probability. Exact copies are joined before, and pairs are confirmed on their shingles, in the
first bucket they share, so each counts once.

Large groups of texts that are almost the same would still have to be compared pair by pair. But Jaccard
distance is a metric: two sets whose distances to a third add up to no more than the threshold's are linked.
So sets of large buckets are measured against one centre, and such pairs are only counted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitlane.llm.components import components
from pitlane.llm.shingles import ShingleHasher, mixed
from pitlane.llm.tables import light_batches, read, small_batches, sorted_groups, whole_text
from pitlane.session import cut_lineage

SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64
#: A sketch may miss a pair's similarity by so much: four standard deviations at the threshold.
SLACK = 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / PLACES)
BUCKET_ROWS = 1000
BRANCHES = 3
DEPTH = 8
#: Distances to a centre are in thousandths, rounded up. Two that add up to so many prove a link.
PROOF = round(1000 * (1 - SIMILARITY))
FAR = 1000
#: Ids of documents or sets to look up are sent to every task if they are no more than this.
SENT_IDS = 500_000


def _key(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketch(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The upper half of the smallest hash for each seed."""
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 1024):
        lowest = np.minimum(lowest, (hashes[None, start : start + 1024] * seeds[:, None]).min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(df: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal shingle sets) and ``sketch`` of every whole text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seeds = ShingleHasher(), mixed(np.arange(PLACES, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
        for batch in small_batches(rows):
            sets = [hasher.hashes(t) for t in batch.column("text").to_pylist()]
            found = [_sketch(s, seeds) if len(s) else np.empty(0, np.int32) for s in sets]
            columns = [batch.column("doc_id"), pa.array(map(_key, sets), pa.binary()), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "sketch"])

    return df.select("doc_id", whole_text()).mapInArrow(batches, "doc_id bigint, key binary, sketch array<int>")


def _by(sketch: str, place: Column, *path: Column) -> Column:
    return F.xxhash64(*path, place, F.get(sketch, place))


def _shared(level: DataFrame) -> DataFrame:
    """The rows whose ``path`` another row has too, with the ``count`` of its rows."""
    return cut_lineage(level.join(level.groupBy("path").count().where("count > 1"), "path"))


def first_buckets(sets: DataFrame) -> DataFrame:
    """``key``, ``path`` and ``count`` of the bucket that a set falls into in each run."""
    runs = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY))
    starts = F.array(*(_by("sketch", F.lit(run), F.lit(run)) for run in range(runs)))
    return _shared(sets.select("key", F.explode(starts).alias("path")))


def _of_buckets(sets: DataFrame, level: DataFrame) -> DataFrame:
    """The sets in some buckets, stored, so that the sketches of all others stay where they are."""
    keys = cut_lineage(level.select("key").distinct())
    return cut_lineage(sets.join(F.broadcast(keys) if keys.count() <= SENT_IDS else keys, "key", "left_semi"))


def buckets(sets: DataFrame, level: DataFrame, centres: DataFrame) -> DataFrame:
    """``key`` and ``path`` of every bucket with at least two sets; none holds over ``BUCKET_ROWS`` rows.

    ``level`` has the first buckets, ``centres`` what ``near_centres`` returns. A split that leaves more pairs to compare than the bucket has does not
    pay, as when most of its sets are alike. Such a bucket is cut into chunks that meet two by two. ``home``
    is the bucket that was cut, or the bucket itself; ``within`` tells whether a set meets those of its own
    ``chunk`` here.
    """
    done = []
    for depth in range(DEPTH + 1):
        level = _shared(level) if depth else level
        small = level.where(F.col("count") <= BUCKET_ROWS)
        done.append(small.select("key", "path", F.col("path").alias("home"), F.lit(0).cast("long").alias("chunk"), F.lit(True).alias("within")))
        large = level.where(F.col("count") > BUCKET_ROWS).withColumnRenamed("path", "parent")
        if large.isEmpty():
            break
        sets = _of_buckets(sets, large)
        places = [F.pmod(F.xxhash64("parent", F.lit(branch)), F.lit(PLACES)).cast("int") for branch in range(BRANCHES)]
        children = F.array_distinct(F.array(*(_by("sketch", place, F.col("parent")) for place in places)))
        children = large.join(sets.select("key", "sketch"), "key").select("key", "parent", "count", F.explode(children).alias("path"))
        pairs = children.groupBy("parent", "count", "path").agg(F.count("*").alias("own")).groupBy("parent", "count").agg(F.sum(F.col("own") * F.col("own")).alias("pairs"))
        pays = (F.col("pairs") < F.col("count") * F.col("count")) & F.lit(depth < DEPTH)
        pays = cut_lineage(pairs.select("parent", pays.alias("pays")))
        done.append(_chunks(large.join(pays.where("not pays"), "parent").join(centres, "key", "left")))
        level = children.join(pays.where("pays"), "parent").select("key", "path")
    return reduce(DataFrame.union, done)


def _chunks(large: DataFrame) -> DataFrame:
    """Buckets for every two of the chunks that a large bucket's sets are dealt to.

    The sets closest to the bucket's commonest centre are its core. They are all linked with each other, so
    chunks of the core meet only those of the rest.
    """
    chunks = lambda rows: F.ceil(rows * 2 / BUCKET_ROWS)
    large = large.withColumn("tight", F.when(F.col("apart") <= PROOF // 2, F.col("centre")))
    sizes = large.groupBy("parent", "tight").agg(F.count("*").alias("rows")).groupBy("parent").agg(
        F.max(F.when(F.col("tight").isNotNull(), F.struct("rows", "tight"))).alias("core"), F.sum("rows").alias("rows")
    )
    core_rows = F.coalesce("core.rows", F.lit(0))
    sizes = sizes.select("parent", F.col("core.tight").alias("core"), chunks(core_rows).alias("cores"), chunks(F.col("rows") - core_rows).alias("others"))
    rows = large.join(sizes.where("others > 0"), "parent").withColumn("in_core", F.coalesce(F.col("tight") == F.col("core"), F.lit(False)))
    deal = lambda parts: F.pmod(F.xxhash64("key"), F.greatest(parts, F.lit(1)))
    own = F.when(F.col("in_core"), deal(F.col("cores"))).otherwise(F.col("cores") + deal(F.col("others")))
    every = F.col("cores") + F.col("others")
    met = F.sequence(F.when(F.col("in_core"), F.col("cores")).otherwise(F.lit(0)), every - 1)
    rows = rows.withColumn("chunk", own).withColumn("other", F.explode(met)).where("chunk <> other")
    path = F.xxhash64("parent", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("path")
    within = ~F.col("in_core") & (F.col("other") == F.pmod(F.col("chunk") + 1, every))
    return rows.select("key", path, F.col("parent").alias("home"), "chunk", within.alias("within"))


def with_shingles(df: DataFrame, wanted: DataFrame, then: Callable | None = None, schema: str | None = None) -> DataFrame:
    """Adds ``shingles`` to rows that name a set by its ``key`` and a document ``doc`` that has it.

    Each document's text is split once. Documents that nobody asks for are left out before the texts move,
    if the ids are few enough to send. A row comes back once for each document with its id and set.

    ``then`` turns the Arrow batches of these rows into others, of ``schema``, in the same worker: as a step
    of its own it would need a second worker for each task, and workers keep their memory for later steps.
    """
    wanted = cut_lineage(wanted)
    texts, same = df.select("doc_id", whole_text()), F.col("doc_id").eqNullSafe(F.col("doc"))
    if wanted.count() <= SENT_IDS:
        texts = texts.join(F.broadcast(wanted.select("doc").distinct()), same, "left_semi")
    columns = [c for c in wanted.columns if c != "doc"]
    own_schema = wanted.select(*columns, F.lit(b"").alias("shingles")).schema
    arrow_schema = to_arrow_schema(own_schema)

    def answers(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hasher = ShingleHasher()
        for batch in small_batches(rows):
            for text, asked in zip(batch.column("text"), batch.column("asked")):
                hashes = hasher.hashes(text.as_py())
                key, shingles = _key(hashes), hashes.tobytes()
                for row in asked.as_py():
                    if row["key"] == key:  # another row may have the same doc_id
                        yield row | {"shingles": shingles}

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = light_batches(answers(rows), "shingles", arrow_schema)  # a text may be asked for by many buckets
        return then(found) if then else found

    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("asked"))
    return texts.join(asked, same).select("text", "asked").mapInArrow(batches, schema or own_schema)


def _distances(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(rows):
        apart = []
        for a, b in zip(batch.column("shingles").to_pylist(), batch.column("centre_shingles").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            every = len(a) + len(b) - both
            apart.append(-(-1000 * (every - both) // every))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("centre"), pa.array(apart, pa.int64())], ["key", "centre", "apart"])


def distances(df: DataFrame, members: DataFrame) -> DataFrame:
    """``key``, ``centre`` and ``apart`` of sets that come with the shingles of their centre."""
    return with_shingles(df, members, _distances, "key binary, centre binary, apart bigint")


def near_centres(df: DataFrame, sets: DataFrame, level: DataFrame) -> DataFrame:
    """``key``, ``centre`` and ``apart``: how far sets of large buckets are from another set, their centre.

    Sets that share large buckets mostly share the smallest key in them, which serves as their centre. Any
    choice gives the same links; a good one saves comparisons. Sets whose sketch is far from their centre's
    are left out.
    """
    large = level.where(F.col("count") > BUCKET_ROWS)
    if large.isEmpty():
        return df.sparkSession.createDataFrame([], "key binary, centre binary, apart bigint")
    lowest = large.groupBy("path").agg(F.min("key").alias("centre"))
    members = large.join(lowest, "path").groupBy("key").agg(F.min("centre").alias("centre"))
    members = cut_lineage(_of_buckets(sets, large).select("doc", "key", "sketch").join(members, "key"))
    centres = members.select("doc", "key", "sketch").join(members.select(F.col("centre").alias("key")).distinct(), "key")
    known = with_shingles(df, centres.select("doc", "key")).dropDuplicates(["key"]).withColumnRenamed("shingles", "centre_shingles")
    centres = centres.select("key", F.col("sketch").alias("centre_sketch")).join(known, "key").withColumnRenamed("key", "centre")
    same = F.size(F.filter(F.zip_with("sketch", "centre_sketch", lambda a, b: a == b), lambda x: x))
    members = members.join(centres, "centre").where(same >= PLACES * (SIMILARITY - SLACK)).drop("sketch", "centre_sketch")
    return cut_lineage(distances(df, members).dropDuplicates(["key"]))


def proven_links(sets: DataFrame, centres: DataFrame) -> DataFrame:
    """``key``, ``links`` and ``root`` of the sets that their distance to a centre links with others.

    ``links`` counts the documents of all sets that are so close to the same centre that the link is proven.
    """
    near = centres.where(F.col("apart") <= PROOF).join(sets.select("key", "copies"), "key")
    sizes = near.groupBy("centre", "apart").agg(F.sum("copies").alias("copies"))  # up to 201 rows a centre
    every = F.collect_list(F.struct("apart", "copies")).over(Window.partitionBy("centre"))
    add = lambda total, x: total + F.when(x.apart + F.col("apart") <= PROOF, x.copies).otherwise(0)
    sizes = sizes.withColumn("every", every).select("centre", "apart", F.aggregate("every", F.lit(0).cast("long"), add).alias("linked"))
    own = F.when(F.col("apart") * 2 <= PROOF, F.col("copies")).otherwise(0)
    return near.join(sizes, ["centre", "apart"]).select("key", (F.col("linked") - own).alias("links"), F.col("centre").alias("root"))


def overlaps(values: np.ndarray, owners: np.ndarray, rows: int, width: int = 4096) -> np.ndarray:
    """How many values each two rows share; no row has a value twice."""
    _, number, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    number, owners = np.unique(number[shared], return_inverse=True)[1], owners[shared]
    total = np.zeros((rows, rows), np.float32)
    for start in range(0, number.max(initial=-1) + 1, width):
        here = (number >= start) & (number < start + width)
        held = np.zeros((rows, min(width, int(number.max()) + 1 - start)), np.float32)
        held[owners[here], number[here] - start] = 1
        total += held @ held.T
    return total


def _open_pairs(rows: pa.Table) -> np.ndarray:
    """Which two rows of a bucket are to be compared in it.

    Not those that share a home with a smaller number, that meet in another bucket of this home, or whose
    link their distances to a centre prove.
    """
    home, homes = rows.column("home")[0].as_py(), rows.column("homes").combine_chunks()
    values, owners = homes.flatten().to_numpy(), np.repeat(np.arange(len(rows)), homes.value_lengths().to_numpy())
    met = overlaps(values[values < home], owners[values < home], len(rows)) > 0
    chunk, within, apart = (rows.column(c).to_numpy() for c in ("chunk", "within", "apart"))
    centre = np.unique(np.array(rows.column("centre").to_pylist(), object), return_inverse=True)[1]
    met |= (chunk[:, None] == chunk) & ~within.astype(bool)[:, None]
    return ~met & ~((centre[:, None] == centre) & (apart[:, None] + apart <= PROOF))


def _alike(sketch: np.ndarray) -> np.ndarray:
    same = np.zeros((len(sketch), len(sketch)), np.int16)
    for start in range(0, PLACES, max(1, 4_000_000 // len(sketch) ** 2)):
        part = sketch[:, start : start + max(1, 4_000_000 // len(sketch) ** 2)]
        same += (part[:, None] == part[None]).sum(axis=2, dtype=np.int16)
    return same / PLACES


def _candidates(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each bucket whose sketch is near another's that they meet there first."""
    for table, cuts in sorted_groups(rows, "path"):
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        keep = np.zeros(len(table), bool)
        for start, end in zip(cuts, [*cuts[1:], len(table)]):
            if end - start > 1:
                near = np.triu(_alike(sketch[start:end]) >= SIMILARITY - SLACK, 1)
                if near.any():
                    near &= _open_pairs(table.slice(start, end - start))
                    keep[start:end] = near.any(axis=0) | near.any(axis=1)
        yield from table.filter(pa.array(keep)).drop_columns(["sketch"]).to_batches()


def _links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of a bucket that has links: how many documents they lead to, and one end of a chain
    that joins it to all sets it is linked with there.
    """
    for table, cuts in sorted_groups(small_batches(rows), "path"):
        keys, copies = table.column("key").to_pylist(), table.column("copies").to_numpy()
        shingles = table.column("shingles")
        out = []
        for start, end in zip(cuts, [*cuts[1:], len(table)]):
            own = np.array(list({keys[i]: i for i in range(start, end)}.values()))  # repeated rows come once each
            n = len(own)
            if n < 2:
                continue
            sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in own.tolist()]
            size = np.array([len(s) for s in sets])
            both = overlaps(np.concatenate(sets), np.repeat(np.arange(n), size), n)
            linked = both >= SIMILARITY * (size[:, None] + size[None] - both) - 1e-3
            np.fill_diagonal(linked, False)
            if linked.any():
                linked &= _open_pairs(table.take(pa.array(own)))
            roots = np.arange(n)
            while True:  # the smallest row that each can reach
                lower = np.minimum(roots, np.where(linked, roots[None], n).min(axis=1))
                if (lower == roots).all():
                    break
                roots = lower
            links = linked @ copies[own]
            out += [(keys[own[i]], int(links[i]), keys[own[roots[i]]]) for i in np.flatnonzero(links)]
        columns = [pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.binary(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "links", "root"])


def near_copies(df: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``df``.

    Documents are linked if the Jaccard similarity of their five-word shingles is 0.8 or more; linked
    documents, directly or through others, share the smallest ``doc_id`` among them as their class.
    ``n_links`` counts the documents that one is linked with. A text of fewer than five words is one
    shingle. Missing, empty and blank texts are copies of each other. Rows that repeat are copies too.
    """
    documents = cut_lineage(sketches(df))
    sets = documents.groupBy("key").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.any_value("sketch").alias("sketch"))
    sets = cut_lineage(sets)
    worded = sets.where(F.size("sketch") > 0)
    first = first_buckets(worded)
    centres = near_centres(df, worded, first)
    places = cut_lineage(buckets(worded, first, centres))
    homes = places.groupBy("key").agg(F.collect_set("home").alias("homes")).join(centres, "key", "left")
    homes = homes.select("key", "homes", F.coalesce("centre", "key").alias("centre"), F.coalesce("apart", F.lit(FAR)).alias("apart"))
    rows = worded.join(homes, "key").join(places, "key").repartition("path").sortWithinPartitions("path")
    found = rows.mapInArrow(_candidates, rows.drop("sketch").schema)
    rows = with_shingles(df, found).repartition("path").sortWithinPartitions("path", "key")
    linked = rows.mapInArrow(_links, "key binary, links bigint, root binary")
    linked = cut_lineage(linked.union(proven_links(worded, centres)))

    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(linked.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    classes = sets.select("key", "doc", "copies").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = classes.groupBy("root").agg(F.min("doc").alias("class_id"))
    classes = classes.join(lowest, "root").join(links, "key", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return documents.select("doc_id", "key").join(classes.select("key", "class_id", n_links.alias("n_links")), "key").drop("key")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``near_copies`` of the documents table."""
    return near_copies(read(spark, data_dir, "documents"))
