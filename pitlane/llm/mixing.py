"""Mixing sources to target weights.

Each source's documents form one stream of words, cut into blocks of fixed length, shorter ones for a
source of few words, so that whole blocks come near its target too. An output shard is a
row of slots; every slot gets a source and every source's slots get its blocks, both by pseudorandom
permutations, so the mix needs no sort of the corpus and comes out the same on every run. The counts of
sources in a shard are a multinomial draw under the condition that the totals meet the targets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import read, whole_text
from pitlane.operators.row_order import numbered
from pitlane.session import cut_lineage

#: A word, and a word with the white space after it.
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"^[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WEIGHTS = (5, 2, 1)
MOST_TIMES = 3
BLOCK_WORDS = 256
#: A source too small for so many blocks has shorter ones.
LEAST_BLOCKS = 32
SHARD_BLOCKS = 4096
SEED = 42
ROUNDS = 24
#: Slots that one row of a source is expanded to at a time.
SPAN = 10_000


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size - 1``, one for each key.

    Every round pairs x with (k - x) mod size and swaps the pair or not, by a hash that both share.
    """

    def swapped(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, size, *keys), size) - x, size)
        swap = F.pmod(F.xxhash64(F.greatest(x, other), turn, *keys), F.lit(2)) == 1
        return F.when(swap, other).otherwise(x)

    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, index.cast("long"), swapped)


def placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``first``, the words of the same source before a row, and the source's size, target and block length.

    The running sum has two steps: rows fall into as many hashed groups as each group has rows, so no
    source is summed in one task. What is known of a source reaches its rows through their groups too.
    """
    groups = max(1, math.isqrt(sizes.count()))
    rows = sizes.withColumn("_group", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(groups)))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = rows.groupBy("source", "_group").agg(F.sum("size").alias("size"))
    totals = totals.select("source", "_group", before(Window.partitionBy("source").orderBy("_group")).alias("_before"))
    inside = Window.partitionBy("source", "_group").orderBy("doc_id", "size", "text_hash")
    rows = rows.withColumn("_inside", before(inside)).alias("r")
    totals = totals.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
    totals = totals.select("t.*", "source_size", "target", "length")
    same = F.col("r.source").eqNullSafe(F.col("t.source")) & (F.col("r._group") == F.col("t._group"))
    first = (F.col("_before") + F.col("_inside")).alias("first")
    return rows.join(totals.alias("t"), same).select(*(f"r.{c}" for c in sizes.columns), first, "source_size", "target", "length")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TIMES) -> DataFrame:
    """One row for each source: ``source_size``, its ``target`` words, and the ``length`` and number of its ``blocks``
    and ``slots``.

    Sources in ascending order, a missing one last, take the weights in turn (``position``). Targets add up
    to the size of the corpus; one that would pass ``most`` times its source's size stops there, and the
    others share the rest by weight, until none passes.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.col("source").asc_nulls_last())
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")
    sources = cut_lineage(sources.select("*", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit")))
    level, stopped = 0.0, -1  # words for each unit of weight, and how many sources stop at their limits
    while True:
        stops = F.col("limit") <= F.col("weight") * level
        now = sources.agg(
            F.count_if(stops).alias("stopped"),
            (F.sum("source_size") - F.sum(F.when(stops, F.col("limit")).otherwise(0.0))).alias("left"),
            F.sum(F.when(~stops, F.col("weight"))).alias("weight"),
        ).first()
        if now.stopped == stopped or not now.weight:
            break
        level, stopped = now.left / now.weight, now.stopped
    size, target = F.col("source_size"), F.least(F.col("limit"), F.col("weight") * level)
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(size / LEAST_BLOCKS)))
    sources = sources.select("source", "position", "source_size", target.alias("target"), length.cast("long").alias("length"))
    sources = sources.withColumn("blocks", F.ceil(size / F.col("length")))
    slots = F.when(size > 0, F.round(F.col("target") * F.col("blocks") / size)).otherwise(0)
    return sources.withColumn("slots", slots.cast("long"))


def with_offsets(sources: DataFrame) -> DataFrame:
    """Adds ``offset``, the slots of all sources before one, by a running sum in two steps."""
    width = max(1, math.isqrt(sources.count()))
    sources = sources.withColumn("_group", F.floor(F.col("position") / width))
    before = lambda window: F.coalesce(F.sum("slots").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = sources.groupBy("_group").agg(F.sum("slots").alias("slots"))
    totals = totals.select("_group", before(Window.orderBy("_group")).alias("_before"))
    inside = before(Window.partitionBy("_group").orderBy("position"))
    return sources.withColumn("_inside", inside).join(totals, "_group").withColumn("offset", F.col("_before") + F.col("_inside"))


def mixed_blocks(sources: DataFrame) -> DataFrame:
    """The mix: the ``source`` and ``block`` in each ``slot`` of each ``shard``, and the number of ``all_slots``."""
    slots = sources.agg(F.sum("slots")).first()[0] or 0
    sources = with_offsets(sources).where("slots > 0").withColumn("all_slots", F.lit(slots).cast("long"))
    spans = sources.withColumn("span", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SPAN))))
    last = F.least(F.col("span") * SPAN + SPAN, F.col("slots")) - 1
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = spans.repartition(partitions, "source", "span").withColumn("turn", F.explode(F.sequence(F.col("span") * SPAN, last)))
    place = permuted(F.col("offset") + F.col("turn"), F.col("all_slots"), F.lit(SEED))
    turns = turns.withColumn("place", place)
    times, index = F.floor(F.col("turn") / F.col("blocks")), F.pmod("turn", "blocks")
    return turns.select(
        F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
        F.pmod(F.col("place"), F.lit(SHARD_BLOCKS)).alias("slot"),
        "all_slots",
        "source",
        permuted(index, F.col("blocks"), F.lit(SEED), F.col("source"), times).alias("block"),
    )


def mix(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mix all documents. Returns the documents' places and the mix.

    Documents: ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``first`` word in the source's
    stream, ``source_size``, ``target``. Mix: ``shard``, ``slot``, ``all_slots``, ``source``, ``block``, and for each
    document in the block ``start`` and ``words``, the part of its stream that the slot takes.
    A missing text has no words; rows that repeat are documents of their own; a missing source is one.
    """
    text = df.select("doc_id", "source", whole_text())
    sizes = text.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    sizes = cut_lineage(sizes)
    sources = cut_lineage(source_targets(sizes))
    documents = cut_lineage(placed(sizes, sources))
    pieces = documents.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("first") / F.col("length")), F.floor((F.col("first") + F.col("size") - 1) / F.col("length"))))
    )
    start = F.greatest(F.col("first"), F.col("block") * F.col("length"))
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * F.col("length"))
    pieces = pieces.select("source", "block", "first", start.alias("start"), (end - start).alias("words")).alias("p")
    slots = mixed_blocks(sources).alias("b")
    same = F.col("b.source").eqNullSafe(F.col("p.source")) & (F.col("b.block") == F.col("p.block"))
    # Slots come from a few rows of sources, so Spark takes them for small; they grow with the corpus.
    return documents, slots.hint("merge").join(pieces, same).select("shard", "slot", "all_slots", "b.source", "b.block", "first", "start", "words")


def words_taken(df: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's target."""
    documents, slots = mix(df)
    taken = slots.groupBy("source", "first").agg(F.sum("words").alias("taken")).alias("t")
    documents = documents.alias("d")
    same = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.first") == F.col("t.first")) & (F.col("size") > 0)
    return documents.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(df: DataFrame) -> DataFrame:
    """The mix as documents: one row for each part that a slot takes, with the columns of ``df``.

    A part's text runs from its first word up to the next part's, so a document's parts taken once join
    to its whole text. Documents without words have no part. ``n_chars`` counts the part's characters.
    The rows come in the order of the mix, by shard and slot, so the parts of a block stand together.
    """
    documents, slots = mix(df)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = slots.withColumn("place", F.col("shard") * SHARD_BLOCKS + F.col("slot"))
    parts = slots.groupBy("source", "first", "start", "words", "all_slots").agg(F.collect_list("place").alias("places")).alias("p")
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.first") == F.col("p.first")) & (F.col("size") > 0)
    part = F.struct(
        (F.col("start") - F.col("d.first") + 1).cast("int").alias("word"), F.col("words").cast("int").alias("words"), "start", "all_slots", "places"
    )
    key = lambda text_hash: F.struct("doc_id", F.col("source").alias("source"), text_hash.alias("text_hash")).alias("_key")
    cuts = documents.alias("d").join(parts, same).select("doc_id", "d.source", "text_hash", part.alias("part"))
    cuts = cuts.groupBy(key(F.col("text_hash"))).agg(F.collect_list("part").alias("_parts"))
    own = df.withColumn("_key", key(F.xxhash64(whole_text())))
    rows = own.dropDuplicates(["_key"]).join(cuts, "_key")  # the parts of repeated rows are in one list
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD_AND_SPACE), F.lit(0))
    rows = rows.withColumn("_words", words).withColumn("_part", F.explode("_parts"))
    rows = rows.withColumn("text", F.array_join(F.slice("_words", F.col("_part.word"), F.col("_part.words")), ""))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.select(*df.columns, F.col("_part.start").alias("_start"), F.col("_part.all_slots").alias("_all"), F.explode("_part.places").alias("_place"))
    # Slots are evenly filled, so equal ranges of them need no sampling of the texts.
    rows = rows.repartitionById(partitions, F.floor(F.col("_place") * partitions / F.col("_all")).cast("int"))
    return rows.sortWithinPartitions("_place", "_start").select(df.columns)


def document_words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """``words_taken`` of the documents table."""
    return words_taken(read(spark, data_dir, "documents"))
