"""Prefix trie of conversations, with totals over subtrees by centroid decomposition.

Conversations that begin with the same turns share a node for each of these turns. Totals of all nodes
below a node are found by cutting the trie at centroids: a component's total below its centroid is added
along the path from the centroid to the component's top, and the parts that are left are handled alike.
A trie too large for one task is first cut at all nodes that are centroids of parts of a given size. No
part is larger then, each is handled in one task, and the cut nodes form a small tree of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import sorted_groups
from pitlane.session import cut_lineage

#: A conversation's turns are put in order in blocks of so many.
BLOCK_TURNS = 1024
#: Parts have at least so many nodes where the trie has them, and at most the square root of its size beyond.
PART_NODES = 500
#: Ids of conversations are written together for so many numbers in a row.
ID_RANGE = 256
ROOT = bytes(16)

Running = dict[str, tuple[Callable[[str], Column], Callable[[Column, Column], Column]]]


def _running(rows: DataFrame, block: Column, order: list[str], values: Running) -> DataFrame:
    """Replaces each named column by its aggregate over the conversation's rows up to this one.

    ``values`` gives the aggregate and how two of its results are put together. Every block of a
    conversation is a window of its own, and takes over the results of the blocks before it.
    """
    rows = rows.withColumn("_block", F.coalesce(block.cast("long"), F.lit(-(1 << 62))))
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(*(total(c).alias(c) for c, (total, _) in values.items()), F.lit(1).alias("_one"))
    earlier = [total(c).over(before).alias(f"_{c}") for c, (total, _) in values.items()]
    blocks = blocks.select("conv_id", "_block", *earlier, F.sum("_one").over(before).alias("_one")).where("_one > 0")
    own = {c: total(c).over(within) for c, (total, _) in values.items()}
    rows = rows.withColumns(own).join(blocks, ["conv_id", "_block"], "left")
    both = {c: F.coalesce(put(F.col(f"_{c}"), F.col(c)), F.col(c), F.col(f"_{c}")) for c, (_, put) in values.items()}
    return rows.withColumns(both).drop("_block", "_one", *(f"_{c}" for c in values))


def turn_numbers(turns: DataFrame, *ties: str) -> DataFrame:
    """Adds ``number``, a turn's place in its conversation from 1 on, by ``turn`` (missing ones first), then ``ties``."""
    adding = {"number": (F.sum, lambda a, b: a + b)}
    return _running(turns.withColumn("number", F.lit(1).cast("long")), F.floor(F.col("turn") / BLOCK_TURNS), ["turn", *ties], adding)


def _node(first: Column, second: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in (first, second))))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``words`` for each conversation's way from the root to its last turn.

    A node's name has 128 bits of hashes of the turns that lead to it and of their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), words.alias("words"))
    said = turn_numbers(said, "a", "b").select("conv_id", F.col("number").alias("depth"), "words", *(F.xxhash64("number", c).alias(c) for c in "ab"))
    combined = {c: (F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for c in ("all_a", "all_b")}
    said = _running(said.withColumn("all_a", F.col("a")).withColumn("all_b", F.col("b")), F.floor(F.col("depth") / BLOCK_TURNS), ["depth"], combined)
    node = _node(F.col("all_a"), F.col("all_b"))
    parent = _node(F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b")))
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    roots = roots.select("conv_id", F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"))
    return said.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "words").union(roots)


def _nodes(paths: DataFrame) -> DataFrame:
    """One row for each node, with ``size``, the number of nodes in its subtree, and ``most``, the largest size of a child.

    A node belongs to its smallest conversation. So a conversation owns the end of its way, and a node's
    subtree consists of what its conversations own below it.
    """
    owners = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"))
    owned = owners.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    below = F.coalesce(F.col("last") - F.greatest("depth", "first") + 1, F.lit(0))
    nodes = paths.join(owned, "conv_id", "left").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(below).alias("size"),
        *(F.max(c).alias(c) for c in ("depth", "parent", "words")),
    )
    nodes = cut_lineage(nodes)
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"), F.max("size").alias("most")).where("parent is not null")
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left")
    return nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def roll_up(parents: list[int], weights: np.ndarray) -> np.ndarray:
    """The sum of ``weights`` over each node's subtree, by centroid decomposition.

    Parents come before their children; -1 marks a top.
    """
    totals, sizes = np.zeros_like(weights), [0] * len(parents)
    tops: dict[int, list[int]] = defaultdict(list)
    part = list(range(len(parents)))
    for node, parent in enumerate(parents):
        part[node] = node if parent < 0 else part[parent]
        tops[part[node]].append(node)
    waiting = list(tops.values())
    while waiting:
        component = waiting.pop()
        top, half = component[0], len(component) / 2
        for node in component:
            sizes[node] = 1
        for node in reversed(component[1:]):
            sizes[parents[node]] += sizes[node]
        centroid = next(node for node in reversed(component) if sizes[node] >= half)
        parts: dict[int, list[int]] = defaultdict(list)
        for node in component:  # what hangs on the centroid falls apart into the subtrees of its children
            if node == centroid:
                part[node] = centroid
            elif node == top:
                part[node] = top
            else:
                part[node] = node if parents[node] == centroid else part[parents[node]]
            parts[part[node]].append(node)
        above = parts.pop(top, []) if top != centroid else []
        below = [centroid, *(node for key, nodes in parts.items() if key != centroid for node in nodes)]
        parts.pop(centroid, None)
        total, node = weights[below].sum(axis=0), centroid
        while True:
            totals[node] += total
            if node == top:
                break
            node = parents[node]
        waiting += [nodes for nodes in (above, *parts.values()) if nodes]
    return totals


def _rolled_up(rows: DataFrame) -> DataFrame:
    """``node`` with ``leaves`` and ``saved`` summed over its subtree within its ``part``; a parent in another part doesn't count."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in sorted_groups(rows, "part"):
            nodes, parents = table.column("node").to_pylist(), table.column("parent").to_pylist()
            weights = np.stack([table.column(c).to_numpy() for c in ("leaves", "saved")], axis=1)
            for start, end in zip(cuts, [*cuts[1:], len(nodes)]):
                places = {node: k for k, node in enumerate(nodes[start:end])}
                weights[start:end] = roll_up([places.get(p, -1) for p in parents[start:end]], weights[start:end])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), *map(pa.array, weights.T.copy())], ["node", "leaves", "saved"])

    rows = rows.select("part", "depth", "node", "parent", "leaves", "saved").repartition("part").sortWithinPartitions("part", "depth")
    return rows.mapInArrow(batches, "node binary, leaves bigint, saved bigint")


def _subtree_totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``leaves`` and ``saved``: the childless nodes of its subtree and the words that sharing saves there."""
    count = nodes.count()
    part_nodes = max(PART_NODES, math.isqrt(count))
    steps = lambda c: F.ceil(F.col(c) / part_nodes)
    tree = nodes.select(
        *("node", "parent", "depth", "conv_id"),
        ((F.col("n_children") > 0) & (steps("size") > steps("most"))).alias("cut"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    cuts = cut_lineage(tree.where("cut").select(F.col("node").alias("parent"), F.lit(True).alias("below_cut")))
    # The last step of a node's way that leaves a cut node leads into the node's part.
    steps = paths.join(cuts, "parent", "left").where("depth > 0")
    entry = F.when(F.col("below_cut"), F.struct("depth", F.col("node").alias("top"), F.col("parent").alias("above")))
    later = lambda a, b: F.greatest(a, b)
    entries = _running(steps.withColumn("entry", entry), F.floor(F.col("depth") / BLOCK_TURNS), ["depth"], {"entry": (F.max, later)})
    entries = entries.select("conv_id", "node", "entry.top", "entry.above")
    tree = tree.join(entries, ["conv_id", "node"], "left").drop("conv_id")
    tree = cut_lineage(tree.withColumn("part", F.xxhash64(F.coalesce("top", F.lit(ROOT)))))

    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    cut, rest = tree.where("cut"), tree.where("not cut")
    columns = ["node", "parent", "depth", "leaves", "saved"]
    hanging = rest.where("above is not null").groupBy(F.col("above").alias("node")).agg(*sums)
    cut_tree = _with_added(cut.select("node", F.col("above").alias("parent"), "depth", "leaves", "saved"), hanging, columns)
    cut_totals = cut_lineage(_rolled_up(cut_tree.withColumn("part", F.lit(0).cast("long"))))
    arriving = cut.select("node", "parent").join(cut_totals, "node").groupBy(F.col("parent").alias("node")).agg(*sums)
    return _rolled_up(_with_added(rest, arriving, [*columns, "part"])).union(cut_totals)


def _with_added(rows: DataFrame, more: DataFrame, columns: list[str]) -> DataFrame:
    more = more.select("node", F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
    added = {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("leaves", "saved")}
    return rows.join(more, "node", "left").withColumns(added).select(columns)


def _ends(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids of all conversations that end there."""
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = last.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in rows:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == held:
                    digest.update(b"," + ids.encode())
                    continue
                done += [(held, digest.hexdigest())] if digest else []
                held, digest = node, hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(held, digest.hexdigest())] if digest else [])

    return ranges.repartition("node").sortWithinPartitions("node", "range").mapInArrow(batches, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of all conversations' prefixes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has the ``conv_id`` of those
    without turns, and may have others. A node stands for the conversations that begin with the same turns,
    ``depth`` of them, by role and text; all conversations belong to the root, of depth 0. Returns:

    - ``conv_id``, the node's smallest conversation, which with ``depth`` names the node; ``parent_conv_id``
    - ``n_convs``, its conversations; ``n_children``; ``n_leaves``, the childless nodes of its subtree
    - ``saved_tokens``: the words that its subtree would hold more if no two conversations shared a turn
    - ``ends_sha256``, digest of the ids of the conversations that end there, ascending, joined by commas

    Turns are ordered by ``turn``, missing ones first; turns that share a number come in a fixed order. A
    missing role or text counts as empty. Rows that repeat are turns of their own. Rows without a ``conv_id``
    are left out. Other columns are ignored, whatever their names. Without conversations there are no nodes.
    """
    turns, conversations = (df.where("conv_id is not null") for df in (turns, conversations))
    paths = cut_lineage(_paths(turns, conversations))
    nodes = cut_lineage(_nodes(paths))
    rows = nodes.join(_subtree_totals(paths, nodes), "node").join(_ends(paths), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return rows.join(parents, "parent", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
