"""Prefix tree of conversations, with totals over subtrees from a centroid decomposition.

Conversations that begin with the same turns share those turns' nodes. What a subtree adds up to is not gathered level by
level, as one long conversation would then cost a job for each of its turns. Instead every part of the tree is cut at its
centroid: the total below the centroid is added to each node between it and the top of its part, and what hangs on the
centroid, and what is left above it, become parts of their own. Each cut halves the turns in a part, so the number of
rounds follows the logarithm of the number of turns, whatever the shape of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import ensure_checkpoint_dir

PART_NODES = 4096
_IDS_A_PIECE = 1 << 14


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` has one row for each distinct beginning, ``ends`` the node at which each conversation ends.

    ``nodes``: ``node`` (its key), ``conv_id`` (smallest conversation through it), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``. ``ends``: ``conv_id, node``.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "depth", "a", "b")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars, turns_left`` for every beginning of every conversation, the empty one included.

    A node's key is a 128-bit hash of all turns down to it. Only digests of the turns are sorted, not their texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    part = [F.conv(F.substring("digest", at, 15), 16, 10).cast("long") for at in (1, 17)]
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    steps = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
             .select("conv_id", "turn", "chars", part[0].alias("a"), part[1].alias("b"))
             .withColumn("depth", F.row_number().over(in_order).cast("long"))
             .withColumn("node", F.struct(F.bit_xor(_turn_hash(1)).over(so_far).alias("x"), F.bit_xor(_turn_hash(2)).over(so_far).alias("y")))
             .withColumn("parent", F.coalesce(F.lag("node").over(in_order), first))
             .withColumn("turns_left", F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("depth")))
    tops = (steps.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns_left"))
            .unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("turns_left")))
            .where("conv_id is not null").groupBy("conv_id").agg(F.max("turns_left").alias("turns_left"))
            .select("conv_id", F.lit(0).cast("long").alias("depth"), first.alias("node"), F.lit(None).cast("struct<x:long,y:long>").alias("parent"),
                    F.lit(0).cast("long").alias("chars"), "turns_left"))
    return tops.unionByName(steps.select(*tops.columns))


def _bottom_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of small parts, whose nodes come part by part and deepest first."""
    part, open_sums = None, {}
    for batch in batches:
        keys, leaves, saved = [], [], []
        part_x, part_y, x, y, up_x, up_y, own_leaves, own_saved, more_leaves, more_saved = (c.to_pylist() for c in batch.columns)
        for i in range(batch.num_rows):
            if (part_x[i], part_y[i]) != part:
                part, open_sums = (part_x[i], part_y[i]), {}
            below = open_sums.pop((x[i], y[i]), (0, 0))
            total = below[0] + own_leaves[i], below[1] + own_saved[i]
            above = open_sums.get((up_x[i], up_y[i]), (0, 0))
            open_sums[up_x[i], up_y[i]] = above[0] + total[0], above[1] + total[1]
            keys.append({"x": x[i], "y": y[i]})
            leaves.append(total[0] + more_leaves[i])
            saved.append(total[1] + more_saved[i])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.struct([("x", pa.int64()), ("y", pa.int64())])), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                                         names=["node", "n_leaves", "saved_tokens"])


def _subtree_totals(nodes: DataFrame, paths: DataFrame, part_nodes: int) -> DataFrame:
    """``node, n_leaves, saved_tokens``: the sums of ``leaf`` and ``saved`` over each node and all below it.

    ``weight`` is the number of turns that conversations have at or below the node, so it shrinks along every path.
    ``more_*`` holds what has been cut off below a node. Parts of at most ``part_nodes`` nodes are added up in one task.
    """
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    zero = F.lit(0).cast("long")
    open_nodes = nodes.select("node", "parent", "conv_id", "depth", "weight", "leaf", "saved",
                              root.alias("part"), zero.alias("more_leaves"), zero.alias("more_saved")).checkpoint()
    small, done = [], []
    while True:
        parts = open_nodes.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"), F.min("depth").alias("top"))
        large = parts.where(F.col("n") > part_nodes)
        small.append(open_nodes.join(large, "part", "left_anti"))
        inside = open_nodes.join(large, "part")
        # Nodes with half of a part's weight form a path from its top; the lowest of them is the centroid.
        centroids = (inside.where("2 * weight >= whole").groupBy("part", "top")
                     .agg(F.min(F.struct("weight", "node", "conv_id", "depth")).alias("c")).checkpoint())
        if centroids.isEmpty():
            break
        cut = centroids.select("part", F.col("c.node").alias("centroid"), F.col("c.depth").alias("cut_depth"))
        # A node lies below the centroid if its own path passes through it, and then belongs to the child on that path.
        step = paths.select("conv_id", (F.col("depth") - 1).alias("cut_depth"), F.col("parent").alias("passes"), F.col("node").alias("child"))
        placed = (open_nodes.join(cut, "part").join(step, ["conv_id", "cut_depth"], "left")
                  .withColumn("below", F.coalesce((F.col("depth") > F.col("cut_depth")) & (F.col("passes") == F.col("centroid")), F.lit(False)))
                  .withColumn("at", F.col("node") == F.col("centroid")).drop("passes").checkpoint())
        totals = placed.where("below or at").groupBy("part").agg(
            F.sum("leaf").alias("cut_leaves"), F.sum("saved").alias("cut_saved"), F.max("weight").alias("cut_weight"))
        done.append(placed.where("at").join(totals, "part").select(
            "node", (F.col("cut_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("cut_saved") + F.col("more_saved")).alias("saved_tokens")))
        above = (centroids.where("c.depth > top")
                 .select("part", F.col("c.conv_id").alias("conv_id"), F.explode(F.sequence("top", F.col("c.depth") - 1)).alias("depth"))
                 .join(paths.select("conv_id", "depth", "node"), ["conv_id", "depth"]).join(totals, "part")
                 .select("node", "cut_leaves", "cut_saved", "cut_weight"))
        rest = placed.where("not at").join(above, "node", "left")
        open_nodes = rest.select(
            "node", "parent", "conv_id", "depth", (F.col("weight") - F.coalesce("cut_weight", zero)).alias("weight"), "leaf", "saved",
            F.when(F.col("below"), F.col("child")).otherwise(F.col("part")).alias("part"),
            (F.col("more_leaves") + F.coalesce("cut_leaves", zero)).alias("more_leaves"),
            (F.col("more_saved") + F.coalesce("cut_saved", zero)).alias("more_saved")).checkpoint()
    for part in small:
        flat = part.select("part.x", "part.y", F.col("node.x").alias("node_x"), F.col("node.y").alias("node_y"), F.col("parent.x").alias("up_x"),
                           F.col("parent.y").alias("up_y"), "leaf", "saved", "more_leaves", "more_saved", "depth")
        done.append(flat.repartition("x", "y").sortWithinPartitions("x", "y", F.desc("depth")).drop("depth")
                    .mapInArrow(_bottom_up, "node struct<x:long,y:long>, n_leaves long, saved_tokens long"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def build_prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = PART_NODES) -> PrefixTree:
    """The prefix tree of ``turns(conv_id, turn, role, text)``.

    A conversation's turns are taken in order of ``turn``, NULL first, and those with the same number in a fixed order of
    their own. NULL roles and texts count as empty; turns without a conversation are left out; other columns are ignored.
    ``conversations(conv_id)`` may name conversations without turns, which end at the root. No conversation, no node.
    ``n_convs`` counts the conversations that begin with a node's turns, ``n_children`` and ``n_leaves`` the nodes next to
    it and the childless nodes below it (or itself), and ``saved_tokens`` the characters that the subtree's turns would
    take up once more for each conversation but the first that repeats them.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = _paths(turns, turns.select("conv_id") if conversations is None else conversations).checkpoint()
    nodes = paths.groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("turns_left") + 1).alias("weight"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
             .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).checkpoint())
    totals = _subtree_totals(nodes, paths, part_nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, "parent", "left").join(totals, "node")
    return PrefixTree(tree.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
                      paths.where("turns_left = 0").select("conv_id", "node"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas.

    The ids are sorted and written out in many tasks; one task only runs each node's finished text through the digest.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for x, y, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and ((x, y) != node or len(ids) == _IDS_A_PIECE):
                    yield written()
                    ids = []
                node = x, y
                ids.append(conv)
        if ids:
            yield written()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            found = []
            for x, y, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (x, y) == node:
                    sha.update(b",")
                else:
                    if node:
                        found.append(({"x": node[0], "y": node[1]}, sha.hexdigest()))
                    node, sha = (x, y), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(found)
        if node:
            yield rows([({"x": node[0], "y": node[1]}, sha.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.struct([("x", pa.int64()), ("y", pa.int64())])), pa.array([s for _, s in found], pa.string())],
                                          names=["node", "ends_sha256"])

    order = ["x", "y", "conv_id"]
    written = (ends.select("node.x", "node.y", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(pieces, "x long, y long, first long, ids string"))
    return (written.repartition("x", "y").sortWithinPartitions("x", "y", "first").select("x", "y", "ids")
            .mapInArrow(digest, "node struct<x:long,y:long>, ends_sha256 string"))
