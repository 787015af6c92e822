"""Mixes the sources of a corpus to target weights, as whole documents dealt to output shards.

Documents fall into blocks by a hash. How many blocks of each source the mix takes follows from the targets; a splitting
tree then deals these quotas to the output shards: each node draws, by the multivariate hypergeometric distribution, how
many blocks of each source go left. Every shard so gets an exact, random number of blocks per source, and takes them from
the source's permuted blocks, where no two shards overlap. The number of shards follows the corpus, unless it is given.
Only block totals reach the driver: as many a source as there are blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 1 << 27  # of text
LEAST_SHARDS = 16
BLOCKS_A_SOURCE = 256
_PLAN = "_source string, _block int, _copy int, shard int, target double, source_size long"


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most_repeats: float) -> np.ndarray:
    """Shares ``total`` by weight; what exceeds ``most_repeats`` times a size is shared again among the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, is_open = np.zeros(len(sizes)), sizes > 0
    while is_open.any():
        share = (total - out[~is_open].sum()) * weights / weights[is_open].sum()
        over = is_open & (share > most_repeats * sizes)
        if not over.any():
            out[is_open] = share[is_open]
            break
        out[over] = most_repeats * sizes[over]
        is_open &= ~over
    return out


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deals ``quotas`` blocks of each source to ``shards`` shards of equal numbers of blocks: one row a shard."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    taken = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(taken, left, random), split_quotas(quotas - taken, shards - left, random)))


def _draws(block_sizes: np.ndarray, target: float, random: np.random.Generator) -> list[tuple[int, int]]:
    """Blocks, with the number of the copy, in random order, that add up to about ``target``."""
    total = int(block_sizes.sum())
    whole = int(target // total) if total else 0
    order = random.permutation(np.flatnonzero(block_sizes))
    drawn = [(int(b), copy) for copy in range(whole) for b in random.permutation(order)]
    rest = target - whole * total
    for b in order.tolist():  # those that still fit, so the gap ends below the smallest block left out
        if block_sizes[b] <= rest:
            drawn.append((b, whole))
            rest -= int(block_sizes[b])
    return drawn


def mixing_plan(docs: DataFrame, source_col: str, weights: Sequence[float], total_share: float, most_repeats: float,
                shards: int, blocks: int, seed: int) -> DataFrame:
    """``_source, _block, _copy, shard, target, source_size``: a row for each block drawn, and one without block a source.

    ``docs`` has ``source_col``, ``_block`` and ``_size``. Sources are ordered by code point, NULL last, and take
    ``weights`` in turn. Sources without any words have a target of 0.
    """
    sums = docs.groupBy(F.col(source_col).cast("string").alias("s"), "_block").agg(F.sum("_size").alias("n")).collect()
    names = sorted({r.s for r in sums}, key=lambda s: (s is None, s or ""))
    sizes = np.zeros((len(names), blocks), np.int64)
    place = {s: i for i, s in enumerate(names)}
    for r in sums:
        sizes[place[r.s], r["_block"]] = r.n
    own = sizes.sum(1)
    goal = targets(own, [weights[i % len(weights)] for i in range(len(names))], total_share * own.sum(), most_repeats)
    random = np.random.default_rng(seed)
    drawn = [_draws(s, t, random) for s, t in zip(sizes, goal, strict=True)]
    rows = [(s, None, None, None, float(t), int(n)) for s, t, n in zip(names, goal, own, strict=True)]
    if names:
        quotas = split_quotas(np.array([len(d) for d in drawn]), shards, random)
        ends = np.cumsum(quotas, 0)
        for i, s in enumerate(names):
            shard = np.searchsorted(ends[:, i], np.arange(len(drawn[i])), "right").tolist()
            rows += [(s, b, copy, k, float(goal[i]), int(own[i])) for (b, copy), k in zip(drawn[i], shard, strict=True)]
    return docs.sparkSession.createDataFrame(rows, _PLAN)


def _words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _shards(docs: DataFrame, text_col: str, total_share: float) -> int:
    """Enough shards for ``total_share`` times the texts."""
    held = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(LEAST_SHARDS, math.ceil(held * total_share / SHARD_BYTES))


def _mixed(docs: DataFrame, weights: Sequence[float], id_col: str, source_col: str, text_col: str, total_share: float, most_repeats: float,
           shards: int | None, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows with their size, the sources with their targets, and the rows drawn: each copy in the shard that drew it.

    Rows are kept whole in the column ``row``, so no column of theirs gets in the way.
    """
    shards = shards or _shards(docs, text_col, total_share)
    blocks = max(BLOCKS_A_SOURCE, 2 * shards)
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).cast("string").alias("source"), _words(text_col).alias("_size"),
                        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks)).cast("int").alias("_block"))
    plan = mixing_plan(sized.select("source", "_size", "_block"), "source", weights, total_share, most_repeats, shards, blocks, seed)
    drawn = plan.where("_block is not null").select("_source", F.col("_block").alias("_b"), "_copy", "shard")
    dealt = sized.where("_size > 0").join(F.broadcast(drawn), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_b")))
    dealt = dealt.withColumn("_order", F.xxhash64(F.col("row").getField(id_col), "_copy", F.lit(seed + 1)))
    return (sized, plan.where("_block is null").select("_source", "target", "source_size"),
            dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("_order"))


def mixing_shares(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  total_share: float = 1.5, most_repeats: float = 2.0, shards: int | None = None, seed: int = 0) -> DataFrame:
    """One row for each row of ``docs``: id, ``size`` (words), ``source_size``, its source's ``target``, and words ``taken``.

    The mix is ``total_share`` times as large as ``docs``, and no source is taken more than ``most_repeats`` times. Each
    document is taken whole, none or several times: ``taken`` is counted in the texts that ``mix_sources`` deals to its
    shards. NULL and empty texts have the size 0. Reruns agree.
    """
    only = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    sized, sources, dealt = _mixed(only, weights, "id", "source", "text", total_share, most_repeats, shards, seed)
    # Rows that agree in id and source share a block, so each of them is taken once for every copy.
    taken = (dealt.select(F.col("row.id").alias("_id"), F.col("source").alias("_from"), _words("row.text").alias("_n"), "_copy")
             .groupBy("_id", "_from", "_n").agg((F.col("_n") * F.countDistinct("_copy")).alias("taken")))
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from")) & (F.col("_size") == F.col("_n"))
    # The table of sources has a row for each.
    out = (sized.select("row.id", "source", "_size").join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
           .join(taken, same, "left"))
    return out.select(F.col("id").alias(id_col), F.col("_size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                total_share: float = 1.5, most_repeats: float = 2.0, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as taken, one shard a partition, each in random order.

    The columns are those of ``docs``, whatever their names. Documents without words are not drawn.
    """
    return _mixed(docs, weights, id_col, source_col, text_col, total_share, most_repeats, shards, seed)[2].select("row.*")
