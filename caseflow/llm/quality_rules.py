"""Quality rules whose cutoffs are set by risk control on labelled texts.

Each rule rejects texts whose measure lies beyond a cutoff. For every stratum of texts and every rule, cutoffs are tried
from the laxest to the strictest. A cutoff is safe if an exact binomial test rules out, at a level corrected for the
number of strata and rules, that it rejects more than the allowed share of good texts; the first unsafe one ends the
series, which needs no further correction. Of the safe cutoffs, the one that best tells bad texts from good ones is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import find_words, grouped, mixed, text_chunks, windows, word_hashes
from caseflow.session import ensure_checkpoint_dir

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``measure`` is at or beyond a cutoff, one of ``steps`` even ones from ``lax`` to ``strict``."""

    name: str
    measure: str
    lax: float
    strict: float
    steps: int = 64

    def level(self) -> Column:
        """How many cutoffs reject a text, so that a text at level k fails the k strictest ones."""
        way = (F.expr(self.measure) - self.lax) / ((self.strict - self.lax) / (self.steps - 1))
        return F.greatest(F.lit(0), F.least(F.lit(self.steps), self.steps - F.ceil(way))).cast("int")


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 2.0, 0.05),
    Rule("long words", "word_chars / greatest(n_words, 1)", 16.0, 5.0),
    Rule("short words", "-word_chars / greatest(n_words, 1)", -1.0, -5.0),
    Rule("repeated lines", "n_dup_lines / greatest(n_lines, 1)", 1.0, 0.1),
)


def _measured(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    out = [np.zeros((0, len(MEASURES)), np.int64)]
    for _, data, begins in text_chunks(column):
        texts = len(begins) - 1
        numbers = np.arange(texts)
        starts, ends, before = find_words(data, begins)

        def total(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[begins])

        in_word = np.zeros(len(data) + 1, np.int8)
        in_word[starts] += 1
        in_word[ends] -= 1
        chars = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)
        # Lines are cut at line feeds and at the ends of texts.
        cuts = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, begins)))
        line_starts, line_ends = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[worded], line_ends[worded]
        of = np.searchsorted(begins, line_starts, "right") - 1
        repeated = np.ones(len(of), bool)
        order, firsts = grouped(mixed(word_hashes(data, line_starts, line_ends) ^ mixed(of.astype(np.uint64))))
        repeated[order[firsts]] = False
        hashes, at = windows(word_hashes(data, starts, ends), before, REPEAT_WINDOW)
        order, firsts = grouped(mixed(hashes ^ mixed((np.searchsorted(before, at, "right") - 1).astype(np.uint64))))
        sizes = np.diff(np.append(firsts, len(order)))
        twice = at[order[np.repeat(sizes > 1, sizes)]]
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + REPEAT_WINDOW, -1)
        in_repeat = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
        out.append(np.stack([np.diff(before), total(chars), total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
                             np.bincount(of, minlength=texts)[numbers], np.bincount(of[repeated], minlength=texts)[numbers],
                             np.diff(in_repeat[before])], axis=1))
    return np.concatenate(out)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``doc_id, stratum`` and the measures of every text; NULL counts as empty, other columns are left out.

    ``n_words`` runs without white space, ``word_chars`` characters in them, ``n_symbols`` signs that prose rarely has,
    ``n_lines`` lines with a word and ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` words in runs of
    eight that stand in the text twice or more, and ``base_failed`` for texts too short or repetitive under any rule.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measured(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found.T.copy())], names=["doc_id", "stratum", *MEASURES])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), F.col(text_col).cast("string").alias("text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.mapInArrow(measure, f"doc_id long, stratum string, {', '.join(f'{m} long' for m in MEASURES)}").withColumn("base_failed", failed)


def binomial_tail(hits: int, n: int, share: float) -> float:
    """Probability of at most ``hits`` hits in ``n`` trials that each hit with probability ``share``; 1 from the mean upwards."""
    if hits >= n * share:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(hits + 1) - math.lgamma(n - hits + 1) + hits * math.log(share) + (n - hits) * math.log1p(-share))
    total, k = 0.0, hits
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return total


def safe_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.05, doubt: float = 0.05, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``stratum, rule, level``: how strict each rule may be in each stratum. Strata and rules without a safe cutoff are absent.

    ``labels(doc_id, quality)`` marks good texts with 1 and bad ones with 0; repeated labels count as bad if one is, and
    NULL ones not at all. With probability ``1 - doubt``, the rules together reject at most the share ``risk`` of the good
    texts of every stratum, among those that pass the base rules.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    levels = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), r.level().alias("level")) for r in rules])).alias("at")
    counts = (measured.where("not base_failed").join(marks, "doc_id").select("stratum", "quality", levels)
              .groupBy("stratum", "at.rule", "at.level").agg(F.sum((F.col("quality") > 0).cast("long")).alias("good"), F.count(F.lit(1)).alias("n"))
              .checkpoint())
    tests = counts.select("stratum").distinct().count() * len(rules)
    share, level = risk / len(rules), doubt / max(tests, 1)

    def safe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, n = (batch.column(c).to_pylist() for c in ("good", "all_good"))
            keep = [binomial_tail(h, m, share) <= level for h, m in zip(hits, n, strict=True)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    # At most ``steps + 1`` rows a stratum and rule. A cutoff rejects the texts of its own level and of all higher ones.
    whole = Window.partitionBy("stratum", "rule")
    beyond = whole.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tails = counts.select("stratum", "rule", "level", F.sum("good").over(beyond).alias("good"), F.sum(F.col("n") - F.col("good")).over(beyond).alias("bad"),
                          F.sum("good").over(whole).alias("all_good"))
    tails = tails.where("level > 0 and bad > good")
    best = F.max_by("level", F.struct(F.col("bad") - F.col("good"), "level")).alias("level")
    return tails.mapInArrow(safe, tails.schema).groupBy("stratum", "rule").agg(best)


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``failed_rules`` and ``kept``: false for texts that fail the base rules or any rule of their stratum."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("cutoffs"))
    known = by_stratum.withColumnRenamed("stratum", "of")
    fails = [F.when(r.level() >= F.try_element_at("cutoffs", F.lit(r.name)), F.lit(r.name)) for r in rules]
    judged = measured.join(known, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("failed_rules", F.array_compact(F.array(*fails)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("of", "cutoffs")
