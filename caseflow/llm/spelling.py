"""Spelling variants: words one letter apart, found through a dictionary of trie-node pairs.

The nodes of a trie of all words, and of one of all reversed words, are numbered. A word without its letter at place i is
then a pair of two numbers: the node of what stands before i and the node of what stands behind it. Two words of equal
length that differ in one letter share such a pair, and a word with one letter more shares it with the word that has this
very pair as its two halves. So equal integer pairs are exactly the neighbours, and no strings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.session import ensure_checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PART_BITS = 42  # nodes that one task may number


def text_words(docs: DataFrame, least_letters: int = 7, text_col: str = "text") -> DataFrame:
    """One row for each run of at least ``least_letters`` letters of every text, as ``word``, beside the other columns.

    Only A to Z are lower-cased. NULL and blank texts give no rows.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _common(a: str, b: str) -> int:
    """Length of the beginning that two words share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _numbered(words: DataFrame) -> DataFrame:
    """``word, nodes`` for distinct words: the numbers of a word's trie nodes from the root (0) to the whole word.

    Sorted words create a node for each letter behind what they share with the word before. Tasks number their own
    nodes; what the first word of a task shares with the words before it is taken over from there. For that, the driver
    gets the first and last word of each task. A whole word's number rises with the order of the words.
    """
    spark = words.sparkSession
    rows = words.select("word").repartitionByRange("word").sortWithinPartitions("word").checkpoint()

    def numbered(batches: Iterator[pa.RecordBatch], part: int, before: tuple[str, list[int]]) -> Iterator[tuple[list[str], list[list[int]]]]:
        last, nodes = before
        free = (part << _PART_BITS) + 1
        for batch in batches:
            found, numbers = batch.column(0).to_pylist(), []
            for word in found:
                same = _common(last, word)
                nodes = nodes[: same + 1] + list(range(free, free + len(word) - same))
                free += len(word) - same
                last = word
                numbers.append(nodes)
            yield found, numbers

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last, nodes = TaskContext.get().partitionId(), None, None, None
        for found, numbers in numbered(batches, part, ("", [0])):
            if found:
                first = found[0] if first is None else first
                last, nodes = found[-1], numbers[-1]
        if first is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [last], "nodes": [nodes]})

    before, carried = ("", [0]), {}
    for row in sorted(rows.mapInArrow(edges, "part long, first string, last string, nodes array<long>").collect()):
        carried[row.part] = before
        # Numbers a task gave to nodes of its first word, which the task before had already made, give way to those.
        known = before[1][: _common(before[0], row.first) + 1]
        shared = min(len(known), _common(row.first, row.last) + 1)
        skipped = len(known) - 1
        before = row.last, known[:shared] + [n - skipped for n in row.nodes[shared:]]
    sent = spark.sparkContext.broadcast(carried)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for found, numbers in numbered(batches, part, sent.value.get(part, ("", [0]))):
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(numbers, pa.list_(pa.int64()))], names=["word", "nodes"])

    return rows.mapInArrow(number, "word string, nodes array<long>")


def _neighbours(words: DataFrame) -> DataFrame:
    """``id, n_near, n, form``: for each word with a neighbour, how many it has, and count and id of the most frequent one.

    ``words(id, n, word, heads, tails)`` has the nodes of each word's beginnings and of its ends, from nothing to the whole.
    """
    length = F.length("word")
    # Dropping either of two equal letters gives the same word, so only the first of them counts as dropped.
    gap = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        F.element_at("heads", i).alias("head"), F.element_at("tails", length - i + 1).alias("tail"),
        ((i == 1) | (F.substring("word", i, F.lit(1)) != F.substring("word", i - 1, F.lit(1)))).alias("drops"), F.lit(False).alias("whole")))
    split = F.transform(F.sequence(F.lit(1), length + 1), lambda i: F.struct(
        F.element_at("heads", i).alias("head"), F.element_at("tails", length - i + 2).alias("tail"), F.lit(False).alias("drops"), F.lit(True).alias("whole")))
    pairs = words.select(F.struct("n", (-F.col("id")).alias("id")).alias("one"), F.explode(F.concat(gap, split)).alias("at")).select("one", "at.*")
    # A pair has at most one word that it splits, and one with a gap for each letter of the alphabet.
    group = pairs.groupBy("head", "tail").agg(
        F.collect_list(F.when(~F.col("whole"), F.struct("one", "drops"))).alias("gaps"), F.max(F.when(F.col("whole"), F.col("one"))).alias("split"))
    group = group.where((F.size("gaps") > 1) | (F.size("gaps") == 1) & F.col("split").isNotNull())
    first = F.array_max(F.transform("gaps", lambda g: g["one"]))
    group = (group.withColumn("first", first)
             .withColumn("second", F.array_max(F.transform(F.filter("gaps", lambda g: g["one"] != F.col("first")), lambda g: g["one"])))
             .withColumn("longer", F.transform(F.filter("gaps", lambda g: g["drops"]), lambda g: g["one"])))

    def found(one: Column, n: Column, best: Column) -> Column:
        return F.struct(one["id"].alias("id"), n.cast("long").alias("n_near"), best.alias("best"))

    def of_gap(g: Column) -> Column:
        drops = g["drops"] & F.col("split").isNotNull()
        other = F.when(g["one"] == F.col("first"), F.col("second")).otherwise(F.col("first"))
        return found(g["one"], F.size("gaps") - 1 + drops.cast("int"), F.greatest(other, F.when(drops, F.col("split"))))

    of_split = F.when(F.col("split").isNotNull() & (F.size("longer") > 0), F.array(found(F.col("split"), F.size("longer"), F.array_max("longer"))))
    each = group.select(F.explode(F.concat(F.transform("gaps", of_gap), F.coalesce(of_split, F.array()))).alias("w")).select("w.*").where("n_near > 0")
    return each.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best")).select(
        (-F.col("id")).alias("id"), "n_near", F.col("best.n").alias("n"), (-F.col("best.id")).alias("form"))


def group_spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``words(word)``, which has a row for each occurrence.

    Words with fewer than ``least_letters`` letters or ``least_count`` occurrences, and NULL, are left out; other columns
    are ignored. Two words are near if one letter is inserted, deleted or replaced between them. ``form`` is the most
    frequent near word (of equal ones the first in code-point order) if it occurs at least ``times`` times as often, else
    NULL. ``root`` is where forms lead in the end, or the word itself.
    """
    ensure_checkpoint_dir(words.sparkSession)
    counts = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= least_count).checkpoint())
    heads = _numbered(counts).select("word", F.col("nodes").alias("heads"), F.element_at("nodes", -1).alias("id"))
    tails = _numbered(counts.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("tails"))
    known = counts.join(heads, "word").join(tails, "word").checkpoint()
    near = _neighbours(known).checkpoint()
    forms = (near.withColumnRenamed("n", "form_n").join(known.select("id", "n"), "id").where(F.col("form_n") >= times * F.col("n"))
             .select("id", "form", "form_n"))
    # Every step multiplies the count, so a chain of forms is short; each round doubles the steps taken.
    roots = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")).checkpoint()
    name = known.select("id", "word")
    named = (forms.join(roots, "id").join(name.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form")
             .join(name.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "form_word", "root_word", "form_n"))
    return (known.select("id", "word", "n").join(near.select("id", "n_near"), "id", "left").join(named, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
