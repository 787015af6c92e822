"""Quality measures against plain Python, cutoffs against the guarantee they give."""

import random
import re
from math import comb

import pytest

from caseflow.llm.quality_rules import MEASURES, Rule, apply_cutoffs, binomial_tail, measure_texts, safe_cutoffs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    r = random.Random(2)
    texts = ["", None, " \n\t", "\n\n", "é ß x", "a " * 40, "one\r\none\r\ntwo\none", "x", "a\n \na \na"]
    texts += ["".join(r.choice(["ab ", "#", "é", "\n", "c d e f g h i j\n", " "]) for _ in range(r.randrange(120))) for _ in range(60)]
    texts += [" ".join(r.choice("abcdefgh") for _ in range(300)), " ".join(str(i % 1500) for i in range(2500)), "w" * 3_000_000]
    rows = [(i, "xx", t, 1.5) for i, t in enumerate(texts)] + [(None, None, "no id", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_words double").repartition(3)
    got = {row.doc_id: tuple(row[m] for m in MEASURES) for row in measure_texts(df).collect()}
    assert got == {i: measured(t or "") for i, _, t, _ in rows}


def test_binomial_tail():
    for hits, n, p in [(0, 10, 0.3), (3, 50, 0.1), (40, 1000, 0.05), (2, 3, 0.9)]:
        exact = sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(hits + 1))
        assert binomial_tail(hits, n, p) == pytest.approx(exact, rel=1e-9)
    assert binomial_tail(5, 10, 0.5) == 1.0 and binomial_tail(10**7, 10**9, 0.0101) < 1e-9


COLUMNS = "doc_id long, stratum string, x double, base_failed boolean"
RULE = (Rule("x", "x", 1.0, 0.0, 101),)


def stratum(name, first, good, bad, seed):
    """Rows of a stratum: good texts lie low, bad ones high, and they overlap."""
    r = random.Random(seed)
    rows = [(first + i, name, r.random() * 0.55, False) for i in range(good)] + [(first + good + i, name, 0.4 + r.random() * 0.6, False) for i in range(bad)]
    return rows, [(row[0], int(i < good)) for i, row in enumerate(rows)]


def test_cutoffs_reject_few_good_texts(spark):
    rows, labels = [], []
    for i, (name, good, bad) in enumerate([("a", 4000, 6000), (None, 4000, 6000), ("few", 20, 20)]):
        more = stratum(name, i * 100_000, good, bad, i)
        rows, labels = rows + more[0], labels + more[1]
    df = spark.createDataFrame(rows, COLUMNS)
    cutoffs = safe_cutoffs(df, spark.createDataFrame(labels, "doc_id long, quality int"), risk=0.05, doubt=0.05, rules=RULE)
    assert {r.stratum for r in cutoffs.collect()} == {"a", None}  # too few labels prove nothing
    fresh = stratum("a", 0, 20_000, 5_000, 9)[0]
    kept = {r.doc_id: r.kept for r in apply_cutoffs(spark.createDataFrame(fresh, COLUMNS), cutoffs, RULE).collect()}
    assert 0 < sum(not kept[i] for i in range(20_000)) < 0.05 * 20_000
    assert sum(not kept[i] for i in range(20_000, 25_000)) > 0.7 * 5_000


def test_nothing_is_rejected_without_labels(spark):
    df = spark.createDataFrame([(1, "a", 9.0, False), (2, None, 9.0, True), (None, "a", None, False)], COLUMNS)
    cutoffs = safe_cutoffs(df, spark.createDataFrame([], "doc_id long, quality int"), rules=RULE)
    assert {r.doc_id: r.kept for r in apply_cutoffs(df, cutoffs, RULE).collect()} == {1: True, 2: False, None: True}
