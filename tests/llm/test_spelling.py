"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from caseflow.llm.spelling import group_spelling_variants, text_words


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words, letters, times):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if n >= 2 and len(w) >= letters}
    form, near = {}, {}
    for w, n in counts.items():
        found = [v for v in counts if one_apart(w, v)]
        near[w] = len(found)
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n, near[w], counts.get(form[w], 0)) for w, n in counts.items())


def got(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


@pytest.fixture()
def many_tasks(spark):
    """Keeps small sorted tables in several tasks, as large ones are."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, many_tasks, seed):
    r = random.Random(seed)
    words = ["".join(r.choice("abé") for _ in range(r.randrange(2, 8))) for _ in range(1200)]
    for k, w in enumerate(["aaaaaaa", "aaaaaab", "aaaaabb", "éaaaaaa", "aaaaaaaa"]):
        words += [w] * (3 * 4 ** (5 - k))
    words += [None, None, "b" * 3000, "b" * 3000, "b" * 3001, "b" * 3001, "b" * 3001]
    r.shuffle(words)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)
    assert got(group_spelling_variants(df, least_letters=3, times=3)) == expected(words, 3, 3)


def test_words_of_texts(spark):
    rows = [(1, "Straßen, ÉTUDESé x1letters tooshor\nHOSPITALS"), (2, None), (3, ""), (None, "letters")]
    got = text_words(spark.createDataFrame(rows, "word long, text string")).collect()
    assert sorted(r.word for r in got) == sorted(["straßen", "Étudesé", "letters", "tooshor", "hospitals", "letters"])


def test_no_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], "word string")).count() == 0
