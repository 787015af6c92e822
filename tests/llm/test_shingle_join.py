"""Near-duplicate components against brute force over all pairs of shingle sets."""

import random
import re

import pytest

from caseflow.llm import shingle_join
from caseflow.llm.components import connected_components
from caseflow.llm.shingle_join import join_similar_texts, rows_perhaps_in


def shingles(text, size=5):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, percent=75):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and rows[i][0] is not None and rows[j][0] is not None and 100 * common >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            least[find(i)] = min(k, least.get(find(i), k))
    return sorted(str((k, len(s), least.get(find(i)) if k is not None else None)) for i, ((k, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_brute_force(spark, seed):
    r = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)] + ["É", "Ab"]
    words = lambda n: [r.choice(vocab) for _ in range(n)]
    boiler = words(60)
    texts = []
    for _ in range(40):
        base = words(r.choice([1, 3, 5, 6, 8, 12, 20, 40, 90, 300]))
        if r.random() < 0.4:
            base = boiler + base
        for _ in range(r.choice([1, 1, 2, 4, 9])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 3, 5])):
                k = r.randrange(len(copy) + 1)
                copy[k : k + r.randrange(3)] = words(r.randrange(3))
            texts.append(" ".join(copy).upper() if r.random() < 0.1 else "\n".join(copy))
    texts += ["", None, "  ", texts[0], texts[5], "same " * 900]
    rows = list(zip(r.sample(range(10_000), len(texts)), texts, strict=True)) + [(None, texts[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(str(tuple(x)) for x in join_similar_texts(df).collect())
    assert got == expected(rows)


def test_empty_table(spark):
    assert join_similar_texts(spark.createDataFrame([], "doc_id long, text string, set_code int")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (300, 299)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{i: 1000 for i in range(1000, 1300)}, 299: 299, 300: 299}


def test_texts_that_share_an_id_keep_their_links(spark):
    text = lambda i, x: " ".join(f"{x}{i}w{k}" for k in range(30))
    rows = [(i + more, text(i, x) + end) for i in range(40) for x, more, end in (("a", 0, ""), ("b", 0, ""), ("a", 1000, " end"), ("b", 2000, " end"))]
    got = join_similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(got) == 160 and all(r.component_id == r.doc_id % 1000 for r in got)


def test_texts_made_of_common_passages(spark):
    r = random.Random(8)
    words = lambda n: [f"v{r.randrange(10**6)}" for _ in range(n)]
    passages = [words(60) for _ in range(3)]
    rows = []
    for i in range(150):  # most of each text is common to many; some texts have a near copy
        text = [w for p in r.sample(passages, 2) for w in p] + words(r.choice([8, 30, 45]))
        rows.append((i, " ".join(text)))
        if i % 5 == 0:
            text[r.randrange(len(text))] = "changed"
            rows.append((1000 + i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(str(tuple(x)) for x in join_similar_texts(df).collect()) == expected(rows)


def test_only_near_sets_are_compared(spark, monkeypatch):
    """Texts that share a long passage meet as candidates; those that differ in far more shingles than allowed go no further."""
    r = random.Random(5)
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(i, shared + " " + " ".join(f"w{r.randrange(10**6)}" for _ in range(60))) for i in range(30)]
    rows.append((30, rows[0][1] + " end"))
    compared = []
    verified = shingle_join._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(shingle_join, "_verified", counted)
    got = join_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(tuple(x)) for x in got) == expected(rows)
    assert sum(compared) == 1


def test_rows_perhaps_in_keeps_all_wanted(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 3 as other")
    wanted = rows.where("id % 50 = 0")
    kept = rows_perhaps_in(rows, wanted, ["id", "other"])
    assert kept.join(wanted, ["id", "other"]).count() == 400 and kept.count() < 2_500 and kept.columns == rows.columns
    assert rows_perhaps_in(rows, wanted.limit(0), ["id", "other"]).isEmpty()


def test_few_unwanted_rows_remain(spark):
    rows = spark.range(100_000)
    assert rows_perhaps_in(rows, rows.where("id < 3000"), ["id"]).count() < 3000 + 3000


def test_each_text_is_shuffled_once(spark):
    texts = spark.createDataFrame([(1, 10, "one"), (1, 10, "one"), (2, 20, "two"), (3, 20, "two")], "id long, text_code long, text string")
    sets = spark.createDataFrame([(7, 1, 10), (8, 2, 20), (8, 3, 20)], "set_code long, id long, text_code long")
    rows = spark.createDataFrame([(5, 7), (6, 7), (5, 8)], "a long, b long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = shingle_join._with_text(rows, "b", sets, texts)
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert sorted(map(tuple, found.collect())) == [(5, 7, "one"), (5, 8, "two"), (6, 7, "one")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) > 1 and sum("text#" in columns or "first#" in columns for columns in shuffled) == 1
