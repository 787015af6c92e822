"""Classifiers on held-out texts that the test makes up."""

import random

from caseflow.llm.language import train_languages
from caseflow.llm.toxicity import train_toxicity

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["str", "ünd", "ach", "ein"], "xc": ["ção", "que", "nho", "los"]}


def _text(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(2)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = _text(r, r.choice(list(SYLLABLES)), r.randrange(5, 200)).split()
        if toxic:  # stand-ins for insults, made up for the test
            words.insert(r.randrange(len(words)), r.choice(["grobnik", "flurbo"]))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int").repartition(3)
    model = train_toxicity(df.drop("toxic"), df.where("doc_id % 3 <> 0").select("doc_id", "toxic"))
    got = {x.doc_id: x.score for x in model.score(df.withColumnRenamed("toxic", "Score")).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values()) and got[5000] == got[5001] < 0.3
    held = [(got[i] >= 0.3) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert sum(held) >= 0.98 * len(held)
    assert train_toxicity(df.limit(0), df.limit(0)).score(df.limit(0)).count() == 0


def test_language_on_held_out_texts(spark):
    r = random.Random(4)
    rows = [(i, lang := r.choice(list(SYLLABLES)), _text(r, lang, r.randrange(3, 80))) for i in range(900)]
    df = spark.createDataFrame(rows + [(2000, "xa", None), (2001, "xa", "12 +- 3"), (2002, None, "kalo")], "doc_id long, lang string, text string")
    got = {x.doc_id: x for x in train_languages(df.where("doc_id % 3 <> 0"), most_rows=400).predict(df).collect()}
    assert sum(got[i].lang_pred == lang for i, lang, _ in rows if i % 3 == 0) >= 0.98 * 300
    assert (got[2000].lang_pred, got[2001].lang_pred, got[2002].lang_pred) == ("und", "und", "xa") and got[2000].score == 0
    assert {x.lang_pred for x in train_languages(df.limit(0)).predict(df).collect()} == {"und"}
