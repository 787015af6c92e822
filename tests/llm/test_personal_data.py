"""Personal data against Python's regular expressions; all addresses and numbers here are made up for the test."""

import random
import re

from caseflow.llm.personal_data import find_personal_data, sanitise


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def plain_spans(text):
    out = []
    count = lambda m: len(re.sub("[^0-9]", "", m))
    for kind, pattern, ok in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    ):
        out += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if ok(m[0])]
    return out


def test_spans_match_plain_patterns(spark):
    r = random.Random(6)
    parts = ["a.b", "@", "x1", ".", "com", " ", "12", "-", "255", "+", "(", "é", "0", "999", "4111 1111 1111 1111", "+49 (30) 123-4567", "10.0.0.7", "_", "😀", "j@x.org"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "", None, "a" * 20_000, "1 " * 60_000, "a@b" + ".c" * 30_000, "4" * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = find_personal_data(df, least_texts=10_000).collect()
    assert len(got) == len(texts)
    for x in got:
        assert [(s.kind, s.start, s.end) for s in x.spans] == plain_spans(texts[x.doc_id] or ""), texts[x.doc_id]


def test_revealing_words_are_taken_out(spark):
    rows = [(i, f"note {i} ask Grobnik at the desk: gro@x.org now", "z") for i in range(6)]
    rows += [(100 + i, f"note {i} ask at the desk, now or later", "z") for i in range(300)] + [(900, "Grobnik has left", "z"), (901, None, "z"), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Spans string")
    got = {(x.doc_id, x.text): x for x in find_personal_data(df).collect()}
    assert {(s.kind, s.value) for s in got[0, rows[0][1]].spans} == {("email", "gro@x.org"), ("remove", "Grobnik")}
    mild = {x.doc_id: x.text for x in sanitise(df, remove_at=1.1).collect()}
    assert mild[3] == "note 3 ask [WORD] at the desk: [EMAIL] now"
    clean = {x.doc_id: x for x in sanitise(df).collect()}
    assert clean[3].text == "note 3 ask  at the desk: [EMAIL] now" and clean[3].Spans == "z"
    assert clean[105].text == rows[11][1] and clean[900].text == "Grobnik has left"
    assert sanitise(df.limit(0)).count() == 0


def test_copies_do_not_hide_revealing_words(spark):
    rows = [(i, f"note {i % 3} ask Grobnik at the desk: gro@x.org now") for i in range(60)] + [(100 + i, f"note {i} ask at the desk, now or later") for i in range(300)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where("doc_id < 100").collect()
    assert len(got) == 60 and all({(s.kind, s.value) for s in x.spans} == {("email", "gro@x.org"), ("remove", "Grobnik")} for x in got)


def test_columns_of_any_name_stay(spark):
    rows = [(1, "write to ann@example.org or +49 30 1234567 89", "a", "b", "c", 4)]  # made up for the test
    df = spark.createDataFrame(rows, "doc_id long, text string, _general string, _copy string, copy string, row int")
    assert find_personal_data(df).select(*df.columns).first() == df.first() and find_personal_data(df).columns == [*df.columns, "spans"]
    got = sanitise(df)
    assert got.columns == df.columns and tuple(got.first()) == (1, "write to [EMAIL] or [PHONE]", "a", "b", "c", 4)


def test_many_matches_in_one_text(spark):
    text = " ".join(f"u{i}@x.org" for i in range(20_000))  # made up for the test
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = find_personal_data(df).first().spans
    assert len(spans) == 20_000 and all(text[s.start : s.end] == s.value for s in spans)
    assert sanitise(df).first().text == " ".join(["[EMAIL]"] * 20_000)
