"""Expression tables: each rule of the reports on hand-picked values, boundaries and NULLs included."""

import pytest
from pyspark.sql import functions as F

from caseflow.functions import labels as L
from caseflow.functions.rules import with_rules_columns

# (rules text, study name, procedure count, mod_study code)
RULES_CASES = [
    ('{"list":["CT Brain"],"mod_study":43}', "CT Brain", 1, 43),
    ('{"list":[["XRAY","Radiograph","Chest"]],"mod_study":"43"}', "XRAY Radiograph Chest", 1, 43),
    ('{\\"list\\":[\\"CT Brain\\",\\"CT PNS\\"]}', "CT Brain CT PNS", 2, 0),
    ('"{\\"list\\":[\\"CT Brain\\",\\"CT PNS\\"],\\"mod_study\\":43}"', "CT Brain CT PNS", 0, 43),
    ('{"x":{"list":["MRI L-S_Spine"],"mod_study":43}}', "MRI L S Spine", 0, 43),
    ('{"list": ["CT Brain"], "mod_study": 43}', "CT Brain", 1, 0),
    ('{"list":"[1,2]"}', "1 2", 0, 0),
    ('{"list":["a]b","Tête"]}', "a b Tête", 2, 0),
    ('{"list":["a","b"],"z":', "a b", 0, 0),
    ('{"list":[]}', "", 0, 0),
    ("junk", "", 0, 0),
    ("", "", 0, 0),
    (None, "", 0, 0),
    ('{"list":["x"],"mod_study":-7}', "x", 1, -7),
    ('{"list":["x"],"mod_study":"abc"}', "x", 1, 0),
]


def test_rules_parsing(spark):
    df = spark.createDataFrame(
        [(i, "CT", r) for i, (r, *_rest) in enumerate(RULES_CASES)], "id long, modalities string, rules string"
    )
    got = {r.id: r for r in with_rules_columns(df).collect()}
    for i, (rules, name, count, code) in enumerate(RULES_CASES):
        assert (got[i].study_name, got[i].study_count, got[i].mod_study_code) == (name, count, code), rules


def test_special_xray_needs_exact_modality(spark):
    df = spark.createDataFrame(
        [(1, "XRAY", '{"mod_study":43}'), (2, "XRAY ", '{"mod_study":43}'), (3, "xray", '{"mod_study":43}'),
         (4, "XRAY", '{"mod_study":44}'), (5, None, '{"mod_study":43}')],
        "id long, modalities string, rules string",
    )
    got = {r.id: r.modality for r in with_rules_columns(df).collect()}
    assert got == {1: "XRAY Special", 2: "XRAY ", 3: "xray", 4: "XRAY", 5: None}


@pytest.mark.parametrize(
    "name,count,strict,loose",
    [
        ("CT Brain", 1, "BIONIC", "BIONIC"),
        ("MRI Lumbar Spine", 1, "BIONIC", "BIONIC"),
        ("xray radiograph spine", 1, "BIONIC", "BIONIC"),
        ("CT Brain Contrast", 1, "NON-BIONIC", "BIONIC"),
        ("CT Brain CT PNS", 2, "NON-BIONIC", "BIONIC"),
        ("ct brain", 1, "NON-BIONIC", "NON-BIONIC"),
        ("MRI spine", 1, "NON-BIONIC", "NON-BIONIC"),
        ("CT Abdomen", 1, "NON-BIONIC", "NON-BIONIC"),
        ("", 0, "NON-BIONIC", "NON-BIONIC"),
        ("MRI Lumbar Spine", 3, "NON-BIONIC", "BIONIC"),
    ],
)
def test_eligibility(spark, name, count, strict, loose):
    row = spark.range(1).select(
        L.strict_eligibility(F.lit(name), F.lit(count)).alias("s"), L.loose_eligibility(F.lit(name)).alias("l")
    ).first()
    assert (row.s, row.l) == (strict, loose)


SLA_LAST_OK = {"XRAY": 60, "XRAY Special": 60, "CT": 180, "SPECT": 180, "PET-CT": 180, "MRI": 240, "NM": 1440}


def test_sla_lowest_match(spark):
    rows = []
    for modality, ok in SLA_LAST_OK.items():
        rows += [(modality, float(ok), 0), (modality, ok + 0.01, 1)]
    rows += [("US", 10_000.0, 0), (None, 10_000.0, 0), ("CT", None, 0), ("xray", 10_000.0, 0)]
    df = spark.createDataFrame(rows, "m string, t double, want int")
    got = df.select("want", L.sla_breach(F.col("m"), F.col("t")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_sla_first_match_gives_special_xray_its_limit(spark):
    df = spark.createDataFrame(
        [("XRAY Special", 90.0, 0), ("XRAY Special", 180.5, 1), ("XRAY", 61.0, 1), ("SPECT", 181.0, 1),
         ("US", 5000.0, 0), (None, 5000.0, 0), ("MRI", None, 0)],
        "m string, t double, want int",
    )
    got = df.select("want", L.sla_breach(F.col("m"), F.col("t"), mode="first_match").alias("got")).collect()
    assert all(r.want == r.got for r in got)


@pytest.mark.parametrize(
    "age,value,group",
    [
        ("14", 14, "Pediatric"), ("", 0, "Pediatric"), ("NA", 0, "Pediatric"), ("15", 15, "Elder"),
        ("045Y", 45, "Elder"), ("18 months", 18, "Elder"), ("2Y6M", 26, "Elder"), ("1.5", 15, "Elder"),
        (None, None, "Elder"), ("12345678901", 0, "Pediatric"), ("٣٤", 0, "Pediatric"), (" 72 Y ", 72, "Elder"),
    ],
)
def test_age_group(spark, age, value, group):
    row = spark.createDataFrame([(age,)], "a string").select(
        L.age_digits_value(F.col("a")).alias("v"), L.age_group(F.col("a")).alias("g")
    ).first()
    assert (row.v, row.g) == (value, group)


def test_shift_and_hour_bucket(spark):
    df = spark.createDataFrame([(8,), (19,), (7,), (20,), (None,)], "h int")
    got = [r.s for r in df.select(L.shift(F.col("h")).alias("s")).collect()]
    assert got == ["8AM - 8PM", "8AM - 8PM", "8PM - 8AM", "8PM - 8AM", "8PM - 8AM"]


def test_organ(spark):
    df = spark.createDataFrame([("XRAY Radiograph Chest",), ("CT Brain CT PNS",), ("Spine",), ("",)], "n string")
    assert [r.o for r in df.select(L.organ(F.col("n")).alias("o")).collect()] == ["Chest", "PNS", "Spine", ""]


@pytest.mark.parametrize(
    "findings,want",
    [
        ('{"findings":{"case_type":{"classification":"abnormal"}}}', "abnormal"),
        ('{"findings":{"case_type":{"classification":" Normal "}}}', " Normal "),
        ('{"findings":{"case_type":{"classification":""}}}', "No Classification Found"),
        ('{"findings":{"case_type":{"classification":3}}}', "No Classification Found"),
        ('{"id":1,"id":2,"findings":{"case_type":{"classification":"normal","p":1,"p":2}}}', "normal"),
        ('{"findings":{"case_type":{}}}', "No Classification Found"),
        ('{"error":"timeout"}', "No Classification Found"),
        ('{"findings":{"case_type":{"classification":"normal"', "No Classification Found"),
        ("junk", "No Classification Found"),
        (None, "No Classification Found"),
    ],
)
def test_classification(spark, findings, want):
    row = spark.createDataFrame([(findings,)], "f string").select(L.classification(F.col("f")).alias("c")).first()
    assert row.c == want


def test_text_behind_a_json_value_makes_it_invalid(spark):
    from caseflow.functions.labels import classification
    from caseflow.functions.rules import study_count

    good = '{"findings": {"case_type": {"classification": "normal"}}}'
    rows = [('{"list":["a","b"]}', good), (' {"list":["a","b"]} ', good + " "), ('{"list":["a","b"]} tail', good + "x"),
            ('{"list":["a","b"]},1', good + ", {}"), ('{"list":["a","b"]}}', good + "}"), ('{"list":["a"]}, "w": 2', good + ', "w": 2')]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i long, rules string, findings string")
    got = df.select("i", study_count(F.col("rules")), classification(F.col("findings"))).orderBy("i").collect()
    none = "No Classification Found"
    assert [tuple(r)[1:] for r in got] == [(2, "normal")] * 2 + [(0, none)] * 4


def test_repeated_keys_are_valid_json(spark):
    from caseflow.functions.rules import study_count

    texts = ['{"x":1,"x":2,"list":["a","b"]}', '{"list":["a",{"y":1,"y":2}]}', '{"list":"[1,2]"}', '{"list":[1]},"w":{"list":[1]}', "{'list':[1]}", "[1]", "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(study_count(F.col("t"))).collect()] == [2, 2, 0, 0, 0, 0, 0]
