"""Jobs without exact SQL: the breach-risk model against held-out studies, and the approximate aggregates
against brute-force exact answers."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from caseflow import queries as Q
from caseflow.plans.risk import breach_labels, is_holdout


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_breach_risk_auc_on_held_out_studies(spark, root):
    scores = Q.tat_breach_risk_model(spark, root)
    t = Q._tables(spark, root)
    assert scores.count() == t["studies"].count()
    labels = breach_labels(t["tat_metrics"], t["studies"], Q.DEPLOYMENT)
    held = scores.join(labels, "study_id").where(is_holdout(F.col("study_id")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability", labelCol="label").evaluate(held)
    assert auc >= 0.62
    bounds = scores.agg(F.min("breach_probability"), F.max("breach_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_breach_risk_after_an_observed_query(spark, data_dir):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    rows = Q.tat_breach_risk_model(spark, str(data_dir / "sf0.001")).collect()
    assert rows and all(0.0 <= r.breach_probability <= 1.0 for r in rows)


def test_quantiles_are_values_within_rank_tolerance(spark, root):
    got = {r.modality: r for r in Q.approx_tat_quantiles_by_modality(spark, root).collect()}
    t = Q._tables(spark, root)
    rows = Q.TA.tat_sla_breach(t["tat_metrics"], t["studies"]).where(F.col("tat_minutes").isNotNull())
    exact = {}
    for r in rows.select("modality", "tat_minutes").collect():
        exact.setdefault(r.modality, []).append(r.tat_minutes)
    assert set(got) == set(exact)
    for modality, values in exact.items():
        values.sort()
        n = len(values)
        g = got[modality]
        assert g.rows == n and g.p50 <= g.p90 <= g.p99
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - want_rank) for rk in ranks) <= 0.01 * n + 1e-9


def test_distinct_patients_within_tolerance(spark, root):
    got = {r.client_fk: r for r in Q.approx_distinct_patients_by_branch(spark, root).collect()}
    s = Q._tables(spark, root)["studies"]
    exact = {r.client_fk: r for r in s.groupBy("client_fk").agg(
        F.count(F.lit(1)).alias("studies"), F.count_distinct("patient_id").alias("patients")).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k].studies == e.studies
        if e.patients < 100:
            assert got[k].patients_estimate == e.patients
        else:
            assert abs(got[k].patients_estimate - e.patients) <= 0.05 * e.patients
