"""Breach-risk scoring: which studies are likely to breach their turnaround SLA, learned from completed ones.

A logistic regression from Spark ML over features of the study row alone (modality, branch, creation hour
and weekday, procedure count, eligibility, age group). Training and scoring are distributed Spark jobs;
the fitted model is a few hundred coefficients.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import ReportConfig
from caseflow.operators.keys import materialize
from caseflow.plans.studies import with_study_attributes
from caseflow.plans.turnaround import tat_sla_breach
from caseflow.session import work_root

CATEGORICAL = ("modality", "client", "hour", "weekday", "report_type", "in_report_type", "patient_type")


def breach_labels(metrics: DataFrame, studies: DataFrame, cfg: ReportConfig) -> DataFrame:
    """1 when any metrics row with a turnaround breaches, 0 when none does; studies without one have no label."""
    rows = tat_sla_breach(metrics, studies, cfg.sla_rules, cfg.sla_mode).where(F.col("tat_minutes").isNotNull())
    return rows.groupBy("study_id").agg(F.max("tat_breach").cast("double").alias("label"))


def study_features(studies: DataFrame, cfg: ReportConfig) -> DataFrame:
    s = with_study_attributes(studies, cfg.procedures)
    return s.select(
        F.col("id").alias("study_id"),
        F.coalesce(F.col("modality"), F.lit("?")).alias("modality"),
        F.coalesce(F.col("client_fk").cast("string"), F.lit("?")).alias("client"),
        F.hour("created_at").cast("string").alias("hour"),
        F.dayofweek("created_at").cast("string").alias("weekday"),
        "report_type", "in_report_type", "patient_type",
        F.col("study_count").cast("double").alias("procedures"),
    )


def is_holdout(study_id) -> F.Column:
    return F.pmod(study_id, F.lit(5)) == 0


def tat_breach_risk(metrics: DataFrame, studies: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fit on labelled studies whose id is not a multiple of 5, score every study.

    The model is stored and loaded again before it scores: a freshly fitted one carries its training summary, and with it
    the session, which Spark cannot send to tasks once any query of the session has used an ``Observation``.
    """
    feats = study_features(studies, cfg)
    labels = breach_labels(metrics, studies, cfg).withColumnRenamed("study_id", "_sid")
    train = materialize(feats.join(labels, feats["study_id"] == labels["_sid"], "inner").where(~is_holdout(F.col("study_id"))))
    indexed = [f"{c}_i" for c in CATEGORICAL]
    encoded = [f"{c}_v" for c in CATEGORICAL]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, "procedures"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train)
    path = f"{work_root(studies.sparkSession)}/risk-model-{uuid.uuid4().hex}"
    model.save(path)
    scored = PipelineModel.load(path).transform(feats)
    return scored.select("study_id", vector_to_array("probability")[1].alias("breach_probability"))
