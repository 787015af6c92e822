"""Runnable jobs: one function per query, each taking a session and the folder holding the input tables.

They run with the deployment profile below. Library users who need other parameters call the functions in
``caseflow.plans`` with their own ``ReportConfig``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import ReportConfig
from caseflow.operators.keys import materialize
from caseflow.plans import latest as LT
from caseflow.plans import reports as R
from caseflow.plans.reports import report_order
from caseflow.plans import studies as ST
from caseflow.plans.cohort import Cohort, month_bounds, resolve_as_of, tenant_month_cohort as _cohort_frame
from caseflow.operators.logs import status_milestones as _milestones
from caseflow.plans import qc as QC
from caseflow.plans import rollups as RU
from caseflow.plans import status as SS
from caseflow.plans import turnaround as TA
from caseflow.plans import history as HI
from caseflow.plans import reconcile as RC
from caseflow.plans import refresh_history as RH
from caseflow.plans import risk as RK
from caseflow.plans import validation as V
from caseflow.plans.forecast import study_arrival_forecast as _forecast
from caseflow.plans.cohort import monthly_cohort_studies, multi_tenant_cohort_studies
from caseflow.sinks.refresh import read_report, refresh_reports
from caseflow.sinks.quarantine import quarantine, quarantine_bad_rows, read_bad_rows
from caseflow.sinks.sheets import export_report_sheets
from caseflow.sinks.snapshots import FAILED, SnapshotStore, new_run_id
from caseflow.sources.local_time import land_local_tables
from caseflow.sources.schemas import CHILD_KEYS
from caseflow.streaming import jobs as SJ
from caseflow.streaming.extracts import state_of_extract
from caseflow.session import ensure_checkpoint_dir, work_root
from caseflow.sources.tables import Tables
from caseflow.sources.warehouse import SourceSpec, extract_tables

# Deployment profile: the hospital group the hourly reports serve, its automation reader accounts and the
# case-link host. The month is cut at the newest study of the loaded tables, so a replay of an extract shows
# the month as it stood when the extract was taken.
DEPLOYMENT = ReportConfig(
    tenant="ashvara",
    automation_ids=(4417, 4418, 4421, 5230, 5231, 6602, 6603),
    link_prefix="https://cases.example/",
    as_of=C.AS_OF_LATEST_STUDY,
    timezone="Asia/Kolkata",
)


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, root)


def _cohort(spark: SparkSession, root: str, cfg: ReportConfig = DEPLOYMENT) -> Cohort:
    tables = _tables(spark, root)
    as_of = resolve_as_of(tables, cfg)
    return Cohort.build(tables, cfg, as_of)


# Reports -------------------------------------------------------------------------------------------------


def _published(spark: SparkSession, report: DataFrame, target: str) -> DataFrame:
    """Publishes a report to its own target and returns its rows; an empty one leaves the previous snapshot."""
    outcome = SnapshotStore(spark, work_root(spark) + "/reports").publish(report, target, on_empty=DEPLOYMENT.on_empty)
    if outcome.status == FAILED:
        raise RuntimeError(f"{target} was not published: {outcome.error}")
    return report_order(spark.read.schema(report.schema).parquet(outcome.path)) if outcome.path else report


def case_detail_report(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, R.case_detail(_cohort(spark, root), ordered=False), "case_detail")


def case_detail_report_first_match_sla(spark: SparkSession, root: str) -> DataFrame:
    from dataclasses import replace

    report = R.case_detail(_cohort(spark, root, replace(DEPLOYMENT, sla_mode="first_match")), ordered=False)
    return _published(spark, report, "case_detail_first_match")


def qc_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, R.qc_rejections(_cohort(spark, root), ordered=False), "qc_rejections")


def qc_rejection_report_type_defaults(spark: SparkSession, root: str) -> DataFrame:
    from dataclasses import replace

    return R.qc_rejections(_cohort(spark, root, replace(DEPLOYMENT, fill="type_defaults")))


def pending_cases_report(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, R.pending_cases(_cohort(spark, root), ordered=False), "pending_cases")


def automation_inout_report(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, R.automation_inout(_cohort(spark, root), ordered=False), "automation_inout")


# Building blocks -----------------------------------------------------------------------------------------


def tenant_month_cohort(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return _cohort_frame(tables, DEPLOYMENT, resolve_as_of(tables, DEPLOYMENT))


def study_rules_parse(spark: SparkSession, root: str) -> DataFrame:
    return ST.study_rules_parse(_tables(spark, root)["studies"])


def study_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return ST.study_eligibility(_tables(spark, root)["studies"], DEPLOYMENT)


def patient_age_group(spark: SparkSession, root: str) -> DataFrame:
    return ST.patient_age_group(_tables(spark, root)["studies"])


def study_organ(spark: SparkSession, root: str) -> DataFrame:
    return ST.study_organ(_tables(spark, root)["studies"])


def latest_report_per_study(spark: SparkSession, root: str) -> DataFrame:
    return LT.latest_report_per_study(_tables(spark, root)["reports"])


def latest_reporter_label(spark: SparkSession, root: str) -> DataFrame:
    return LT.latest_reporter_label(_tables(spark, root)["study_statuses"], DEPLOYMENT.automation_ids)


def author_automation_label(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return LT.author_automation_label(t["studies"], LT.latest_report_per_study(t["reports"]), DEPLOYMENT.automation_ids)


def latest_author_name(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return LT.latest_author_name(LT.latest_report_per_study(t["reports"]), t["ancillaries"])


def latest_ai_classification(spark: SparkSession, root: str) -> DataFrame:
    return LT.latest_ai_classification(_tables(spark, root)["ai_model_responses"])


def study_latest_classification(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return LT.study_latest_classification(LT.latest_report_per_study(t["reports"]), t["ai_model_responses"])


def latest_skip_reason(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return LT.latest_skip_reason(t["ai_study_logs"], t["ai_skip_reasons"])


def status_milestones(spark: SparkSession, root: str) -> DataFrame:
    return _milestones(_tables(spark, root)["study_statuses"])


def qc_rejection_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return QC.qc_rejection_rollup(t["report_qcs"], t["reports"], t["ancillaries"])


def open_studies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return SS.open_studies(t["studies"], t["study_statuses"], DEPLOYMENT.terminal_statuses)


def reopened_studies(spark: SparkSession, root: str) -> DataFrame:
    return SS.reopened_studies(_tables(spark, root)["study_statuses"], DEPLOYMENT.terminal_statuses)


def time_to_first_assignment(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return SS.time_to_first_assignment(t["studies"], t["study_statuses"])


def tat_sla_breach(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TA.tat_sla_breach(t["tat_metrics"], t["studies"], DEPLOYMENT.sla_rules, "lowest_match")


def tat_sla_breach_first_match(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TA.tat_sla_breach(t["tat_metrics"], t["studies"], DEPLOYMENT.sla_rules, "first_match")


def approx_tat_quantiles_by_modality(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TA.approx_tat_quantiles_by_modality(t["tat_metrics"], t["studies"])


def approx_distinct_patients_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return RU.approx_distinct_patients_by_branch(_tables(spark, root)["studies"])


# Rollups of the reports ----------------------------------------------------------------------------------


def daily_volume_tat_summary(spark: SparkSession, root: str) -> DataFrame:
    return RU.daily_volume_tat_summary(R.case_detail(_cohort(spark, root), ordered=False))


def hourly_activation_volume(spark: SparkSession, root: str) -> DataFrame:
    return RU.hourly_activation_volume(R.case_detail(_cohort(spark, root), ordered=False))


def breach_rate_by_modality_shift(spark: SparkSession, root: str) -> DataFrame:
    return RU.breach_rate_by_modality_shift(R.case_detail(_cohort(spark, root), ordered=False))


def automation_coverage_by_organ(spark: SparkSession, root: str) -> DataFrame:
    return RU.automation_coverage_by_organ(R.automation_inout(_cohort(spark, root), ordered=False))


def automation_skip_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return RU.automation_skip_reason_counts(R.automation_inout(_cohort(spark, root), ordered=False))


def pending_backlog_by_client(spark: SparkSession, root: str) -> DataFrame:
    return RU.pending_backlog_by_client(R.pending_cases(_cohort(spark, root), ordered=False))


def pending_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Ages at the end of the reported day, or now while that day still runs."""
    cohort = _cohort(spark, root)
    day_end = month_bounds(cohort.as_of)[1]
    return RU.pending_age_buckets(R.pending_cases(cohort, ordered=False), min(day_end, DEPLOYMENT.local_time()))


def qc_rejection_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    c = _cohort(spark, root)
    rollup = QC.qc_rejection_rollup(c.report_log("report_qcs"), c.reports(), c.tables["ancillaries"])
    return RU.qc_rejection_daily_summary(c.studies, rollup)


def _cohort_classification_and_qc(cohort: Cohort) -> DataFrame:
    ids = cohort.studies.select(F.col("id").alias("study_id"), "modality")
    cls = LT.study_latest_classification(cohort.latest_reports(), cohort.report_log("ai_model_responses"))
    rollup = QC.qc_rejection_rollup(cohort.report_log("report_qcs"), cohort.reports(), cohort.tables["ancillaries"])
    return RU.study_classification_and_qc(ids, cls, rollup)


def ai_classification_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RU.ai_classification_distribution(_cohort_classification_and_qc(_cohort(spark, root)))


def ai_classification_vs_rejection(spark: SparkSession, root: str) -> DataFrame:
    return RU.ai_classification_vs_rejection(_cohort_classification_and_qc(_cohort(spark, root)))


def reported_vs_authored_mismatch(spark: SparkSession, root: str) -> DataFrame:
    c = _cohort(spark, root)
    ids = c.studies.select(F.col("id").alias("study_id"), "client_name")
    return RU.reported_vs_authored_mismatch(
        ids, c.log("study_statuses", "study_fk"), c.reports(), DEPLOYMENT.automation_ids
    )


# Tenant and whole-history views --------------------------------------------------------------------------


def tenant_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    return RU.tenant_open_backlog(_tables(spark, root), DEPLOYMENT)


def month_over_month_volume(spark: SparkSession, root: str) -> DataFrame:
    return RU.month_over_month_volume(_tables(spark, root), DEPLOYMENT)


def eligibility_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return RU.eligibility_rule_audit(t["studies"], t["reports"], DEPLOYMENT)


def automation_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return RU.automation_monthly_trend(t["studies"], t["reports"], DEPLOYMENT)


def radiologist_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return RU.radiologist_rejection_rates(t["reports"], t["report_qcs"], t["ancillaries"])


def qc_reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return RU.qc_reviewer_activity(_tables(spark, root)["report_qcs"])


def unmeasured_completions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TA.unmeasured_completions(t["studies"], t["study_statuses"], t["tat_metrics"], DEPLOYMENT.sla_rules)


def automation_turnaround_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return TA.automation_turnaround_comparison(
        t["studies"], t["reports"], t["tat_metrics"], t["report_qcs"], DEPLOYMENT.automation_ids, DEPLOYMENT.sla_rules)


def hourly_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return SS.hourly_open_backlog(t["studies"], t["branches"], t["study_statuses"], DEPLOYMENT.terminal_statuses)


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return SS.status_dwell_times(t["study_statuses"], t["studies"])


def study_timeline(spark: SparkSession, root: str) -> DataFrame:
    return HI.study_timeline(_tables(spark, root))


def patient_prior_studies(spark: SparkSession, root: str) -> DataFrame:
    return HI.patient_prior_studies(_tables(spark, root), DEPLOYMENT.tenant)


def reader_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return HI.reader_monthly_workload(t["reports"], t["studies"], t["ancillaries"])


FORECAST_START = dt.date(2026, 12, 18)


def study_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(_tables(spark, root)["studies"], FORECAST_START)


def stale_report_periods(spark: SparkSession, root: str) -> DataFrame:
    return RH.stale_report_periods(refresh_log_history(spark, root))


def refresh_log_history(spark: SparkSession, root: str) -> DataFrame:
    return RH.refresh_log_history(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("refresh_log", "refresh_stamps")))


# Validation ------------------------------------------------------------------------------------------------


def source_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return V.source_table_profile(_tables(spark, root))


def orphan_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counts per child table; the orphan rows themselves go to a quarantine folder per child."""
    t = _tables(spark, root)
    run_id, orphans = new_run_id(), {}
    for child, key, parent, parent_key in CHILD_KEYS:
        label, rows = f"{child}.{key}", V.orphan_rows(t, child, key, parent, parent_key)
        orphans[label] = spark.read.schema(rows.schema).parquet(quarantine(rows, work_root(spark), label, run_id))
    return V.orphan_log_rows(t, orphans)


def tat_metric_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Inconsistent turnaround rows, written to quarantine and read back from there."""
    flagged = TA.tat_metric_consistency(_tables(spark, root)["tat_metrics"])
    return spark.read.schema(flagged.schema).parquet(quarantine(flagged, work_root(spark), "tat_metrics"))


def tat_metric_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return TA.tat_metric_duplicates(_tables(spark, root)["tat_metrics"])


def tat_metrics_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The bad rows of this run, from the table that keeps those of all runs."""
    run_id = quarantine_bad_rows(_tables(spark, root), work_root(spark))
    return read_bad_rows(spark, work_root(spark)).where(F.col("run_id") == run_id).select(
        "run_id", "source", "issue", "parent_key", "row_time", "record")


# Loading ---------------------------------------------------------------------------------------------------

TIMED_TABLES = ("studies", "study_statuses", "reports", "tat_metrics", "ai_model_responses", "report_qcs", "ai_study_logs")


def local_time_load(spark: SparkSession, root: str) -> DataFrame:
    """Lands the tables that keep UTC instants with the wall-clock times of the business zone; returns the studies."""
    frames = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in TIMED_TABLES}
    landed = land_local_tables(frames, DEPLOYMENT.timezone, f"{work_root(spark)}/local/{new_run_id()}")
    return landed["studies"].select(F.col("id").alias("study_id"), F.col("client_fk").alias("client_id"), "created_at",
                                    F.to_date("created_at").alias("study_date"))


# Publishing and multi-run jobs ----------------------------------------------------------------------------

# Other hospital groups served alongside the main tenant, for the multi-tenant run. 'ashvaram' is a subset of
# 'ashvara', so its branches appear under both.
OTHER_TENANTS = ("ashvaram", "blue ridge", "corvell")


def report_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The hourly refresh under the shared work folder; returns the outcome of each report."""
    store = SnapshotStore(spark, work_root(spark) + "/reports")
    return refresh_reports(spark, _tables(spark, root), DEPLOYMENT, store)


def report_sheet_export(spark: SparkSession, root: str) -> DataFrame:
    """The four reports as delimited text for spreadsheet users; returns what became of each."""
    return export_report_sheets(_tables(spark, root), DEPLOYMENT, SnapshotStore(spark, work_root(spark) + "/sheets"))


def report_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the case detail report and return what a reader of its target sees afterwards."""
    store = SnapshotStore(spark, work_root(spark) + "/reports")
    report = R.case_detail(_cohort(spark, root), ordered=False)
    outcome = store.publish(report, "case_detail", on_empty=DEPLOYMENT.on_empty)
    if outcome.status == FAILED:
        raise RuntimeError(f"case_detail was not published: {outcome.error}")
    seen = read_report(store, "case_detail")
    return report.limit(0) if seen is None else seen  # never published: no rows


def multi_tenant_case_detail(spark: SparkSession, root: str) -> DataFrame:
    """Case detail for several tenants in one job, each row tagged with its tenant; one snapshot per tenant."""
    tenants = (DEPLOYMENT.tenant, *OTHER_TENANTS)
    tables = _tables(spark, root)
    as_of = resolve_as_of(tables, DEPLOYMENT)
    studies = multi_tenant_cohort_studies(tables, DEPLOYMENT, tenants, as_of)
    cohort = Cohort.build(tables, DEPLOYMENT, as_of, studies=studies, tags=("tenant",))
    rows = materialize(R.case_detail(cohort, ordered=False), partition_by=("tenant",))
    for tenant in tenants:
        _published(spark, rows.where(F.col("tenant") == tenant), f"case_detail_of_{tenant}")
    return rows


def monthly_case_detail_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Case detail of every past month of the tenant as it stood on the month's last day, one partition per
    month."""
    tables = _tables(spark, root)
    cohort = Cohort.build(tables, DEPLOYMENT, None, studies=monthly_cohort_studies(tables, DEPLOYMENT),
                          tags=("report_month",))
    df = R.case_detail(cohort, ordered=False)
    store = SnapshotStore(spark, work_root(spark) + "/reports")
    outcome = store.publish(df, "case_detail_monthly", partition_by=("report_month",))
    if outcome.status == FAILED:
        raise RuntimeError(f"{outcome.target} was not published: {outcome.error}")
    return spark.read.schema(df.schema).parquet(outcome.path).select(*df.columns) if outcome.path else df


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return RC.report_reconciliation(_cohort(spark, root))


# Streaming jobs --------------------------------------------------------------------------------------------


def _state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Where a job keeps its state on the tables at ``root``, so that its next run reads only what is new there."""
    return f"{work_root(spark)}/streams/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()}"


def _stream_dirs(spark: SparkSession, job: str, root: str, streamed: tuple[str, ...], lookups: tuple[str, ...] = ()) -> tuple[str, str]:
    """Table and checkpoint of a job; new ones if input files that it has read were replaced."""
    base = state_of_extract(spark, _state_dir(spark, job, root), [_table_glob(root, n) for n in streamed], [_table_glob(root, n) for n in lookups])
    return base + "/table", base + "/checkpoint"


def _table_glob(root: str, name: str) -> str:
    """A stream source path matching exactly the table's file or folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def streaming_status_milestones(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "status_milestones", root, ("study_statuses",))
    return SJ.run_status_milestones(spark, _table_glob(root, "study_statuses"), table, ckpt).read()


def streaming_latest_report_upsert(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "latest_report", root, ("reports",))
    return SJ.run_latest_report(spark, _table_glob(root, "reports"), table, ckpt).read()


def streaming_skip_reason_latest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    table, ckpt = _stream_dirs(spark, "skip_reason", root, ("ai_study_logs",), ("ai_skip_reasons",))
    return SJ.run_skip_reason_latest(spark, _table_glob(root, "ai_study_logs"), t["ai_skip_reasons"], table, ckpt).read()


def streaming_qc_rejection_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    table, ckpt = _stream_dirs(spark, "qc_rollup", root, ("report_qcs",), ("reports", "ancillaries"))
    return SJ.run_qc_rejection_rollup(
        spark, _table_glob(root, "report_qcs"), t["reports"], t["ancillaries"], table, ckpt
    ).read()


def streaming_open_studies(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "open_studies", root, ("studies", "study_statuses"))
    return SJ.run_open_studies(
        spark, _table_glob(root, "studies"), _table_glob(root, "study_statuses"), table, ckpt
    ).read()


def streaming_hourly_assignments(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "hourly_assignments", root, ("study_statuses",))
    return SJ.hourly_assignments_view(SJ.run_hourly_assignments(spark, _table_glob(root, "study_statuses"), table, ckpt))


def streaming_tat_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    table, ckpt = _stream_dirs(spark, "tat_breach_alerts", root, ("tat_metrics",), ("studies",))
    path = SJ.run_tat_breach_alerts(spark, _table_glob(root, "tat_metrics"), t["studies"], table, ckpt)
    return spark.read.schema(SJ.ALERT_SCHEMA).parquet(path)


def tat_breach_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return RK.tat_breach_risk(t["tat_metrics"], t["studies"], DEPLOYMENT)


def warehouse_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Copy the eleven tables of a Parquet replica at ``root`` into a new landing folder of the cluster and
    return, per table, its landed row count."""
    out_root = f"{work_root(spark)}/landing/{new_run_id()}"
    spec = SourceSpec(fmt="parquet", path_template=root.rstrip("/") + "/{name}.parquet")
    landed = extract_tables(spark, spec, out_root)
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, p in ((r.table_name, r.path) for r in landed.collect())
    ]
    from functools import reduce

    return reduce(DataFrame.unionByName, counts)


INCREMENTAL_INPUTS = ("studies", "branches", "tat_metrics", "reports", "study_statuses", "ai_model_responses")


def incremental_case_detail_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run of the case detail snapshot over the tables at ``root``: what changed since the last one."""
    from caseflow.streaming.incremental import refresh_case_detail

    sources = {n: _table_glob(root, n) for n in INCREMENTAL_INPUTS}
    state = state_of_extract(spark, _state_dir(spark, "case_detail", root), list(sources.values()))
    return refresh_case_detail(spark, sources, DEPLOYMENT, state)
