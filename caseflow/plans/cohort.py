"""The cohort every report starts from, and the restricted logs built on it.

The cohort is one tenant's studies created from the first day of the ``as_of`` month through ``as_of``. It is
small next to the history, so it is materialized once, and its study keys restrict each log with a
semi join before any grouping: logs are reduced only for cohort studies, never over all history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import config as C
from caseflow.config import ReportConfig
from caseflow.functions.labels import ntz_literal
from caseflow.operators.keys import materialize, restrict
from caseflow.operators.logs import status_summary
from caseflow.plans.latest import latest_report_per_study, study_latest_classification
from caseflow.plans.studies import with_study_attributes
from caseflow.sources.tables import Tables


def resolve_as_of(tables: Tables, cfg: ReportConfig, now: dt.datetime | None = None) -> dt.date:
    """One ``as_of`` date for a whole run that starts at the wall-clock time ``now``, by default the present one."""
    as_of, today = cfg.as_of, (now or cfg.local_time()).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    if as_of in (None, C.AS_OF_TODAY):
        return today
    if as_of == C.AS_OF_LATEST_STUDY:
        latest = tables["studies"].agg(F.max("created_at")).first()[0]
        return latest.date() if latest is not None else today
    return dt.date.fromisoformat(str(as_of))


def month_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[first day of the month 00:00, the day after ``as_of`` 00:00): the window as a timestamp range, which
    the Parquet reader can prune on, rather than a date function of the column, which it cannot."""
    start = dt.datetime(as_of.year, as_of.month, 1)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    return start, end


def tenant_branches(branches: DataFrame, tenant: str) -> DataFrame:
    """Branches whose lower-cased name contains the lower-cased tenant text; NULL names are out."""
    return branches.where(F.lower(F.col("client_name")).contains(tenant.lower())).select(
        F.col("id").alias("_branch_id"), "client_name"
    )


def tenant_studies(tables: Tables, tenant: str, start: dt.datetime | None = None, end: dt.datetime | None = None):
    """Studies of the tenant's branches, optionally within ``[start, end)`` of creation, with ``client_name``."""
    s = tables["studies"]
    if start is not None:
        s = s.where((F.col("created_at") >= ntz_literal(start)) & (F.col("created_at") < ntz_literal(end)))
    b = tenant_branches(tables["branches"], tenant)
    return s.join(b, s["client_fk"] == b["_branch_id"], "inner").drop("_branch_id")


def cohort_studies(tables: Tables, cfg: ReportConfig, as_of: dt.date) -> DataFrame:
    """Cohort studies with every studies column, ``client_name``, ``study_date`` and the per-study labels."""
    start, end = month_bounds(as_of)
    studies = tenant_studies(tables, cfg.tenant, start, end)
    return with_study_attributes(studies, cfg.procedures).withColumn("study_date", F.to_date("created_at"))


def multi_tenant_branches(branches: DataFrame, tenants) -> DataFrame:
    """(branch id, client_name, tenant) for every listed tenant a branch name matches; repeated tenants once."""
    from functools import reduce

    parts = [tenant_branches(branches, t).withColumn("tenant", F.lit(t)) for t in dict.fromkeys(tenants)]
    return reduce(DataFrame.unionByName, parts)


def multi_tenant_cohort_studies(tables: Tables, cfg: ReportConfig, tenants, as_of: dt.date) -> DataFrame:
    """Month-to-date studies of several tenants, once per matching tenant, from one scan of ``studies``."""
    start, end = month_bounds(as_of)
    s = tables["studies"].where((F.col("created_at") >= ntz_literal(start)) & (F.col("created_at") < ntz_literal(end)))
    b = multi_tenant_branches(tables["branches"], tenants)
    joined = s.join(b, s["client_fk"] == b["_branch_id"], "inner").drop("_branch_id")
    return with_study_attributes(joined, cfg.procedures).withColumn("study_date", F.to_date("created_at"))


def monthly_cohort_studies(tables: Tables, cfg: ReportConfig) -> DataFrame:
    """Every study of the tenant, tagged with the first day of its creation month. With ``as_of`` the last day
    of that month, a month's cohort is exactly its studies, so all months come from one scan."""
    studies = tenant_studies(tables, cfg.tenant)
    return (
        with_study_attributes(studies, cfg.procedures)
        .withColumn("study_date", F.to_date("created_at"))
        .withColumn("report_month", F.trunc(F.col("study_date"), "month"))
    )


def tenant_month_cohort(tables: Tables, cfg: ReportConfig, as_of: dt.date) -> DataFrame:
    start, end = month_bounds(as_of)
    return tenant_studies(tables, cfg.tenant, start, end).select(
        F.col("id").alias("study_id"),
        F.col("client_fk").alias("client_id"),
        "client_name",
        "created_at",
        F.to_date("created_at").alias("study_date"),
    )


@dataclass
class Cohort:
    """A materialized cohort and the logs restricted to it, shared by the reports of one run."""

    tables: Tables
    cfg: ReportConfig
    as_of: dt.date
    studies: DataFrame
    tags: tuple[str, ...] = ()
    _cache: dict = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        tables: Tables,
        cfg: ReportConfig,
        as_of: dt.date | None,
        studies: DataFrame | None = None,
        tags: tuple[str, ...] = (),
    ) -> "Cohort":
        """Materialize the cohort. ``studies`` overrides the default month window (e.g. several tenants or
        months at once); ``tags`` name extra columns of it that the reports carry in front of their own."""
        frame = materialize(studies if studies is not None else cohort_studies(tables, cfg, as_of))
        return cls(tables, cfg, as_of, frame, tags)

    @property
    def rows(self) -> int:
        return self.studies.count()

    def log(self, name: str, key: str) -> DataFrame:
        """A study-keyed log restricted to cohort studies."""
        cache_key = ("log", name, key)
        if cache_key not in self._cache:
            self._cache[cache_key] = restrict(self.tables[name], key, self.studies, "id")
        return self._cache[cache_key]

    def reports(self) -> DataFrame:
        """Every report version of cohort studies, materialized: two reports read it and it keys two more logs."""
        if "reports" not in self._cache:
            self._cache["reports"] = materialize(self.log("reports", "study_fk"))
        return self._cache["reports"]

    def report_log(self, name: str, key: str = "report_fk") -> DataFrame:
        """A report-keyed log restricted to reports of cohort studies."""
        cache_key = ("report_log", name, key)
        if cache_key not in self._cache:
            self._cache[cache_key] = restrict(self.tables[name], key, self.reports(), "id")
        return self._cache[cache_key]

    def latest_reports(self) -> DataFrame:
        if "latest_reports" not in self._cache:
            self._cache["latest_reports"] = materialize(latest_report_per_study(self.reports()))
        return self._cache["latest_reports"]

    def status_summary(self) -> DataFrame:
        """Per cohort study: milestones, terminal rows and latest reporter, from one scan of the status log."""
        if "status_summary" not in self._cache:
            self._cache["status_summary"] = materialize(
                status_summary(self.log("study_statuses", "study_fk"), self.cfg.terminal_statuses)
            )
        return self._cache["status_summary"]

    def tat_rows(self) -> DataFrame:
        """Turnaround rows of cohort studies, repeats kept."""
        if "tat_rows" not in self._cache:
            self._cache["tat_rows"] = materialize(self.log("tat_metrics", "study_id"))
        return self._cache["tat_rows"]

    def classification(self) -> DataFrame:
        """Per cohort study with reports: classification of the latest response to its latest report."""
        if "classification" not in self._cache:
            self._cache["classification"] = materialize(
                study_latest_classification(self.latest_reports(), self.report_log("ai_model_responses"))
            )
        return self._cache["classification"]
