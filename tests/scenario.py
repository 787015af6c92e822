"""A small hand-worked hospital month, invented for the tests: nine studies of which five are in the cohort
of tenant 'acme' on 2024-02-20, with every child table."""

import datetime as dt

from caseflow.config import ReportConfig
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Tables


def t(month_day_time: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-" + month_day_time)


RULES_1 = '{"list":["CT Brain"]}'
FINDINGS = '{{"findings":{{"case_type":{{"classification":"{}"}}}}}}'

STUDIES = [
    (1, 1, t("02-01 00:00:00"), "O1", "P1", "045Y", "CT", RULES_1),
    (2, 2, t("02-20 20:00:00"), "O2", "P2", "14", "XRAY", '{"list":["XRAY Barium"],"mod_study":43}'),
    (3, 1, t("02-10 09:00:00"), "O3", "P3", None, "CT", '{"list":["CT Brain","CT PNS"]}'),
    (4, 1, t("02-20 23:59:59"), "O4", "P4", "", "MRI", None),
    (5, 1, t("02-12 09:00:00"), "O5", "P5", "15", "MRI", '{"list":["MRI Lumbar Spine"]}'),
    (6, 1, t("01-31 23:59:59"), "O6", "P6", "045Y", "CT", RULES_1),
    (7, 1, t("02-21 00:00:00"), "O7", "P7", "045Y", "CT", RULES_1),
    (8, 3, t("02-05 09:00:00"), "O8", "P8", "045Y", "CT", RULES_1),
    (9, 99, t("02-05 09:00:00"), "O9", "P9", "045Y", "CT", RULES_1),
]
ROWS = {
    "studies": STUDIES,
    "branches": [(1, "Acme North"), (2, "ACME South"), (3, "Other")],
    "ancillaries": [(10, "Ada", "One"), (11, "Bo", None), (900, "Auto", "Reader")],
    "study_statuses": [
        (1, "CREATED", t("02-01 07:00:00"), None), (1, "ASSIGNED", t("02-01 08:00:00"), None),
        (1, "ASSIGNED", t("02-01 09:00:00"), None), (1, "REPORTED", t("02-01 10:00:00"), 10),
        (1, "REPORTED", t("02-01 10:30:00"), 900), (1, "COMPLETED", t("02-01 11:00:00"), None),
        (2, "ASSIGNED", t("02-20 20:00:00"), None), (2, "COMPLETED", t("02-20 21:30:00"), None),
        (3, "CREATED", t("02-10 19:59:00"), None), (3, "ASSIGNED", t("02-10 20:05:00"), None),
        (5, "DELETED", t("02-12 10:00:00"), None), (5, "ASSIGNED", t("02-12 11:00:00"), None),
        (None, "COMPLETED", t("02-02 00:00:00"), None),
    ],
    "tat_metrics": [
        (1, t("02-01 07:00:00"), t("02-01 10:00:00"), 180.0),
        (2, t("02-20 20:00:00"), t("02-20 21:30:00"), 90.0),
    ],
    "reports": [
        (101, 1, 10, t("02-01 10:00:00")), (102, 1, 900, t("02-01 10:30:00")),
        (201, 2, 11, t("02-20 21:00:00")), (202, 2, None, t("02-20 21:10:00")),
    ],
    "report_qcs": [
        (101, "REJECTED", "Mia", t("02-01 10:10:00")), (101, "EQC_REJECTED", "Lee", t("02-01 10:20:00")),
        (102, "APPROVED", "Zed", t("02-01 10:40:00")), (999, "REJECTED", "Kim", t("02-01 10:50:00")),
    ],
    "ai_model_responses": [
        (101, FINDINGS.format("abnormal"), t("02-01 10:01:00")), (102, FINDINGS.format("normal"), t("02-01 10:31:00")),
        (102, None, t("02-01 10:32:00")), (201, FINDINGS.format("abnormal"), t("02-20 21:01:00")),
    ],
    "ai_study_logs": [(1, 1, t("02-01 07:10:00")), (1, 2, t("02-01 07:20:00")), (3, 7, t("02-10 20:00:00"))],
    "ai_skip_reasons": [(1, "low quality"), (2, "unsupported view")],
    "mod_studies": [(1,)],
}

CONFIG = ReportConfig(tenant="acme", automation_ids=(900,), link_prefix="L/", as_of=dt.date(2024, 2, 20))


def tables(spark, **changes) -> Tables:
    """The scenario's tables; ``changes`` replaces the rows of some of them."""
    rows = {**ROWS, **changes}
    return Tables(spark, frames={n: spark.createDataFrame(rows[n], SCHEMAS[n]) for n in SCHEMAS})
