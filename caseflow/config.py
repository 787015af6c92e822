"""Report parameters.

Every business constant of the reports lives here: the tenant filter, the clock the month window is cut on,
the automation reader accounts, the procedure list behind eligibility, the SLA limits and the status sets.
Reports take a ``ReportConfig`` and never hard-code these values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

# The ten procedures an automated reader handles, compared case-sensitively against the study name.
AUTOMATABLE_PROCEDURES: tuple[str, ...] = (
    "CT Brain",
    "CT PNS",
    "XRAY Radiograph Chest",
    "XRAY Radiograph Knee",
    "XRAY Radiograph Ankle",
    "XRAY Radiograph Elbow",
    "XRAY Radiograph Shoulder",
    "XRAY Radiograph Heel",
    "XRAY Radiograph Foot",
    "XRAY Radiograph Leg",
)

# Spine procedures are eligible too: 'Spine' case-sensitively, or this text in any letter case.
SPINE_MARKER = "Spine"
SPINE_MARKER_ANY_CASE = "XRAY Radiograph Spine"

# Turnaround limits in minutes, in rule order: (test, modality text, limit). 'equals' compares the whole
# modality, 'contains' is a case-sensitive substring test.
SLA_RULES: tuple[tuple[str, str, float], ...] = (
    ("equals", "XRAY Special", 180.0),
    ("contains", "XRAY", 60.0),
    ("contains", "CT", 180.0),
    ("contains", "MRI", 240.0),
    ("contains", "NM", 24 * 60.0),
)

# A special X-ray is an X-ray whose rules carry this mod_study code.
SPECIAL_XRAY_CODE = 43

# Statuses after which a study no longer waits for a reader.
TERMINAL_STATUSES: tuple[str, ...] = ("MERGED", "DELETED", "COMPLETED")
ASSIGNED = "ASSIGNED"
REPORTED = "REPORTED"
COMPLETED = "COMPLETED"
REJECTION_STATUSES: tuple[str, ...] = ("REJECTED", "EQC_REJECTED")
EQC_REJECTED = "EQC_REJECTED"

# Labels shown in the reports.
ELIGIBLE = "BIONIC"
NOT_ELIGIBLE = "NON-BIONIC"
DAY_SHIFT = "8AM - 8PM"
NIGHT_SHIFT = "8PM - 8AM"
NO_CLASSIFICATION = "No Classification Found"
PEDIATRIC = "Pediatric"
ELDER = "Elder"
PEDIATRIC_BELOW_AGE = 15

# How the clock is resolved when ``as_of`` is not a date.
AS_OF_TODAY = "today"
AS_OF_LATEST_STUDY = "latest_study"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one refresh.

    ``as_of`` is a ``datetime.date``, ``"today"`` (the current date in ``timezone``, read once per run) or
    ``"latest_study"`` (the creation date of the newest study in the loaded tables, for replays of a
    warehouse extract). ``fill`` is ``"null"`` or ``"type_defaults"`` for unmatched left-join values,
    ``sla_mode`` ``"lowest_match"`` or ``"first_match"``, ``on_empty`` ``"keep"`` or ``"replace"``.
    """

    tenant: str
    automation_ids: tuple[int, ...]
    link_prefix: str = ""
    as_of: dt.date | str = AS_OF_TODAY
    procedures: tuple[str, ...] = AUTOMATABLE_PROCEDURES
    sla_rules: tuple[tuple[str, str, float], ...] = SLA_RULES
    terminal_statuses: tuple[str, ...] = TERMINAL_STATUSES
    fill: str = "null"
    sla_mode: str = "lowest_match"
    on_empty: str = "keep"
    # The zone whose wall clock the tables keep.
    timezone: str = "UTC"

    def local_time(self, at: dt.datetime | None = None) -> dt.datetime:
        """The wall clock of ``timezone`` at an instant that knows its zone, by default the present one."""
        return (at or dt.datetime.now(dt.timezone.utc)).astimezone(ZoneInfo(self.timezone)).replace(tzinfo=None)
