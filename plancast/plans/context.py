"""The planning week and the disposition horizon of an extract folder.

All extracts of a folder belong to one planning week. The disposition export
starts at that week and its week columns are the horizon of the balance
report, so both are read from the export's week headers (a distinct over one
dictionary-encoded column). A caller can pin the week with ``as_of`` or with
the session setting ``plancast.as_of`` (ISO date).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plancast.functions.calendar import monday, week_from_label
from plancast.operators.cleaning import month_labels
from plancast.sources.tables import ATTACH_EXPORT, DISPO_EXPORT, extract_path, read_extract

AS_OF_SETTING = "plancast.as_of"


@dataclass(frozen=True)
class PlanningContext:
    """The day of planning, its week (a Monday) and the horizon from that week on.

    The horizon is read from the disposition export when it is first asked for.
    """

    day: dt.date
    export_weeks: Callable[[], list[dt.date]]

    @property
    def as_of(self) -> dt.date:
        return monday(self.day)

    @cached_property
    def weeks(self) -> tuple[dt.date, ...]:
        return tuple(w for w in self.export_weeks() if w >= self.as_of) or (self.as_of,)

    @property
    def horizon_end(self) -> dt.date:
        return self.weeks[-1]

    @property
    def current_month(self) -> dt.date:
        return self.day.replace(day=1)


def _parse_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


_HORIZONS: dict[tuple, tuple[dt.date, ...]] = {}
_MONTHS: dict[tuple, tuple[dt.date, ...]] = {}


def _snapshot_key(spark: SparkSession, data_dir: str, table: str = DISPO_EXPORT) -> tuple:
    """Names an extract as it is now; a path that only Spark can read is never taken for unchanged."""
    path = extract_path(data_dir, table)
    try:
        st = os.stat(path)
        stamp = (st.st_mtime_ns, st.st_size)
    except OSError:
        stamp = uuid.uuid4()
    return spark.conf.get("spark.app.id", ""), os.path.abspath(data_dir), table, stamp


def horizon_weeks(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """Mondays of the disposition export's week columns, in order.

    The result is remembered per application and extract snapshot, so queries
    over the same folder read the week headers once.
    """
    key = _snapshot_key(spark, data_dir)
    if key not in _HORIZONS:
        _HORIZONS.clear()
        _HORIZONS[key] = tuple(_read_horizon(spark, data_dir))
    return list(_HORIZONS[key])


def attach_months(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """First days of the attach-rate export's month columns, in order (remembered per snapshot)."""
    key = _snapshot_key(spark, data_dir, ATTACH_EXPORT)
    if key not in _MONTHS:
        _MONTHS.clear()
        rows = month_labels(read_extract(spark, data_dir, ATTACH_EXPORT)).select("month_start").collect()
        _MONTHS[key] = tuple(sorted({r.month_start for r in rows if r.month_start is not None}))
    return list(_MONTHS[key])


def _read_horizon(spark: SparkSession, data_dir: str) -> list[dt.date]:
    weeks = (read_extract(spark, data_dir, DISPO_EXPORT)
             .select("week_label").distinct()
             .select(week_from_label("week_label").alias("w"))
             .where(F.col("w").isNotNull())
             .distinct().collect())
    return sorted(r.w for r in weeks)


def planning_context(spark: SparkSession, data_dir: str,
                     as_of: str | dt.date | None = None) -> PlanningContext:
    """Resolve the planning week and horizon for the extracts in ``data_dir``.

    The disposition export is only read for what it has to tell: the planning week
    where none is given, and the horizon where a job uses it.
    """
    def export_weeks() -> list[dt.date]:
        return horizon_weeks(spark, data_dir)

    given = as_of or spark.conf.get(AS_OF_SETTING, None)
    if given:
        return PlanningContext(_parse_date(given), export_weeks)
    weeks = export_weeks()
    if not weeks:
        raise ValueError("the disposition export names no week; pass as_of")
    return PlanningContext(weeks[0], export_weeks)
