"""Time parsing and calendar arithmetic that does not depend on the session time zone.

Transaction times arrive as ISO-8601 text.  Valid text carries an explicit
``Z`` or ``+HH:MM`` offset, so the parsed instant is the same whatever
``spark.sql.session.timeZone`` says.  Calendar parts and day differences are
computed from epoch arithmetic for the same reason: a job must give the same
answer on a cluster configured for Nairobi and on one configured for UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction and a mandatory Z or +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Text that means "no time given" rather than "bad time".
MISSING_TIME_TOKENS = ("", "NA", "N/A", "null")

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_INVALID = "invalid"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_time_text(text) -> Column:
    t = _col(text)
    return t.isNull() | t.isin(*MISSING_TIME_TOKENS)


def parse_event_time(text) -> Column:
    """Instant named by ISO-8601 text, or NULL for missing or invalid text.

    ``try_cast`` rejects impossible dates such as 2025-06-31; the pattern
    rejects layouts the cast would otherwise accept (``2025-04-08 07:30:12``).
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def event_time_status(text) -> Column:
    """'ok', 'missing' or 'invalid' for a time text."""
    t = _col(text)
    return (F.when(is_missing_time_text(t), F.lit(STATUS_MISSING))
            .when(parse_event_time(t).isNotNull(), F.lit(STATUS_OK))
            .otherwise(F.lit(STATUS_INVALID)))


def whole_days_between(earlier, later) -> Column:
    """Complete 24-hour periods from ``earlier`` to ``later`` (rounded down)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def _utc_date(ts) -> Column:
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts) -> Column:
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(86_400)) / F.lit(3_600)).cast("int")


def utc_day_of_month(ts) -> Column:
    return F.dayofmonth(_utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(_utc_date(ts))


def utc_year(ts) -> Column:
    return F.year(_utc_date(ts))
