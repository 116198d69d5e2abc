"""Time helpers: exact integer clocks, day buckets and slots.

Ordering and window frames use microseconds since the epoch (a LONG), so bounds such as "within 24 hours,
both ends inclusive" are exact. Slots of five minutes split a busy account's history into independent pieces,
which is how the sequence operators stay balanced when one account carries a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_SLOT = 300 * MICROS_PER_SECOND


def micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def day_bucket(c: Column | str) -> Column:
    """UTC day index (days since the epoch) of a timestamp, as a LONG."""
    return F.floor(micros(c) / F.lit(MICROS_PER_DAY)).cast("long")


def slot(us: Column | str) -> Column:
    """Index of the five-minute slot (since the epoch) that holds a time in microseconds, as a LONG."""
    return F.floor((F.col(us) if isinstance(us, str) else us) / F.lit(MICROS_PER_SLOT)).cast("long")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in (fractional) hours."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def year_week(c: Column | str) -> Column:
    """Calendar year + '-' + ISO week, zero padded: '2025-07'.

    The calendar year and the ISO week disagree around New Year (2025-12-29 gives '2025-01'); the label keeps
    that on purpose, so weekly counts stay comparable with existing reports.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.year(col).cast("string"), F.lit("-"), F.lpad(F.weekofyear(col).cast("string"), 2, "0"))
