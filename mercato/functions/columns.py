"""Column expressions shared by the models.

All of them build built-in Catalyst expressions (no Python UDF), so they stay in
whole-stage code generation and can be pushed into scans where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local clock of the marketplace; conversions include historic daylight saving.
LOCAL_TZ = "America/Sao_Paulo"

# Order statuses that make an order "active" for the marts.  Compared exactly:
# case and surrounding spaces matter and NULL is not active.
ACTIVE_STATUSES = ("shipped", "approved", "delivered")

# Layout of every time value in the raw exports.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Money type of the staged prices and freight values.
MONEY = "decimal(10,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_integer(c: Column | str) -> Column:
    """Integer cast that rounds half away from zero (2.5 -> 3, -2.5 -> -3).

    Spark's plain integer cast truncates and rejects text such as '40.0'; going
    through decimal(38,0) rounds HALF_UP and accepts both numbers and numeric
    text ('01037' -> 1037).  Non-numeric text raises under ANSI mode.
    """
    return col(c).cast("decimal(38,0)").cast("bigint")


def to_money(c: Column | str) -> Column:
    """Round to cents, half away from zero; 100,000,000 or more raises (ANSI)."""
    return col(c).cast(MONEY)


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less 'YYYY-MM-DD HH:MM:SS' text to timestamp_ntz; junk raises, NULL stays NULL."""
    return F.to_timestamp_ntz(col(c), F.lit(TIMESTAMP_TEXT_FORMAT))


def to_local_timestamp(c: Column | str, source_tz: str, target_tz: str = LOCAL_TZ) -> Column:
    """Read time text as wall-clock time in ``source_tz`` and show it on the ``target_tz`` clock.

    The result stays timestamp_ntz: the local wall-clock value, independent of
    the session time zone.
    """
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), parse_timestamp(c))


def is_active(status: Column | str = "order_status") -> Column:
    """Exact, case-sensitive membership in the active statuses; NULL is not active."""
    return col(status).isin(*ACTIVE_STATUSES)


def local_date(ts: Column | str) -> Column:
    """Calendar date of a local timestamp_ntz value."""
    return col(ts).cast("date")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end`` (dates); NULL if either is NULL."""
    return F.datediff(col(end), col(start))


def exact_avg(c: Column | str) -> Column:
    """Mean of integer values as decimal(25,6), rounded half away from zero.

    Averaging integers directly would give a double; averaging decimal(21,2)
    keeps the sum exact and yields six decimals.
    """
    return F.avg(col(c).cast("decimal(21,2)"))
