"""Column-level helpers used by every model."""

from mercato.functions.columns import (
    ACTIVE_STATUSES,
    LOCAL_TZ,
    MONEY,
    days_between,
    exact_avg,
    is_active,
    local_date,
    parse_timestamp,
    to_integer,
    to_local_timestamp,
    to_money,
)

__all__ = [
    "ACTIVE_STATUSES", "LOCAL_TZ", "MONEY", "days_between", "exact_avg", "is_active",
    "local_date", "parse_timestamp", "to_integer", "to_local_timestamp", "to_money",
]
