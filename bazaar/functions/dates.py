"""Calendar helpers on dates and wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' of a date or timestamp; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), for whole-month arithmetic."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 12 + F.month(c) - 1).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from earlier to later for timestamp_ntz values (negative allowed).

    Computed from calendar days and times of day, so a daylight-saving change
    in the session time zone does not add or remove an hour.
    """

    def of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")
    return days * 86400 + of_day(later) - of_day(earlier)
