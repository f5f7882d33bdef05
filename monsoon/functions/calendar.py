"""Local calendar helpers: weekday labels, week buckets and chart labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vietnamese weekday labels, Monday first, as the charts print them.
WEEKDAY_LABELS = ("Thứ 2", "Thứ 3", "Thứ 4", "Thứ 5", "Thứ 6", "Thứ 7", "Chủ nhật")


def weekday_label(c: Column) -> Column:
    """Weekday label of a date or local time; Monday is 'Thứ 2', Sunday 'Chủ nhật'."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.weekday(c) + 1)


def week_ending_sunday(day: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of ``day``."""
    return F.date_add(day, 6 - F.weekday(day))


def calendar_labels(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add year, month, hour, weekday label, ``MM/yyyy`` and ``dd/MM`` labels."""
    t = F.col(time_col)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "hour": F.hour(t),
            "weekday_label": weekday_label(t),
            "month_label": F.date_format(t, "MM/yyyy"),
            "day_label": F.date_format(t, "dd/MM"),
        }
    )
