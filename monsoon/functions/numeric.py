"""Export rounding and circular statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def round_half_even(c: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties to even.

    ``x * 10**scale`` is first snapped to 6 decimals so that binary noise next to
    a half still counts as a tie (0.125 gives 0.12, 0.375 gives 0.38). Adding
    0.0 turns -0.0 into 0.0.
    """
    k = float(10**scale)
    return F.rint(F.round(c * F.lit(k), 6)) / F.lit(k) + F.lit(0.0)


def round_measures(df: DataFrame, scale: int = 2, exclude: Iterable[str] = ()) -> DataFrame:
    """Round every floating-point column; integers, dates and text stay as they are."""
    skip = set(exclude)
    cols = {
        f.name: round_half_even(F.col(f.name), scale)
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in skip
    }
    return df.withColumns(cols) if cols else df


def circular_mean_deg(c: Column) -> Column:
    """Aggregate: direction in [0, 360) of the mean unit vector of degrees ``c``.

    Not weighted by speed. The angle is rounded to 6 decimals with 360 read as
    0; a mean vector shorter than 1e-9 gives 0; no values give null.
    """
    s = F.avg(F.sin(F.radians(c)))
    co = F.avg(F.cos(F.radians(c)))
    angle = F.round(F.pmod(F.degrees(F.atan2(s, co)), F.lit(360.0)), 6)
    angle = F.when(angle >= 360.0, F.lit(0.0)).otherwise(angle)
    return (
        F.when(F.count(c) == 0, F.lit(None).cast("double"))
        .when(F.sqrt(s * s + co * co) < 1e-9, F.lit(0.0))
        .otherwise(angle + F.lit(0.0))
    )
