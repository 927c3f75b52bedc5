"""Statistical helpers implemented as column expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from custometry.functions.numeric import as_column

# Beyond this z-score, the normal tail probability is below double precision.
_MAX_ABS_Z = 8.5
_SERIES_TERMS = 150


def two_sided_p_value(z: Column | str) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution.

    Sums the series z + z^3/3 + z^5/15 + ... (Marsaglia, 2004), accurate to about 1e-14.
    """
    abs_z = F.abs(z)
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1.0 + acc * abs_z * abs_z / (2 * k + 1),
    )
    central_prob = abs_z * series * F.exp(-abs_z * abs_z / 2) * math.sqrt(2 / math.pi)
    return F.when(abs_z > _MAX_ABS_Z, 0.0).when(
        abs_z.isNotNull(), F.greatest(1.0 - central_prob, F.lit(0.0))
    )


def clamped_mean(value: Column, weight: Column | None = None) -> Column:
    """Aggregate to the optionally weighted mean, clamped to [min, max] so that it is exact for identical values."""
    mean = F.avg(value) if weight is None else F.sum(weight * value) / F.sum(weight)
    return F.least(F.greatest(mean, F.min(value)), F.max(value))


def mode_by_count(value: Column | str, count: Column | str) -> Column:
    """Aggregate one row per value to the non-null value with the highest count. Ties go to the lowest value."""
    value = as_column(value)
    sort_key = F.struct((-as_column(count)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def bucket_label(value: Column | str, upper_bounds: Sequence[int]) -> Column:
    """Return the label of the bucket containing `value`, such as '<=5' or '>20'. Null stays null."""
    value = as_column(value)
    label = F.when(value > upper_bounds[-1], f">{upper_bounds[-1]}")
    for bound in upper_bounds:
        label = label.when(value <= bound, f"<={bound}")
    return label
