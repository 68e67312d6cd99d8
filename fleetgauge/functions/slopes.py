"""Slope estimators for short series, stored as arrays of ``(x, y)`` structs sorted by ascending integer ``x``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_points(x: Column, y: Column) -> Column:
    """Aggregate points into an array, skipping those with a null ``y``."""
    return F.collect_list(F.when(y.isNotNull(), F.struct(x.alias("x"), y.alias("y"))))


def least_squares_slope(points: str) -> Column:
    """Return the ordinary least squares slope; null for fewer than two points.

    Each ``y`` has an integer weight and is summed in a fixed order. Unlike ``regr_slope``, this is deterministic
    and exact for round values, so a volume seven days from full is never reported as 7.0000001 days away.
    """
    return F.expr(f"""
        aggregate({points}, 0L, (total, p) -> total + p.x, sum_x -> try_divide(
            aggregate({points}, 0D, (total, p) -> total + (size({points}) * p.x - sum_x) * (p.y - {points}[0].y)),
            aggregate({points}, 0L, (total, p) -> total + (size({points}) * p.x - sum_x) * p.x)))
        """)


def theil_sen_slope(points: str) -> Column:
    """Return the Theil-Sen slope (the lower median of all pairwise slopes); null for fewer than two points."""
    return F.expr(f"""
        get(
            sort_array(flatten(transform({points}, (late, place) ->
                transform(slice({points}, 1, place), early -> (late.y - early.y) / (late.x - early.x))))),
            int((size({points}) * (size({points}) - 1) div 2 - 1) div 2))
        """)
