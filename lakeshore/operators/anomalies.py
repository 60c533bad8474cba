"""Values that stand far out from the same series' recent past.

A sliding window of a day over a busy series would gather all its points in
one task. Here a series is cut into hours. A point's past is then the end of
the first hour of its window, the whole hours after it, and the start of its
own hour. Each is summed up on its own, and the sums are merged; nothing is
ever subtracted from a running total, so one huge value harms no later result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3600


def _moments(value: Column, frame=None) -> Column:
    """Count, mean and sum of squared deviations of ``value``."""
    over = (lambda c: c.over(frame)) if frame is not None else (lambda c: c)
    n = over(F.count(value)).cast("double")
    return F.struct(
        n.alias("n"), F.coalesce(over(F.avg(value)), F.lit(0.0)).alias("mean"), F.coalesce(over(F.var_pop(value)) * n, F.lit(0.0)).alias("spread")
    )


def _merged(a: Column, b: Column) -> Column:
    """Moments of two sets of values together."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    share = F.when(n > 0, b["n"] / n).otherwise(0.0)
    return F.struct(
        n.alias("n"), (a["mean"] + apart * share).alias("mean"), (a["spread"] + b["spread"] + apart * apart * a["n"] * share).alias("spread")
    )


def far_from_past(points: DataFrame, series: str, time: str, value: str, hours: int = 24, least: int = 10, times: float = 3.0, slack: float = 0.01) -> DataFrame:
    """Points whose value is more than ``times`` deviations (and ``slack``) from the mean of the ``hours`` before; adds ``usual``, that mean.

    ``time`` holds whole seconds. Points of the same second are no past of each
    other. Points with a shorter past than ``least`` values, or with a null
    value, series or time, are left out. Columns are kept.
    """
    kept = points.columns
    rows = points.where(F.col(value).isNotNull() & F.col(series).isNotNull() & F.col(time).isNotNull())
    rows = rows.withColumn("_second", F.unix_seconds(time)).withColumn("_hour", F.floor(F.col("_second") / _HOUR))
    # every hour also gets the points that leave the window in its course, at the second at which they leave
    ages = F.explode(F.array(F.lit(0), F.lit(hours))).alias("_age")
    both = rows.select("*", ages).withColumn("_second", F.col("_second") + F.col("_age") * _HOUR).withColumn("_hour", F.col("_hour") + F.col("_age"))
    own, leaving = F.when(F.col("_age") == 0, F.col(value)), F.when(F.col("_age") > 0, F.col(value))
    hour = Window.partitionBy(series, "_hour")
    before = hour.orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)
    not_left = hour.orderBy(F.desc("_second")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = both.withColumn("_ends", _merged(_moments(leaving, not_left), _moments(own, before))).where("_age = 0")

    whole = rows.groupBy(series, "_hour").agg(_moments(F.col(value)).alias("_whole"))
    inner = Window.partitionBy(series).orderBy("_hour").rangeBetween(-(hours - 1), -1)
    none = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "mean", "spread")])
    between = whole.select(series, "_hour", F.aggregate(F.collect_list("_whole").over(inner), none, _merged).alias("_between"))

    past = ends.join(between, [series, "_hour"]).withColumn("_past", _merged(F.col("_between"), F.col("_ends")))
    limit = times * F.sqrt(F.col("_past.spread") / F.col("_past.n")) + slack
    far = (F.col("_past.n") >= least) & (F.abs(F.col(value) - F.col("_past.mean")) > limit)
    return past.where(far).select(*kept, F.col("_past.mean").alias("usual"))
