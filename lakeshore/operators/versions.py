"""Daily states of extract tables as validity intervals, to sum up all days in one sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.money import avg_money
from lakeshore.functions.timefmt import date_lit

_ALWAYS = ("0001-01-01", "9999-12-31")


def validity(extracts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every state of ``columns`` per key, with the days ``valid_from`` (included) to ``valid_to`` (excluded).

    Of several extracts on a day the last one counts, as in a snapshot of that
    day. Days in a row with equal values make one interval.
    """
    values = F.struct(*columns)
    daily = extracts.groupBy(key, F.to_date("extracted_at").alias("valid_from")).agg(F.max_by(values, "extracted_at").alias("_values"))
    per_key = Window.partitionBy(key).orderBy("valid_from")
    changed = daily.withColumn("_before", F.lag("_values").over(per_key)).where(F.col("_before").isNull() | ~F.col("_values").eqNullSafe(F.col("_before")))
    until = F.coalesce(F.lead("valid_from").over(per_key), date_lit(_ALWAYS[1]))
    return changed.withColumn("valid_to", until).select(key, "_values.*", "valid_from", "valid_to")


def category_revenue_by_day(orders: DataFrame, products: DataFrame, first_day, last_day) -> DataFrame:
    """Category revenue as it stood on every day from ``first_day`` to ``last_day``.

    Takes all extracts of both tables. Each state of an order is matched with
    the states its product had meanwhile; the amount enters its category's
    total on the first day of that overlap and leaves it on the day after the
    last. Running totals of these changes give every day at once. Before its
    first extract, or without one, a product has a null category. Cancelled
    orders and orders without a status do not count.
    """
    spread = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    live = validity(orders, "order_id", ["product_id", "total_amount", "status"]).where(F.col("status") != "cancelled")
    known = validity(products, "product_id", ["category"])
    unknown = known.groupBy("product_id").agg(F.min("valid_from").alias("valid_to")).select(
        "product_id", F.lit(None).cast("string").alias("category"), date_lit(_ALWAYS[0]).alias("valid_from"), "valid_to"
    )
    states = known.unionByName(unknown).toDF("product_id", "category", "_from", "_to").repartition(spread)
    overlap = (live["product_id"] == states["product_id"]) & (F.col("valid_from") < F.col("_to")) & (F.col("_from") < F.col("valid_to"))
    spans = live.join(states, overlap, "left").select(
        "category", "total_amount",
        F.greatest("valid_from", "_from").alias("enters"), F.least("valid_to", "_to").alias("leaves"),
    )
    moves = F.explode(F.array(F.struct(F.col("enters").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("sign"))))
    changes = (
        spans.select("category", "total_amount", moves.alias("move"))
        .where(F.col("move.day") <= date_lit(last_day))
        .groupBy("category", F.greatest("move.day", date_lit(first_day)).alias("as_of_date"))
        .agg(
            F.sum("move.sign").alias("orders"),
            F.sum(F.when(F.col("total_amount").isNotNull(), F.col("move.sign"))).alias("amounts"),
            F.sum(F.col("total_amount") * F.col("move.sign")).cast("decimal(38,2)").alias("revenue"),
        )
    )
    days = F.explode(F.sequence(date_lit(first_day), date_lit(last_day))).alias("as_of_date")
    calendar = changes.select("category").distinct().select("category", days)
    zero = F.lit(0)
    moved = calendar.select("*", zero.cast("long").alias("orders"), zero.cast("long").alias("amounts"), zero.cast("decimal(38,2)").alias("revenue")).unionByName(changes)
    so_far = Window.partitionBy("category").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moved.groupBy("category", "as_of_date").agg(*[F.sum(c).alias(c) for c in ("orders", "amounts", "revenue")]).select(
        "category", "as_of_date", *[F.coalesce(F.sum(c).over(so_far), zero).alias(c) for c in ("orders", "amounts", "revenue")]
    )
    revenue = F.when(F.col("amounts") > 0, F.col("revenue"))
    return totals.where("orders > 0").select(
        "as_of_date", "category", F.col("orders").alias("order_count"),
        revenue.cast("decimal(20,2)").alias("total_revenue"), avg_money(revenue, F.col("amounts")).alias("avg_order_value"),
    )
