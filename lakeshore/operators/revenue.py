"""Revenue summaries, star-schema slices, rankings and trends.

Every aggregate here is a hash aggregate with a map-side partial phase, so a
hot group (one customer with a large share of the orders) is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.money import avg_money, money_as_double, share_tenths
from lakeshore.functions.timefmt import date_lit
from lakeshore.operators.ordering import rank_by


def revenue_summary(enriched: DataFrame, keys: list[str], as_of) -> DataFrame:
    """Order count, exact revenue and cent-rounded mean per group, stamped with ``as_of``.

    Null key values form their own group.
    """
    agg = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("_amounts"),
    )
    return agg.select(
        *keys,
        "order_count",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        avg_money(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
        date_lit(as_of).alias("as_of_date"),
    )


def revenue_by_customer(enriched: DataFrame, as_of) -> DataFrame:
    return revenue_summary(enriched, ["customer_name", "country"], as_of)


def revenue_by_category(enriched: DataFrame, as_of) -> DataFrame:
    return revenue_summary(enriched, ["category"], as_of)


def unrounded_summary(rows: DataFrame, keys: list[str], zero_empty_sum: bool = False) -> DataFrame:
    """Count of non-null order ids, exact revenue and the mean amount as an unrounded double."""
    agg = rows.groupBy(*keys).agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_amounts"),
    )
    total = F.col("_sum").cast("decimal(20,2)")
    if zero_empty_sum:
        total = F.coalesce(total, F.lit(0).cast("decimal(20,2)"))
    return agg.select(
        *keys,
        "order_count",
        total.alias("total_revenue"),
        money_as_double(F.col("_sum"), F.col("_amounts")).alias("avg_order_value"),
    )


def revenue_known_keys(enriched: DataFrame) -> DataFrame:
    """Customer and category revenue with null keys dropped and an all-null sum as zero, in one long table."""
    customer = unrounded_summary(
        enriched.where(F.col("customer_name").isNotNull() & F.col("country").isNotNull()),
        ["customer_name", "country"],
        zero_empty_sum=True,
    ).select(
        F.lit("customer").alias("dimension"),
        "customer_name",
        "country",
        F.lit(None).cast("string").alias("category"),
        "order_count",
        "total_revenue",
        "avg_order_value",
    )
    category = unrounded_summary(
        enriched.where(F.col("category").isNotNull()), ["category"], zero_empty_sum=True
    ).select(
        F.lit("category").alias("dimension"),
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("country"),
        "category",
        "order_count",
        "total_revenue",
        "avg_order_value",
    )
    return customer.unionByName(category)


def source_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category revenue straight from current orders and products (cancelled and null status left out)."""
    rows = orders.where(F.col("status") != F.lit("cancelled")).join(
        products.select("product_id", "category"), "product_id", "inner"
    )
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_amounts"),
    )
    return agg.select(
        "category",
        "order_count",
        F.col("_sum").cast("decimal(20,2)").alias("total_revenue"),
        money_as_double(F.col("_sum"), F.col("_amounts")).alias("avg_order_value"),
    )


def star_slice(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("category", "country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_amounts"),
    )
    return agg.select(
        "category",
        "country",
        "orders",
        F.col("_sum").cast("decimal(20,2)").alias("revenue"),
        money_as_double(F.col("_sum"), F.col("_amounts")).alias("avg_order"),
    )


BAR_UNIT = 200  # revenue per character of the heatmap's text bar


def revenue_heatmap(facts: DataFrame) -> DataFrame:
    """Revenue per (category, country) in long form with a text-bar length."""
    agg = facts.groupBy("category", "country").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue")
    )
    # revenue / 200 is exact at decimal scale (two places over 200), and the
    # cast to bigint truncates toward zero
    return agg.select(
        "category",
        "country",
        "revenue",
        (F.col("revenue") / F.lit(BAR_UNIT)).cast("bigint").alias("bar"),
    ).orderBy(
        F.col("category").asc_nulls_last(),
        F.col("revenue").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
    )


def status_breakdown(facts: DataFrame) -> DataFrame:
    """Facts per status with their percentage share of all facts, largest first.

    The total is a scalar subquery over the per-status counts (one row per
    status), so it reuses their shuffle instead of recomputing the facts.
    """
    counts = facts.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.select("status", "cnt", share_tenths(F.col("cnt"), total).alias("pct")).orderBy(
        F.col("cnt").desc(), F.col("status").asc_nulls_last()
    )


def category_rank(facts: DataFrame) -> DataFrame:
    """Categories ranked by revenue; equal revenues share a rank and leave a gap.

    Categories come from the product catalogue, a small set, so a single
    ordered window over the aggregated rows is cheap.
    """
    agg = facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.count("total_amount").alias("_amounts"),
    )
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return agg.select(
        "category",
        "orders",
        "total_revenue",
        avg_money(F.col("total_revenue"), F.col("_amounts")).alias("avg_order"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def customer_rank(facts: DataFrame) -> DataFrame:
    """Every (customer_name, country) ranked by total spend, computed without a single-task sort."""
    agg = facts.groupBy("customer_name", "country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_spend"),
    )
    return rank_by(agg, "total_spend", "rank").select(
        "customer_name", "country", "orders", "total_spend", "rank"
    )


def customer_leaderboard(by_customer: DataFrame) -> DataFrame:
    return by_customer.select(
        "customer_name",
        "country",
        "order_count",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
    ).orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    )


def top_customers(by_customer: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-revenue summary rows (a bounded top-k, not a full sort)."""
    return by_customer.orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ).limit(n)


# Country columns of the revenue cross-tab, in display order.
PIVOT_COUNTRIES = ["UK", "US", "DE", "FR", "ES", "IT", "NL", "SE", "PL", "IE", "CA", "AU", "JP", "BR", "IN"]


def revenue_pivot(facts: DataFrame, countries: list[str] = PIVOT_COUNTRIES) -> DataFrame:
    """One row per category, one revenue column per country code plus ``other``.

    Conditional sums in a single aggregate: one pass, one shuffle.
    """
    amount = F.col("total_amount")
    country = F.col("country")
    sums = [
        F.sum(F.when(country == F.lit(code), amount)).cast("decimal(20,2)").alias(code)
        for code in countries
    ]
    other = F.sum(F.when(~country.isin(*countries), amount)).cast("decimal(20,2)").alias("other")
    return facts.groupBy("category").agg(*sums, other)


def revenue_having(by_customer: DataFrame, min_revenue="10000.00", min_orders: int = 3) -> DataFrame:
    """Customers whose revenue and order count both reach the thresholds (filter after aggregation)."""
    return by_customer.where(
        (F.col("total_revenue") >= F.lit(str(min_revenue)).cast("decimal(20,2)"))
        & (F.col("order_count") >= F.lit(min_orders))
    ).select("customer_name", "country", "order_count", "total_revenue")


def revenue_trend(enriched: DataFrame) -> DataFrame:
    """Monthly revenue per category with the previous month's revenue, change and running total.

    The window is partitioned by category over monthly rows, so each task
    holds one category's months.
    """
    monthly = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    )
    by_month = Window.partitionBy("category").orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("revenue").over(by_month)
    return monthly.select(
        "category",
        "month",
        "revenue",
        prev.alias("prev_revenue"),
        (F.col("revenue") - prev).cast("decimal(21,2)").alias("change"),
        F.sum("revenue").over(running).cast("decimal(22,2)").alias("running_revenue"),
    )


def daily_orders(enriched: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per day over a gap-free calendar.

    The calendar spans the first to last order day; it has one row per day,
    so its size is bounded by the date range, not the order count.
    """
    daily = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("customer_name").alias("customers"),
        )
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )
