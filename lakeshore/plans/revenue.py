"""Revenue summaries, star-schema reports, rankings and trends over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import as_date, date_lit
from lakeshore.operators import revenue as ops
from lakeshore.operators.versions import category_revenue_by_day
from lakeshore.plans.common import (
    ENRICHED_CTE,
    FACTS_CTE,
    RUN_DATE,
    SNAPSHOT_CTES,
    current,
    enriched,
    facts,
    sql_avg_cents,
)
from lakeshore.session import run_dir, use_platform_settings
from lakeshore.sources.tables import read_if_present, read_table


def revenue_by_customer(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Revenue summary per customer name and country, stamped with the as-of date."""
    return ops.revenue_by_customer(enriched(spark, data_dir, as_of), as_of)


REVENUE_BY_CUSTOMER_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}
SELECT customer_name, country, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
       DATE '2024-07-01' AS as_of_date
FROM enriched GROUP BY customer_name, country
"""


def revenue_by_category(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Revenue summary per product category, stamped with the as-of date."""
    return ops.revenue_by_category(enriched(spark, data_dir, as_of), as_of)


REVENUE_BY_CATEGORY_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}
SELECT category, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
       DATE '2024-07-01' AS as_of_date
FROM enriched GROUP BY category
"""


def source_category_revenue(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Category revenue straight from the source tables with an unrounded floating-point mean."""
    return ops.source_category_revenue(
        current(spark, data_dir, "shop_orders", as_of), current(spark, data_dir, "products", as_of)
    )


SOURCE_CATEGORY_REVENUE_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT p.category, count(*) AS order_count, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0) AS avg_order_value
FROM o JOIN p ON o.product_id = p.product_id
WHERE o.status <> 'cancelled'
GROUP BY p.category
"""


def revenue_known_keys(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Unrounded customer and category revenue with null keys dropped."""
    return ops.revenue_known_keys(enriched(spark, data_dir, as_of, keep_null_status=True))


REVENUE_KNOWN_KEYS_SQL = f"""
WITH {SNAPSHOT_CTES},
lenient AS (
  SELECT o.order_id, c.name AS customer_name, c.country, p.category, o.total_amount
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id
  WHERE o.status IS DISTINCT FROM 'cancelled')
SELECT 'customer' AS dimension, customer_name, country, CAST(NULL AS VARCHAR) AS category,
       count(order_id) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM lenient WHERE customer_name IS NOT NULL AND country IS NOT NULL GROUP BY customer_name, country
UNION ALL
SELECT 'category', NULL, NULL, category, count(order_id),
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)),
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0)
FROM lenient WHERE category IS NOT NULL GROUP BY category
"""


def star_slice(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Order count, revenue and unrounded mean per category and customer country."""
    return ops.star_slice(facts(spark, data_dir, as_of))


STAR_SLICE_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE}
SELECT category, country, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order
FROM facts GROUP BY category, country
"""


def revenue_heatmap(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Revenue per category and country in long form with a text-bar length."""
    return ops.revenue_heatmap(facts(spark, data_dir, as_of))


REVENUE_HEATMAP_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE},
g AS (SELECT category, country, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM facts GROUP BY category, country)
SELECT category, country, revenue, CAST(trunc(revenue / 200) AS BIGINT) AS bar
FROM g ORDER BY category, revenue DESC NULLS LAST, country
"""


def status_breakdown(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Number and percentage share of star facts per order status."""
    return ops.status_breakdown(facts(spark, data_dir, as_of))


STATUS_BREAKDOWN_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE},
g AS (SELECT status, count(*) AS cnt FROM facts GROUP BY status),
t AS (SELECT count(*) AS total FROM facts)
SELECT status, cnt, CAST(((2000 * cnt + total) // (2 * total)) / 10 AS DECIMAL(4,1)) AS pct
FROM g, t ORDER BY cnt DESC, status
"""


def category_rank(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Categories ranked by revenue from the star schema."""
    return ops.category_rank(facts(spark, data_dir, as_of))


CATEGORY_RANK_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE},
g AS (SELECT category, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             {sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS avg_order
      FROM facts GROUP BY category)
SELECT category, orders, total_revenue, avg_order,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM g
"""


def customer_rank(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Every customer name and country ranked by total spend."""
    return ops.customer_rank(facts(spark, data_dir, as_of))


CUSTOMER_RANK_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE},
g AS (SELECT customer_name, country, count(*) AS orders,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spend
      FROM facts GROUP BY customer_name, country)
SELECT customer_name, country, orders, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS BIGINT) AS rank
FROM g
"""


def customer_leaderboard(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The customer summary as the API serves it: no date, money as doubles, highest first."""
    return ops.customer_leaderboard(revenue_by_customer(spark, data_dir, as_of))


CUSTOMER_LEADERBOARD_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}
SELECT customer_name, country, count(*) AS order_count,
       CAST(CAST(sum(total_amount) AS DECIMAL(20,2)) AS DOUBLE) AS total_revenue,
       CAST({sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS DOUBLE) AS avg_order_value
FROM enriched GROUP BY customer_name, country
ORDER BY total_revenue DESC NULLS LAST, customer_name NULLS LAST, country NULLS LAST
"""


def top_customers(spark: SparkSession, data_dir: str, n: int = 5, as_of=RUN_DATE) -> DataFrame:
    """The five customers with the highest revenue."""
    return ops.top_customers(revenue_by_customer(spark, data_dir, as_of), n)


TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({REVENUE_BY_CUSTOMER_SQL})
ORDER BY total_revenue DESC NULLS LAST, customer_name NULLS LAST, country NULLS LAST
LIMIT 5
"""


def revenue_pivot(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Category-by-country revenue cross-tab, one column per country code plus other."""
    return ops.revenue_pivot(facts(spark, data_dir, as_of))


REVENUE_PIVOT_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {FACTS_CTE}
SELECT category,
""" + ",\n".join(
    f"  CAST(sum(total_amount) FILTER (WHERE country = '{code}') AS DECIMAL(20,2)) AS \"{code}\""
    for code in ops.PIVOT_COUNTRIES
) + """,
  CAST(sum(total_amount) FILTER (WHERE country NOT IN ('UK','US','DE','FR','ES','IT','NL','SE','PL','IE','CA','AU','JP','BR','IN')) AS DECIMAL(20,2)) AS other
FROM facts GROUP BY category
"""


def revenue_having(
    spark: SparkSession, data_dir: str, min_revenue="10000.00", min_orders: int = 3, as_of=RUN_DATE
) -> DataFrame:
    """Customers whose revenue and order count both reach thresholds."""
    return ops.revenue_having(revenue_by_customer(spark, data_dir, as_of), min_revenue, min_orders)


REVENUE_HAVING_SQL = f"""
SELECT customer_name, country, order_count, total_revenue FROM ({REVENUE_BY_CUSTOMER_SQL})
WHERE total_revenue >= 10000.00 AND order_count >= 3
"""


def revenue_trend(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Monthly revenue per category with previous month, change and running total."""
    return ops.revenue_trend(enriched(spark, data_dir, as_of))


REVENUE_TREND_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE},
m AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
      FROM enriched WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, month, revenue,
       lag(revenue) OVER (PARTITION BY category ORDER BY month) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY category ORDER BY month) AS DECIMAL(21,2)) AS change,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_revenue
FROM m
"""


def daily_orders(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Daily order count, revenue and customers over a complete calendar."""
    return ops.daily_orders(enriched(spark, data_dir, as_of))


DAILY_ORDERS_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE},
d AS (SELECT CAST(order_date AS DATE) AS day, count(*) AS orders, sum(total_amount) AS revenue,
             count(DISTINCT customer_name) AS customers
      FROM enriched WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(d.customers, 0) AS BIGINT) AS customers
FROM cal LEFT JOIN d ON cal.day = d.day
"""


def revenue_backfill(spark: SparkSession, data_dir: str, first="2024-01-01", last=RUN_DATE, history_dir: str | None = None) -> DataFrame:
    """The history of category revenue, with every run date from ``first`` to ``last`` that it lacked.

    Each added day shows what had been extracted by then, as the daily summary
    would have. All days come from one sweep over the extracts. Stored days stay
    as they are, and a rerun adds nothing.
    """
    use_platform_settings(spark)
    history_dir = history_dir or run_dir(spark, "revenue_history")
    stored = read_if_present(spark, history_dir)
    known = [] if stored is None else [r[0] for r in stored.select(F.col("as_of_date").cast("date")).distinct().collect()]  # one value a day
    days = spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))
    missing = [r.day for r in days.collect() if r.day not in set(known)]
    if missing:
        rows = category_revenue_by_day(
            read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "products"), missing[0], missing[-1]
        )
        added = rows.where(~F.col("as_of_date").isin([as_date(d) for d in known])) if known else rows
        # one file a day; only the folders of the added days are written, so a run that failed half-way can be repeated
        added.repartition("as_of_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_date").parquet(history_dir)
    history = spark.read.schema(REVENUE_HISTORY).parquet(history_dir)
    return history.select("as_of_date", "category", "order_count", "total_revenue", "avg_order_value")


REVENUE_HISTORY = "category string, order_count bigint, total_revenue decimal(20,2), avg_order_value decimal(14,2), as_of_date date"

REVENUE_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT day, arg_max(struct_pack(a := total_amount), extracted_at).a AS total_amount,
             arg_max(struct_pack(s := status), extracted_at).s AS status,
             arg_max(struct_pack(p := product_id), extracted_at).p AS product
      FROM shop_orders JOIN days ON CAST(extracted_at AS DATE) <= day GROUP BY day, order_id),
p AS (SELECT day, product_id, arg_max(struct_pack(c := category), extracted_at).c AS category
      FROM products JOIN days ON CAST(extracted_at AS DATE) <= day GROUP BY day, product_id)
SELECT o.day AS as_of_date, category, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM o LEFT JOIN p ON o.day = p.day AND o.product = p.product_id
WHERE status <> 'cancelled' GROUP BY o.day, category
"""
