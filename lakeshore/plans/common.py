"""Shared inputs of the order jobs: current-state snapshots and enriched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions.timefmt import DEFAULT_RUN_DATE
from lakeshore.operators.orders import enrich_orders, star_facts
from lakeshore.operators.snapshot import EXTRACT_KEYS, snapshot
from lakeshore.session import use_platform_settings
from lakeshore.sources.tables import read_table

RUN_DATE = DEFAULT_RUN_DATE


def current(spark: SparkSession, data_dir: str, table: str, as_of=RUN_DATE) -> DataFrame:
    """Current state of an extract table (shop_orders, customers or products) as of a day."""
    use_platform_settings(spark)
    return snapshot(read_table(spark, data_dir, table), EXTRACT_KEYS[table], as_of)


def current_sources(spark: SparkSession, data_dir: str, as_of=RUN_DATE):
    return (
        current(spark, data_dir, "shop_orders", as_of),
        current(spark, data_dir, "customers", as_of),
        current(spark, data_dir, "products", as_of),
    )


def enriched(spark: SparkSession, data_dir: str, as_of=RUN_DATE, keep_null_status=False) -> DataFrame:
    orders, customers, products = current_sources(spark, data_dir, as_of)
    return enrich_orders(orders, customers, products, keep_null_status)


def facts(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Star-schema facts: enriched orders with complete customer and product keys."""
    return star_facts(enriched(spark, data_dir, as_of))


# Reference SQL building blocks (DuckDB dialect) for the default run date.
# Snapshots keep rows extracted on or before the day, latest per id; the
# enriched set drops null and exactly-'cancelled' statuses.
SNAPSHOT_CTES = """
o AS (SELECT * FROM shop_orders WHERE CAST(extracted_at AS DATE) <= DATE '2024-07-01'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
c AS (SELECT * FROM customers WHERE CAST(extracted_at AS DATE) <= DATE '2024-07-01'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1),
p AS (SELECT * FROM products WHERE CAST(extracted_at AS DATE) <= DATE '2024-07-01'
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1)
"""

ENRICHED_CTE = """
enriched AS (
  SELECT o.order_id, c.name AS customer_name, c.email AS customer_email, c.country,
         p.name AS product_name, p.category, o.quantity, o.unit_price, o.total_amount,
         o.status, o.order_date
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
         LEFT JOIN p ON o.product_id = p.product_id
  WHERE o.status <> 'cancelled')
"""

FACTS_CTE = """
facts AS (SELECT * FROM enriched WHERE customer_name IS NOT NULL AND country IS NOT NULL
          AND product_name IS NOT NULL AND category IS NOT NULL)
"""


def sql_avg_cents(total: str, count: str) -> str:
    """SQL for total / count rounded half away from zero to cents, as decimal(14,2)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN ({count}) > 0 THEN sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count})))"
        f" / 100 END AS DECIMAL(14,2))"
    )


def snapshot_ctes_at(day: str) -> str:
    """The snapshot CTEs for another run date (yyyy-mm-dd)."""
    return SNAPSHOT_CTES.replace("2024-07-01", day)
