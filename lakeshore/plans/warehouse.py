"""Star schema and model marts over the raw tables, plus the audits that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import warehouse as wh
from lakeshore.operators.orders import staging_orders
from lakeshore.operators.reconcile import differing_rows
from lakeshore.plans.common import ENRICHED_CTE, RUN_DATE, SNAPSHOT_CTES, enriched, sql_avg_cents
from lakeshore.session import run_dir, shared_dir

ORDERS_PER_TASK = 200_000  # compared in one task


def _dimension_append(spark, data_dir, kind, existing, as_of, require_complete_keys, aside_dir):
    rows, parts = enriched(spark, data_dir, as_of), list(wh.DIMENSIONS[kind][1:])
    if require_complete_keys:
        wh.require_complete(rows, parts)
    rows = wh.set_aside_incomplete(rows.select("order_id", *parts), parts, aside_dir or run_dir(spark, f"dim_{kind}_append"))
    base = existing if existing is not None else wh.empty_dimension(spark, kind)
    return wh.append_members(rows, base, kind, False)


def dim_customer_append(
    spark: SparkSession, data_dir: str, existing: DataFrame | None = None, as_of=RUN_DATE,
    require_complete_keys: bool = False, aside_dir: str | None = None,
) -> DataFrame:
    """Customer dimension after appending unseen (customer_name, country) pairs with new keys.

    Existing keys never change and a rerun adds nothing. With
    ``require_complete_keys`` an enriched order with a null name or country
    aborts the append; by default such orders are set aside with their count
    in ``aside_dir`` (a new run folder unless given).
    """
    return _dimension_append(spark, data_dir, "customer", existing, as_of, require_complete_keys, aside_dir)


def dim_product_append(
    spark: SparkSession, data_dir: str, existing: DataFrame | None = None, as_of=RUN_DATE,
    require_complete_keys: bool = False, aside_dir: str | None = None,
) -> DataFrame:
    """Product dimension after appending unseen (product_name, category) pairs with new keys; else as for customers."""
    return _dimension_append(spark, data_dir, "product", existing, as_of, require_complete_keys, aside_dir)


_DIMENSION_CTES = """
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_name, country) AS BIGINT) AS customer_key, customer_name, country
  FROM (SELECT DISTINCT customer_name, country FROM enriched
        WHERE customer_name IS NOT NULL AND country IS NOT NULL)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_name, category) AS BIGINT) AS product_key, product_name, category
  FROM (SELECT DISTINCT product_name, category FROM enriched
        WHERE product_name IS NOT NULL AND category IS NOT NULL))
"""

DIM_CUSTOMER_APPEND_SQL = f"WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {_DIMENSION_CTES} SELECT * FROM dim_customer"
DIM_PRODUCT_APPEND_SQL = f"WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {_DIMENSION_CTES} SELECT * FROM dim_product"


def fact_orders(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Full reload of the order fact against the appended dimensions."""
    return star_fact(enriched(spark, data_dir, as_of))


def star_fact(rows: DataFrame) -> DataFrame:
    """The order fact of enriched orders, against dimensions built from them."""
    dim_c, dim_p = (wh.append_members(rows, wh.empty_dimension(rows.sparkSession, kind), kind, False) for kind in ("customer", "product"))
    return wh.fact_orders(rows, dim_c, dim_p)


FACT_ORDERS_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {_DIMENSION_CTES}
SELECT e.order_id, c.customer_key, p.product_key, e.quantity, e.unit_price, e.total_amount, e.status, e.order_date
FROM enriched e
JOIN dim_customer c ON e.customer_name = c.customer_name AND e.country = c.country
JOIN dim_product p ON e.product_name = p.product_name AND e.category = p.category
"""


def _staging(spark, data_dir, as_of):
    return staging_orders(enriched(spark, data_dir, as_of))


def mart_dim_customer(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Customer dimension model: distinct name and country pairs numbered by name."""
    return wh.numbered_dimension(_staging(spark, data_dir, as_of), "customer")


def mart_dim_product(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Product dimension model: distinct product name and category pairs numbered by name."""
    return wh.numbered_dimension(_staging(spark, data_dir, as_of), "product")


class Marts:
    """The model layer built once: staging, numbered dimensions, name-joined fact and revenue marts."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=RUN_DATE):
        self.as_of = as_of
        shared_dir(spark)
        # enriched orders feed the staging model, both dimensions and the fact:
        # materialise them once in the shared folder instead of re-deriving each time
        self.enriched = enriched(spark, data_dir, as_of).checkpoint(eager=True)
        self.staging = staging_orders(self.enriched)
        self.dim_customer = wh.numbered_dimension(self.staging, "customer")
        self.dim_product = wh.numbered_dimension(self.staging, "product")
        self.fact = wh.name_joined_fact(self.staging, self.dim_customer, self.dim_product)

    def revenue_by_category(self) -> DataFrame:
        return wh.mart_revenue(self.fact, self.dim_product, "product", self.as_of)

    def revenue_by_customer(self) -> DataFrame:
        return wh.mart_revenue(self.fact, self.dim_customer, "customer", self.as_of)


def mart_fact_orders(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Fact model joined on names only, so a name with several dimension rows repeats the order."""
    return Marts(spark, data_dir, as_of).fact


def mart_revenue_by_category(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Category revenue mart over the model fact and product dimension."""
    return Marts(spark, data_dir, as_of).revenue_by_category()


def mart_revenue_by_customer(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Customer revenue mart over the model fact and customer dimension."""
    return Marts(spark, data_dir, as_of).revenue_by_customer()


def audit_orphans(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Model facts that point to no customer dimension row, null keys included."""
    marts = Marts(spark, data_dir, as_of)
    keys = marts.dim_customer.select("customer_key").distinct().withColumn("_known", F.lit(True))
    joined = marts.fact.select("customer_key").join(keys, "customer_key", "left")
    return joined.agg(F.count_if(F.col("_known").isNull()).alias("orphan_orders"))


def audit_nulls(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Total rows and null counts of three model-fact columns (counts, not rates)."""
    fact = Marts(spark, data_dir, as_of).fact
    return fact.agg(
        F.lit("fact_orders").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_key"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_amount"),
    )


def dq_failing_rows(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Audit whose rows are the failures: model facts with a zero or negative amount."""
    fact = Marts(spark, data_dir, as_of).fact
    return fact.where(F.col("total_amount") <= 0).select("order_id", "total_amount")


MARTS_CTES = """
stg AS (SELECT order_id, customer_name, coalesce(country, 'Unknown') AS country, product_name, category,
               quantity, unit_price, total_amount, lower(status) AS status, CAST(order_date AS DATE) AS order_date
        FROM enriched WHERE order_id IS NOT NULL),
mdc AS (SELECT CAST(row_number() OVER (ORDER BY customer_name NULLS LAST, country NULLS LAST) AS BIGINT) AS customer_key,
               customer_name, country FROM (SELECT DISTINCT customer_name, country FROM stg)),
mdp AS (SELECT CAST(row_number() OVER (ORDER BY product_name NULLS LAST, category NULLS LAST) AS BIGINT) AS product_key,
               product_name, category FROM (SELECT DISTINCT product_name, category FROM stg)),
mfact AS (SELECT s.order_id, c.customer_key, p.product_key, s.quantity, s.unit_price, s.total_amount, s.status, s.order_date
          FROM stg s LEFT JOIN mdc c ON s.customer_name = c.customer_name
                     LEFT JOIN mdp p ON s.product_name = p.product_name)
"""

_MARTS = f"WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {MARTS_CTES}"

MART_DIM_CUSTOMER_SQL = f"{_MARTS} SELECT * FROM mdc"
MART_DIM_PRODUCT_SQL = f"{_MARTS} SELECT * FROM mdp"
MART_FACT_ORDERS_SQL = f"{_MARTS} SELECT * FROM mfact"
MART_REVENUE_BY_CATEGORY_SQL = f"""{_MARTS}
SELECT p.category, count(f.order_id) AS order_count, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_order_value,
       DATE '2024-07-01' AS as_of_date
FROM mfact f LEFT JOIN mdp p ON f.product_key = p.product_key GROUP BY p.category
"""
MART_REVENUE_BY_CUSTOMER_SQL = f"""{_MARTS}
SELECT c.customer_name, c.country, count(f.order_id) AS order_count,
       CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(f.total_amount)', 'count(f.total_amount)')} AS avg_order_value,
       DATE '2024-07-01' AS as_of_date
FROM mfact f LEFT JOIN mdc c ON f.customer_key = c.customer_key GROUP BY c.customer_name, c.country
"""
AUDIT_ORPHANS_SQL = f"""{_MARTS}
SELECT count(*) AS orphan_orders FROM mfact f
WHERE f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM mdc c WHERE c.customer_key = f.customer_key)
"""
AUDIT_NULLS_SQL = f"""{_MARTS}
SELECT 'fact_orders' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount
FROM mfact
"""
DQ_FAILING_ROWS_SQL = f"{_MARTS} SELECT order_id, total_amount FROM mfact WHERE total_amount <= 0"


def migration_reconcile(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Orders that the star warehouse and the model warehouse hold differently; an empty result proves the migration."""
    marts = Marts(spark, data_dir, as_of)
    compared = {name: F.col(name) for name in ("quantity", "unit_price", "total_amount", "status")}
    compared["order_day"] = F.col("order_date").cast("date")
    # the more orders, the more tasks, so that none holds more of them as the tables grow
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), marts.enriched.count() // ORDERS_PER_TASK)
    return differing_rows(star_fact(marts.enriched), marts.fact, "order_id", "total_amount", compared, tasks)


MIGRATION_RECONCILE_SQL = f"""
WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}, {MARTS_CTES}, {_DIMENSION_CTES},
b AS (SELECT e.* FROM enriched e JOIN dim_customer c ON e.customer_name = c.customer_name AND e.country = c.country
      JOIN dim_product p ON e.product_name = p.product_name AND e.category = p.category),
bs AS (SELECT order_id, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount,
              min(hash(quantity, unit_price, total_amount, status, CAST(order_date AS DATE))) AS h FROM b GROUP BY order_id),
fs AS (SELECT order_id, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount,
              min(hash(quantity, unit_price, total_amount, status, CAST(order_date AS DATE))) AS h FROM mfact GROUP BY order_id)
SELECT * FROM (
  SELECT coalesce(bs.order_id, fs.order_id) AS order_id, coalesce(bs.n, 0) AS rows_before, coalesce(fs.n, 0) AS rows_after,
         bs.amount AS amount_before, fs.amount AS amount_after,
         CASE WHEN fs.n IS NULL THEN 'missing' WHEN bs.n IS NULL THEN 'added' WHEN bs.n <> fs.n THEN 'repeated'
              WHEN bs.n = 1 AND bs.h <> fs.h THEN 'changed' END AS state
  FROM bs FULL JOIN fs ON bs.order_id = fs.order_id)
WHERE state IS NOT NULL
"""
