"""Warehouse audits for before-and-after migration checks: schema, row counts, freshness and their diff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.common import current
from lakeshore.session import shared_dir, use_platform_settings
from lakeshore.sources.tables import SOURCE_TABLES, read_table, table_path

AUDIT_NAMESPACE = "lakeshore_audit"
SYSTEM_PREFIXES = ("sys", "pg_", "information_schema", "_")


def register_tables(spark: SparkSession, data_dir: str, namespace: str = AUDIT_NAMESPACE, tables=SOURCE_TABLES) -> str:
    """Register the data set's tables as external tables of one catalog namespace."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{shared_dir(spark)}/lakeshore/catalog/{namespace}'")
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{table_path(data_dir, name)}'")
    return namespace


def audit_schema(spark: SparkSession, data_dir: str, namespace: str = AUDIT_NAMESPACE) -> DataFrame:
    """Top-level column count of every table in the namespace, system names excluded.

    Catalogue metadata only: one row per table, no data is read.
    """
    use_platform_settings(spark)
    register_tables(spark, data_dir, namespace)
    rows = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or t.name.lower().startswith(SYSTEM_PREFIXES):
            continue
        rows.append((t.name, len(spark.catalog.listColumns(t.name, namespace))))
    return spark.createDataFrame(sorted(rows), "table_name string, column_count int").orderBy("table_name")


AUDITED_TABLES = ("shop_orders", "customers", "products", "order_batches", "customer_dim", "fact_orders")


def audit_row_counts(spark: SparkSession, data_dir: str, tables=AUDITED_TABLES) -> DataFrame:
    """Row count per listed table, -1 for a table that is missing or unreadable, plus a total of the rest."""
    use_platform_settings(spark)
    parts = []
    for name in tables:
        try:
            df = read_table(spark, data_dir, name)
            rows = df.agg(F.count(F.lit(1))).first()[0]
        except Exception:  # a missing or damaged table is a finding of the audit
            rows = -1
        parts.append(spark.createDataFrame([(name, rows)], "table_name string, row_count bigint"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.persist()
    total = counts.where(F.col("row_count") >= 0).agg(
        F.lit("total").alias("table_name"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
    return counts.unionByName(total)


def audit_freshness(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Exact row count and the latest modification time of the files holding each table."""
    use_platform_settings(spark)
    parts = [
        read_table(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.max("_metadata.file_modification_time").alias("last_modified"),
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _snapshot_counts(spark, data_dir, as_of) -> DataFrame:
    parts = [
        current(spark, data_dir, name, as_of).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in ("shop_orders", "customers", "products")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def audit_diff(spark: SparkSession, data_dir: str, d1="2024-06-01", d2="2024-07-01") -> DataFrame:
    """Tables that appeared, vanished or changed row count between two audits."""
    before = _snapshot_counts(spark, data_dir, d1).withColumnRenamed("rows", "rows_before")
    after = _snapshot_counts(spark, data_dir, d2).withColumnRenamed("rows", "rows_after")
    both = before.join(after, "table_name", "full")
    state = (
        F.when(F.col("rows_before").isNull(), F.lit("added"))
        .when(F.col("rows_after").isNull(), F.lit("removed"))
        .when(F.col("rows_before") != F.col("rows_after"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "table_name",
        "rows_before",
        "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("change"),
        state.alias("state"),
    )


AUDIT_ROW_COUNTS_SQL = """
WITH c AS (
  SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'order_batches', count(*) FROM order_batches
  UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim)
SELECT table_name, row_count FROM c
UNION ALL SELECT 'fact_orders', -1
UNION ALL SELECT 'total', sum(row_count) FROM c
"""

AUDIT_SCHEMA_SQL = """
SELECT table_name, CAST(count(*) AS INTEGER) AS column_count FROM (
  SELECT 'customers' AS table_name, unnest(['customer_id','name','email','country','created_at','extracted_at'])
  UNION ALL SELECT 'products', unnest(['product_id','name','category','unit_price','created_at','extracted_at'])
  UNION ALL SELECT 'shop_orders', unnest(['order_id','customer_id','product_id','quantity','unit_price','total_amount','status','order_date','extracted_at'])
  UNION ALL SELECT 'sensor_messages', unnest(['key','value','topic','partition','offset','timestamp','timestampType'])
  UNION ALL SELECT 'api_requests', unnest(['request_id','ts','service','instance','method','endpoint','path','status','latency_s','cache_hit'])
  UNION ALL SELECT 'metric_samples', unnest(['metric','labels','ts','value'])
  UNION ALL SELECT 'order_batches', unnest(['order_id','customer_id','amount','processed_timestamp','batch_id'])
  UNION ALL SELECT 'customer_dim', unnest(['customer_id','customer_name','join_date','is_current'])
  UNION ALL SELECT 'datasets', unnest(['name','platform','schema','database','owner','description','columns','tags','freshness_sla_hours','created_at'])
  UNION ALL SELECT 'lineage_edges', unnest(['source','target','process_name','process_type','dag_id','run_id','records_in','records_out','executed_at'])
) GROUP BY table_name ORDER BY table_name
"""

AUDIT_DIFF_SQL = """
WITH snap AS (
  SELECT d, 'shop_orders' AS table_name, count(DISTINCT order_id) AS n FROM shop_orders,
         (VALUES (DATE '2024-06-01'), (DATE '2024-07-01')) AS t(d) WHERE CAST(extracted_at AS DATE) <= d GROUP BY d
  UNION ALL
  SELECT d, 'customers', count(DISTINCT customer_id) FROM customers,
         (VALUES (DATE '2024-06-01'), (DATE '2024-07-01')) AS t(d) WHERE CAST(extracted_at AS DATE) <= d GROUP BY d
  UNION ALL
  SELECT d, 'products', count(DISTINCT product_id) FROM products,
         (VALUES (DATE '2024-06-01'), (DATE '2024-07-01')) AS t(d) WHERE CAST(extracted_at AS DATE) <= d GROUP BY d),
b AS (SELECT table_name, n FROM snap WHERE d = DATE '2024-06-01'),
a AS (SELECT table_name, n FROM snap WHERE d = DATE '2024-07-01')
SELECT coalesce(b.table_name, a.table_name) AS table_name, b.n AS rows_before, a.n AS rows_after,
       a.n - b.n AS change,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed'
            WHEN a.n <> b.n THEN 'changed' ELSE 'same' END AS state
FROM b FULL JOIN a ON b.table_name = a.table_name
"""
