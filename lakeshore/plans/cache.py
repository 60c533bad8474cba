"""Revenue summaries as key-value cache rows, and serving category revenue from the cache.

A cache row is ``(key string, fields map<string,string>, expires_at timestamp)``.
The rows are written as a table; a key-value store is fed from it with
``foreachPartition`` and a client of the caller's choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import slug
from lakeshore.functions.timefmt import instant_lit
from lakeshore.plans.common import RUN_DATE
from lakeshore.plans.revenue import revenue_by_category, revenue_by_customer
from lakeshore.session import run_dir

WRITE_TIME = "2024-07-01T00:00:00Z"
TTL = dt.timedelta(hours=24)
CATEGORY_PREFIX = "revenue:category:"
CUSTOMER_PREFIX = "revenue:customer:"


def _fields(names: list[str]) -> Column:
    def text(name):
        c = F.col(name)
        if name == "as_of_date":
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")

    pairs = [x for n in names for x in (F.lit(n), text(n))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def cache_rows(summary: DataFrame, prefix: str, name_col: str, field_names: list[str], written_at) -> DataFrame:
    """One cache row per slug key; on a key collision the lowest revenue wins (null counts lowest)."""
    rows = summary.where(F.col(name_col).isNotNull()).select(
        F.concat(F.lit(prefix), slug(F.col(name_col))).alias("key"),
        _fields(field_names).alias("fields"),
        "total_revenue",
    )
    # rows are written highest revenue first, so the last write (the lowest) is the one kept
    order = F.struct(F.col("total_revenue").isNotNull(), F.col("total_revenue"))
    winners = rows.groupBy("key").agg(F.min_by("fields", order).alias("fields"))
    expires = instant_lit(written_at) + F.make_dt_interval(hours=F.lit(int(TTL.total_seconds() // 3600)))
    return winners.select("key", "fields", expires.alias("expires_at"))


def kv_category(
    spark: SparkSession, data_dir: str, as_of=RUN_DATE, written_at=WRITE_TIME, out_dir: str | None = None
) -> DataFrame:
    """Category revenue summaries as cache hashes under 'revenue:category:<slug>' with a 24-hour expiry."""
    rows = cache_rows(
        revenue_by_category(spark, data_dir, as_of),
        CATEGORY_PREFIX,
        "category",
        ["category", "order_count", "total_revenue", "avg_order_value", "as_of_date"],
        written_at,
    )
    rows.write.mode("overwrite").parquet(out_dir or run_dir(spark, "kv_category"))
    return rows


def kv_customer(
    spark: SparkSession, data_dir: str, as_of=RUN_DATE, written_at=WRITE_TIME, out_dir: str | None = None
) -> DataFrame:
    """Customer revenue summaries as cache hashes under a name slug; the country is not in the key."""
    rows = cache_rows(
        revenue_by_customer(spark, data_dir, as_of),
        CUSTOMER_PREFIX,
        "customer_name",
        ["customer_name", "country", "order_count", "total_revenue", "avg_order_value", "as_of_date"],
        written_at,
    )
    rows.write.mode("overwrite").parquet(out_dir or run_dir(spark, "kv_customer"))
    return rows


def live_keys(cache: DataFrame, prefix: str, read_at) -> DataFrame:
    """Number of live rows (expires_at later than read_at) whose key starts with ``prefix``."""
    live = cache.where(F.col("key").startswith(prefix) & (F.col("expires_at") > instant_lit(read_at)))
    return live.agg(F.lit(prefix).alias("prefix"), F.count(F.lit(1)).alias("live_keys"))


def serve_category_revenue(cache: DataFrame, table: DataFrame, read_at) -> DataFrame:
    """Answer from the cache when any live category key exists, else from the summary table.

    The choice is a one-row flag joined to both sides' rows, so nothing is
    collected; nothing is written back to the cache.
    """
    live = cache.where(F.col("key").startswith(CATEGORY_PREFIX) & (F.col("expires_at") > instant_lit(read_at)))
    hit = live.agg((F.count(F.lit(1)) > 0).alias("hit")).scalar()
    field = F.col("fields")
    from_cache = live.where(hit).select(
        F.element_at(field, F.lit("category")).alias("category"),
        F.element_at(field, F.lit("order_count")).try_cast("bigint").alias("order_count"),
        F.element_at(field, F.lit("total_revenue")).try_cast("double").alias("total_revenue"),
        F.element_at(field, F.lit("avg_order_value")).try_cast("double").alias("avg_order_value"),
        F.lit("cache").alias("served_from"),
    )
    from_table = table.where(~hit).select(
        "category",
        "order_count",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
        F.lit("table").alias("served_from"),
    )
    return from_cache.unionByName(from_table).orderBy(F.col("total_revenue").desc_nulls_last())


def _cache_sql(prefix: str, name: str, fields: list[str], summary_sql: str) -> str:
    def text(f):
        return f"strftime({f}, '%Y-%m-%d')" if f == "as_of_date" else f"CAST({f} AS VARCHAR)"

    entries = ", ".join(f"{{'k': '{f}', 'v': {text(f)}}}" for f in fields)
    return f"""
WITH s AS ({summary_sql}),
c AS (SELECT '{prefix}' || replace(lower({name}), ' ', '_') AS key,
             map_from_entries(list_filter([{entries}], lambda e: e.v IS NOT NULL)) AS fields,
             total_revenue
      FROM s WHERE {name} IS NOT NULL)
SELECT key, arg_min(fields, (total_revenue IS NOT NULL, total_revenue)) AS fields,
       TIMESTAMPTZ '2024-07-02 00:00:00+00' AS expires_at
FROM c GROUP BY key
"""


def _summary_sql(keys: str) -> str:
    from lakeshore.plans.common import ENRICHED_CTE, SNAPSHOT_CTES, sql_avg_cents

    return f"""WITH {SNAPSHOT_CTES}, {ENRICHED_CTE}
SELECT {keys}, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {sql_avg_cents('sum(total_amount)', 'count(total_amount)')} AS avg_order_value, DATE '2024-07-01' AS as_of_date
FROM enriched GROUP BY {keys}"""


KV_CATEGORY_SQL = _cache_sql(
    CATEGORY_PREFIX, "category", ["category", "order_count", "total_revenue", "avg_order_value", "as_of_date"],
    _summary_sql("category"),
)
KV_CUSTOMER_SQL = _cache_sql(
    CUSTOMER_PREFIX, "customer_name",
    ["customer_name", "country", "order_count", "total_revenue", "avg_order_value", "as_of_date"],
    _summary_sql("customer_name, country"),
)
CACHED_CATEGORY_REVENUE_SQL = f"""
SELECT fields['category'] AS category, CAST(fields['order_count'] AS BIGINT) AS order_count,
       CAST(fields['total_revenue'] AS DOUBLE) AS total_revenue, CAST(fields['avg_order_value'] AS DOUBLE) AS avg_order_value,
       'cache' AS served_from
FROM ({KV_CATEGORY_SQL})
ORDER BY total_revenue DESC NULLS LAST
"""
