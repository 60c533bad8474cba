"""Direct reads of the source tables: a column and predicate scan, and SQL over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import use_platform_settings
from lakeshore.sources import database


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "shop_orders", columns=None, where=None, limit: int | None = None
) -> DataFrame:
    """Chosen columns of a source table under a predicate, optionally at most ``limit`` rows (default all)."""
    use_platform_settings(spark)
    return database.scan(spark, data_dir, table, columns, where, limit)


TABLE_SCAN_SQL = "SELECT * FROM shop_orders"

ORDERS_BY_STATUS = "SELECT status, count(*) AS orders FROM shop_orders GROUP BY status"


def query_scan(spark: SparkSession, data_dir: str, text: str = ORDERS_BY_STATUS) -> DataFrame:
    """The result of SQL text over the raw tables (each registered as a view of its name)."""
    use_platform_settings(spark)
    return database.sql(spark, data_dir, text)


QUERY_SCAN_SQL = ORDERS_BY_STATUS
