"""Source-database access: scans, SQL over the raw tables, JDBC extract and load.

The JDBC functions use Spark's own ``jdbc`` format; the database's driver
jar must be on the classpath.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import SOURCE_TABLES, read_table


def scan(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str] | None = None,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Selected columns of a table that satisfy ``where``, all of them unless ``limit`` is given.

    The predicate and the column list reach the Parquet scan; the limit is
    unordered, as a plain TOP is.
    """
    df = read_table(spark, data_dir, table)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    if limit:
        df = df.limit(limit)
    return df


def register_views(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES) -> None:
    """Register each raw table as a temporary view of the same name."""
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """The result of a SQL statement over the raw tables, planned by Spark like any DataFrame."""
    register_views(spark, data_dir)
    return spark.sql(text)


def id_ranges(ids: DataFrame, column: str, parts: int) -> list[str]:
    """Conditions on ``column`` that hold for every row exactly once, each for about as many rows.

    They are cut where the ids are, whatever gaps these have. The first range is
    open below and takes the nulls; the last is open above, so rows added
    meanwhile are covered too.
    """
    shares = [i / parts for i in range(1, parts)]
    found = ids.agg(F.percentile_approx(column, shares, 10_000)).first()[0] if shares else None
    cuts = sorted(set(found or []))
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def whole_table(
    spark: SparkSession, table: str, column: str, parts: int, url: str | None = None, properties: dict[str, str] | None = None, data_dir: str | None = None
) -> DataFrame:
    """Every row of a database table, pulled in ``parts`` parallel ranges of the id ``column``.

    Without a connection ``url`` the table is read from ``data_dir`` instead, in the same ranges.
    """
    if url is None:
        source = read_table(spark, data_dir, table)
        return reduce(DataFrame.unionAll, [source.where(part) for part in id_ranges(source, column, parts)])
    properties = properties or {}
    low, high = spark.read.jdbc(url, f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) bounds", properties=properties).first()
    if low is None:
        return spark.read.jdbc(url, table, properties=properties)
    ids = spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=high + 1, numPartitions=parts, properties=properties)
    return spark.read.jdbc(url, table, predicates=id_ranges(ids, column, parts), properties=properties)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    truncate: bool = True,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> int:
    """Write ``df`` to a database table and return the rows written (counted while writing).

    With ``mode="overwrite"`` and ``truncate`` the table is emptied and
    refilled, keeping its definition.
    """
    obs = Observation(f"jdbc_{table}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode(mode)
        .option("truncate", str(truncate).lower())
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )
    return int(obs.get["rows"])
