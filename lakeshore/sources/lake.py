"""The raw lake: one CSV snapshot per source table per day, ``<lake>/<table>/<yyyy-MM-dd>/``.

Writing overwrites only the folder of that table and day, so a same-day
rerun replaces that day and leaves other days alone. Reading takes the
folder of the day asked for (not the newest one) with the table's declared
schema; a field that does not parse as its column's type becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.ddl import ddl_columns
from lakeshore.functions.timefmt import as_date

# Declared column types of the source tables, in column order.
SOURCE_SCHEMAS = {
    "customers": "customer_id bigint, name string, email string, country string, "
    "created_at timestamp_ntz, extracted_at timestamp_ntz",
    "products": "product_id bigint, name string, category string, unit_price decimal(10,2), "
    "created_at timestamp_ntz, extracted_at timestamp_ntz",
    "shop_orders": "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
    "total_amount decimal(10,2), status string, order_date timestamp_ntz, extracted_at timestamp_ntz",
}

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": _TIME_FORMAT,
    "timestampFormat": _TIME_FORMAT + "XXX",
    "multiLine": "true",
    "escape": '"',
    # keep padded text such as ' cancelled ' or 'Uk ' exactly as it is
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def day_folder(lake_dir: str, table: str, day) -> str:
    return f"{lake_dir.rstrip('/')}/{table}/{as_date(day).isoformat()}"


def write_day(df: DataFrame, lake_dir: str, table: str, day) -> int:
    """Write one table's snapshot for ``day`` as CSV with a header; returns the rows written."""
    obs = Observation(f"lake_{table}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        day_folder(lake_dir, table, day)
    )
    return int(obs.get["rows"])


def read_day(spark: SparkSession, lake_dir: str, table: str, day, schema: str | None = None) -> DataFrame:
    """One day's CSV snapshot with the declared schema; unparseable or empty fields become null.

    Fields are read as text and converted with ``try_cast``, so a bad value
    nulls that field only, never the row or the read.
    """
    declared = schema or SOURCE_SCHEMAS[table]
    names_types = ddl_columns(declared)
    raw = spark.read.options(**CSV_OPTIONS).csv(day_folder(lake_dir, table, day))  # columns by header, all text
    cols = []
    for name, dtype in names_types:
        c = F.col(name) if name in raw.columns else F.lit(None).cast("string")
        if dtype.startswith("timestamp_ntz"):
            cols.append(F.coalesce(F.try_to_timestamp(c, F.lit(_TIME_FORMAT)).cast("timestamp_ntz"), c.try_cast(dtype)).alias(name))
        elif dtype == "string":
            cols.append(c.alias(name))
        elif dtype in ("int", "bigint"):
            # '1.0' is a whole number, '1.5' is not
            whole = F.when(c.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"), F.regexp_replace(c, r"\.0*\s*$", ""))
            cols.append(whole.try_cast(dtype).alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
    return raw.select(*cols)


def listing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every object under the lake with its key, size in KB and modification time (contents not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(lake_dir)
        .select("path", "length", "modificationTime")
    )
    root = lake_dir.rstrip("/")
    key = F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(root.split(":", 1)[-1]) + "/", "")
    return files.select(
        key.alias("key"),
        F.round(F.col("length") / F.lit(1024.0), 1).alias("size_kb"),
        F.col("modificationTime").alias("last_modified"),
    )


def _escape_regex(text: str) -> str:
    import re

    return re.escape(text)
