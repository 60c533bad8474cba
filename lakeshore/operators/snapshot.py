"""Current state of a table rebuilt from its daily extracts.

Each extract row carries ``extracted_at``; the latest row per id is the
current state. Rows equal in (id, extracted_at) are copies, so keeping one
of them is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import on_or_before_day

# The id column of each extract table.
EXTRACT_KEYS = {"shop_orders": "order_id", "customers": "customer_id", "products": "product_id"}


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "extracted_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (ties must be copies).

    One shuffle on the key, as an aggregate with a map-side partial phase, so
    repeated extracts of an id are combined before the exchange. Because the
    result is an aggregate, Spark knows the key is unique and can drop a later
    left join to it when none of its columns are used.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # one max_by per column (exact, since rows tied on the order column are
    # copies): Spark drops the ones a query never uses, so the scan reads only
    # the columns that are needed
    latest = df.groupBy(*keys).agg(
        *[F.max_by(c, order_col).alias(c) if c != order_col else F.max(c).alias(c) for c in df.columns if c not in keys]
    )
    return latest.select(*df.columns)


def snapshot(df: DataFrame, key: str, as_of, order_col: str = "extracted_at") -> DataFrame:
    """Rows extracted on or before day ``as_of``, latest per ``key``.

    The date filter is a plain comparison with a literal, so it is pushed into
    the Parquet scan and skips row groups by their statistics.
    """
    return latest_per_key(df.where(on_or_before_day(F.col(order_col), as_of)), key, order_col)
