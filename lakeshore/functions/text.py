"""Small string helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(c: Column) -> Column:
    """Lower-case text with each space replaced by '_' (other characters kept)."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def dotted(*parts: Column) -> Column:
    """Parts joined by '.', empty parts kept (so 'a..b' for an empty middle)."""
    return F.concat_ws(".", *[F.coalesce(p, F.lit("")) for p in parts])


def decimal_text(c: Column) -> Column:
    """A number as plain decimal text, e.g. 1479.97 -> '1479.97'."""
    return c.cast("string")
