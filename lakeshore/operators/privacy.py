"""Masking personal columns and erasing a data subject."""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import shared_dir

SECRET_SETTING = "lakeshore.mask.secret"


def mask_secret(spark: SparkSession) -> str:
    """The masking secret: the session setting, else one kept in the shared folder.

    A secret created on first use is written once under the shared folder so
    later runs produce the same masks.
    """
    configured = spark.conf.get(SECRET_SETTING, None)
    if configured:
        return configured
    path = f"{shared_dir(spark)}/lakeshore/mask-secret"
    try:
        return spark.read.text(path).collect()[0][0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    value = secrets.token_hex(32)
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("ignore").text(path)
    return spark.read.text(path).collect()[0][0]


def mask_key(spark: SparkSession) -> Column:
    """The masking secret as a column that is read when the job runs, so it appears in no plan or event log."""
    secret = mask_secret(spark)
    if spark.conf.get(SECRET_SETTING, None):
        return secret_key(spark, secret)
    return spark.read.text(f"{shared_dir(spark)}/lakeshore/mask-secret").agg(F.first("value")).scalar()


def secret_key(spark: SparkSession, secret: str) -> Column:
    """A given secret as such a column."""
    return spark.createDataFrame([(secret,)], "value string").agg(F.first("value")).scalar()


def mask(c: Column, key: Column) -> Column:
    """A keyed digest of a value: equal values give equal masks; null stays null.

    The inner digest binds the value to the secret, the outer one hides the
    inner digest's structure (an HMAC-style construction with SHA-256).
    """
    inner = F.sha2(F.concat(key, F.lit("\u0000"), c), 256)
    return F.when(c.isNotNull(), F.sha2(F.concat(key, F.lit("\u0001"), inner), 256))


def mask_columns(df: DataFrame, columns: list[str], key: Column) -> DataFrame:
    return df.select(*[mask(F.col(c), key).alias(c) if c in columns else F.col(c) for c in df.columns])


def erase_subject(df: DataFrame, column: str, subject, out_path: str, name: str) -> tuple[int, int]:
    """Rewrite ``df`` without the rows whose ``column`` equals ``subject``.

    Written to ``out_path``; returns (rows_removed, rows_left), counted while
    writing through an observation instead of a second pass.
    """
    obs = Observation(f"erase_{name}")
    is_subject = F.col(column) == F.lit(subject)
    watched = df.observe(
        obs,
        F.count_if(F.coalesce(is_subject, F.lit(False))).alias("removed"),
        F.count_if(~F.coalesce(is_subject, F.lit(False))).alias("left"),
    )
    watched.where(~F.coalesce(is_subject, F.lit(False))).write.mode("overwrite").parquet(out_path)
    metrics = obs.get
    return int(metrics["removed"]), int(metrics["left"])
