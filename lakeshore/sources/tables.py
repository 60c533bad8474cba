"""Reading the platform's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The raw tables of the platform, one Parquet file (or folder) each.
SOURCE_TABLES = (
    "customers",
    "products",
    "shop_orders",
    "sensor_messages",
    "api_requests",
    "metric_samples",
    "order_batches",
    "customer_dim",
    "datasets",
    "lineage_edges",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column selection and filters applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if there is nothing at its path; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
