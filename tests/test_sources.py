"""Source scans, SQL over raw tables, defaults, lenient numbers and typed batch text."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from lakeshore.plans import sources
from tests.support import assert_matches_sql


def test_scans_match_reference_sql(spark, mid_dir):
    assert_matches_sql(sources.table_scan(spark, mid_dir), mid_dir, sources.TABLE_SCAN_SQL)
    assert_matches_sql(sources.query_scan(spark, mid_dir), mid_dir, sources.QUERY_SCAN_SQL)


def test_scan_columns_predicate_and_limit(spark, mid_dir):
    df = sources.table_scan(spark, mid_dir, "shop_orders", ["order_id", "status"], F.col("status") == "pending", 7)
    rows = df.collect()
    assert len(rows) == 7 and all(r.status == "pending" for r in rows) and df.columns == ["order_id", "status"]
    assert sources.table_scan(spark, mid_dir, limit=0).count() == spark.read.parquet(f"{mid_dir}/shop_orders.parquet").count()


def test_topic_reads_a_folder_of_files_like_one_file(spark, mid_dir, scratch):
    from lakeshore.sources.topic import read_topic

    one = read_topic(spark, mid_dir, "sensor_messages")
    one.repartition(3).write.parquet(f"{scratch}/sensor_messages.parquet")
    assert read_topic(spark, scratch, "sensor_messages").count() == one.count() > 0
    query = (
        read_topic(spark, scratch, "sensor_messages", stream=True).groupBy().count()
        .writeStream.format("memory").queryName("topic_folder").outputMode("complete").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("topic_folder").first()[0] == one.count()


def test_only_a_missing_table_counts_as_absent(spark, scratch):
    from lakeshore.sources.tables import read_if_present

    assert read_if_present(spark, scratch + "/nothing") is None
    with open(scratch + "/broken.parquet", "w") as fh:
        fh.write("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, scratch + "/broken.parquet")
