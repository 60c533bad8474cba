"""Steps that several corpus operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import run_dir


_BIT_WORDS = 1 << 16  # 64-bit words of the table that rejects rows early
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # where ``staged`` wrote each table


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and safe when executors are lost.

    Spark deletes the shuffle files of the write as soon as it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``staged`` returned, once nothing will read them again."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def rows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a key in ``wanted``, joined to it.

    A table of bits, of fixed size whatever the data, first rejects most other
    rows where they are read, so that their texts need not be moved.
    """
    place = F.xxhash64("key")
    word, bit = F.pmod(place, F.lit(_BIT_WORDS)), F.expr("shiftleft(1L, cast(pmod(shiftright(xxhash64(key), 32), 64) AS int))")
    bits = F.broadcast(wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    return docs.join(bits, word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits").join(wanted, "key")


def numbered(df: DataFrame, key: str, name: str, job: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``key`` (not null), whatever share of the rows it has.

    Rows are numbered within the task that wrote them, and the tasks' counts
    are added up, so no task ever holds all rows of a value.
    """
    rows = staged(df.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), job)
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(key, "_task").agg(F.count("*").alias("_n"))
        .select(key, "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    local = F.row_number().over(Window.partitionBy(key, "_task").orderBy("_at")) - 1
    return (
        rows.withColumn("_local", local)
        .join(starts, [key, "_task"])
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("long"))
        .select(*df.columns, name)
    )


def connected(links: DataFrame, job: str = "components") -> DataFrame:
    """Connected components: (node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. Distances
    shrink geometrically, so few rounds are needed. The links of every round are
    written to the shared folder, and deleted after the next.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), job
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        small = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), job)
        large = staged(both.join(small, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), job)
        low = staged(large.groupBy("u").agg(F.min("v").alias("m")), job)
        tied = large.join(low, "u")
        old = edges
        edges = staged(
            tied.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m")).where("u <> v").distinct(), job
        )
        discard(old, small, large, low)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).toDF("node", "component")
