"""Intermediate tables in the cluster's shared folder, and gapless numbering."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.session import run_folder


# Deletes the shuffle files of a query when it ends, not when the driver happens to collect garbage.
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that this process has staged.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating the work, and ids made from row positions stay as written.
    ``free_shuffles`` is for large steps whose ``df`` nothing else uses: its shuffle files are deleted at once, and
    the table is packed more tightly.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(_FREE, "false")
    spark.conf.set(_FREE, str(free_shuffles or before == "true").lower())
    try:
        df.write.option("compression", "zstd" if free_shuffles else "snappy").parquet(path)
    finally:
        spark.conf.set(_FREE, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def unstage(*tables: DataFrame) -> None:
    """Delete tables made by :func:`staged`, once all that was to be read from them is written elsewhere."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def row_ids() -> Column:
    """A unique long per row; its upper bits name the partition that wrote it."""
    return F.monotonically_increasing_id()


def numbered(rows: DataFrame, key: str, row_id: str, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``out``.

    ``rows`` must be staged with a ``row_id`` from :func:`row_ids`.  A key is
    numbered per writing partition and shifted by the rows before that
    partition, so a key holding most rows never meets in one task.
    """
    block = "__block"
    rows = rows.withColumn(block, F.shiftright(row_id, 33))
    before = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, block).agg(F.count(F.lit(1)).alias("__n"))
              .select(key, block, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy(key, block).orderBy(row_id)
    return (rows.withColumn("__rank", F.row_number().over(within) - 1)
            .join(starts, [key, block])
            .withColumn(out, F.col("__start") + F.col("__rank"))
            .drop(block, "__start", "__rank"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
