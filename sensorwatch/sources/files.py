"""Wide CSV exports read as text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_wide_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files whose first row is the header, every cell as text.

    No schema inference (a later cast decides what is a number); quoted cells
    use ``""`` for a quote and may span lines; empty cells are null.
    """
    opts = {"header": "true", "inferSchema": "false", "quote": '"', "escape": '"',
            "multiLine": "true", "mode": "PERMISSIVE", **options}
    return spark.read.options(**opts).csv(path)
