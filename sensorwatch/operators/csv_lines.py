"""Meter export CSV files stored as lines: headers, cells, dirt.

Files differ in column order and in which columns they carry, so a file's
header decides what each position means.  Lines are split with built-in string
functions (commas outside double quotes; ``""`` inside quotes is a quote) and
paired with their file's header, which is broadcast after a size check, so no
file is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import is_numeric_text, numeric_text_to_double
from sensorwatch.functions.time import from_epoch_seconds_text
from sensorwatch.operators.meter import METRICS
from sensorwatch.plans.sizing import join_small

BOM = "\ufeff"  # byte-order mark
REQUIRED = ("time", "site", "use")

# While a line is split, _SEP stands for the commas between cells and _EDGE is
# around the line.  Where the text itself holds one of them, or _ESCAPE, an
# _ESCAPE and a digit take its place until the cells are cut.
_SEP, _EDGE, _ESCAPE = "\u001f", "\u001e", "\u001d"
_ESCAPED = {_ESCAPE: f"{_ESCAPE}0", _EDGE: f"{_ESCAPE}1", _SEP: f"{_ESCAPE}2"}


def _escape(c: Column) -> Column:
    for char, code in _ESCAPED.items():
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def _unescape(c: Column) -> Column:
    for char, code in reversed(_ESCAPED.items()):
        c = F.replace(c, F.lit(code), F.lit(char))
    return c


def clean_line(c: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, f"^{BOM}", ""), r"\r$", "")


def _split_text(c: Column) -> Column:
    """Cells of a CSV line as text, quotes resolved.

    Splitting at every double quote leaves the text outside quotes at even
    positions and the text inside quotes at odd ones; an empty outside piece
    between two quoted pieces is an escaped quote (``""``).  The line is
    bracketed with a marker first, so the first and last outside pieces are
    never empty.  Commas outside quotes become separators, and the line is
    split again at them.  Every step is linear in the line, however long a
    cell is.
    """
    parts = F.split(F.concat(F.lit(_EDGE), _escape(c), F.lit(_EDGE)), '"', -1)

    def piece(p: Column, i: Column) -> Column:
        return (F.when(i % 2 == 1, p)
                .when(F.length(p) == 0, F.lit('"'))
                .otherwise(F.translate(p, ",", _SEP)))

    joined = F.translate(F.array_join(F.transform(parts, piece), ""), _EDGE, "")
    return F.split(joined, _SEP, -1)


def split_cells(c: Column) -> Column:
    """Cells of a CSV line: quotes removed, ``""`` read as ``"``; empty -> null."""
    return F.transform(_split_text(c), lambda x: F.when(F.length(x) > 0, _unescape(x)))


def cell_count(c: Column) -> Column:
    """Number of cells on a line."""
    return F.size(_split_text(c)).cast("int")


def lines(df: DataFrame) -> DataFrame:
    """Cleaned lines with ``has_bom``; line 1 of each file is its header."""
    return (df.withColumn("has_bom", F.col("line").startswith(BOM))
            .withColumn("text", clean_line(F.col("line"))))


def headers(df: DataFrame) -> DataFrame:
    """One row per file: its header ``columns`` and whether it had a BOM."""
    h = lines(df).where(F.col("line_no") == 1)
    return h.select("file_name", F.transform(split_cells(F.col("text")), lambda x: F.coalesce(x, F.lit("")))
                    .alias("columns"), "has_bom")


def validate_headers(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Per file: its columns, the required names it lacks (in order), BOM flag, ok."""
    h = headers(df)
    need = F.array(*[F.lit(r) for r in required])
    missing = F.filter(need, lambda r: ~F.array_contains(F.col("columns"), r))
    return h.select("file_name", "columns", missing.alias("missing"), "has_bom",
                    (F.size(missing) == 0).alias("ok"))


def data_lines(df: DataFrame) -> DataFrame:
    """Data lines (after line 1) that are not empty once cleaned, with their
    cells and cell count, joined to their file's header."""
    d = lines(df).where((F.col("line_no") > 1) & (F.length("text") > 0))
    d = d.select("file_name", "line_no", "text", split_cells(F.col("text")).alias("cells"),
                 cell_count(F.col("text")).alias("n_cells"))
    return join_small(d, headers(df).select("file_name", "columns"), on="file_name")


def parse(df: DataFrame) -> DataFrame:
    """One row per data line and header column: file_name, line_no, col, cell.

    Cells beyond the header are dropped; a short line gives null cells.
    """
    d = data_lines(df)
    return d.select("file_name", "line_no", "cells", F.posexplode("columns").alias("pos", "col")).select(
        "file_name", "line_no", "col",
        F.when(F.col("pos") < F.size("cells"), F.col("cells")[F.col("pos")]).alias("cell"))


def ragged(df: DataFrame) -> DataFrame:
    """Data lines whose cell count differs from their header's."""
    d = data_lines(df)
    return (d.select("file_name", "line_no", F.col("n_cells").alias("cells"),
                     F.size("columns").cast("int").alias("expected"))
            .where(F.col("cells") != F.col("expected")))


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Data lines equal to an earlier line of the same file, with the first one.

    The window groups equal lines of one file, so a group is one line's copies.
    """
    d = (df.where(F.col("line_no") > 1)
         .withColumn("text", F.regexp_replace("line", r"\r$", ""))
         .where(F.length("text") > 0))
    w = Window.partitionBy("file_name", "text")
    return (d.withColumn("first_line_no", F.min("line_no").over(w))
            .where(F.col("line_no") > F.col("first_line_no"))
            .select("file_name", "line_no", "first_line_no"))


def bad_cells(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per file and metric column: cells, empty ones, numeric ones, the rest.

    Columns of a file without data lines count 0 cells.
    """
    named = headers(df).select("file_name", F.explode("columns").alias("col")).distinct()
    p = (parse(df).withColumn("_data", F.lit(True))
         .unionByName(named, allowMissingColumns=True).where(F.col("col").isin(*metrics)))
    return (p.groupBy("file_name", "col").agg(
        F.count("_data").alias("cells"),
        F.count(F.when(F.col("_data") & F.col("cell").isNull(), 1)).alias("empty"),
        F.count(F.when(is_numeric_text("cell"), 1)).alias("numeric"))
        .withColumn("bad", F.col("cells") - F.col("empty") - F.col("numeric")))


def ingest(df: DataFrame, metrics: Sequence[str] = METRICS,
           required: Sequence[str] = REQUIRED) -> DataFrame:
    """Long numeric readings from CSV lines: file_name, line_no, site, metric,
    ts, value.  Files whose header lacks a required column give no rows."""
    ok = validate_headers(df, required).where("ok").select("file_name")
    d = join_small(data_lines(df), ok, on="file_name", how="left_semi")

    def cell_at(name: str) -> Column:
        pos = F.array_position(F.col("columns"), name)
        return F.when((pos > 0) & (pos <= F.size("cells")), F.element_at("cells", pos.cast("int")))

    d = d.select("file_name", "line_no", "cells", "columns",
                 F.when(F.length(F.trim(cell_at("site"))) > 0, F.trim(cell_at("site"))).alias("site"),
                 from_epoch_seconds_text(cell_at("time")).alias("ts"))
    long = d.select("file_name", "line_no", "site", "ts", "cells",
                    F.posexplode("columns").alias("pos", "metric")).where(F.col("metric").isin(*metrics))
    long = long.withColumn("cell", F.when(F.col("pos") < F.size("cells"), F.col("cells")[F.col("pos")]))
    return (long.withColumn("value", numeric_text_to_double("cell")).where(F.col("value").isNotNull())
            .select("file_name", "line_no", "site", "metric", "ts", "value"))
