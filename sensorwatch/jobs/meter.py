"""Producer-side jobs: wide meter tables and meter export CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import tables
from sensorwatch.operators import csv_lines, meter
from sensorwatch.operators.detect import filter_outliers as keep_flagged
from sensorwatch.operators.detect import score, to_alerts
from sensorwatch.functions.ids import uuid_from_hash
from sensorwatch.plans.sizing import join_small
from sensorwatch.session import run_folder
from sensorwatch.sources.topics import read_written_messages, write_messages
from sensorwatch.sources.wire import decode_readings, encode_alerts, readings_from_messages


def _numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    return meter.keep_numeric(meter.melt_metrics(tables.meter_wide(spark, folder)))


def select_metrics(spark: SparkSession, folder: str, metrics: str = "use , gen") -> DataFrame:
    """Id columns plus the metric columns named in a comma-separated list."""
    return meter.select_metrics(tables.meter_wide(spark, folder), metrics)


SELECT_METRICS_SQL = "SELECT row_id, site, time, use, gen FROM meter_wide"


def melt_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The wide meter table as one row per metric cell."""
    return meter.melt_metrics(tables.meter_wide(spark, folder))


MELT_METRICS_SQL = """
SELECT row_id, site, time, metric, raw
FROM (SELECT row_id, site, time, use, gen, grid, hvac, water_heater, fridge, washer, solar, temperature,
             humidity FROM meter_wide)
UNPIVOT INCLUDE NULLS (raw FOR metric IN (use, gen, grid, hvac, water_heater, fridge, washer, solar,
                                           temperature, humidity))
"""


def keep_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Melted meter cells that parse as numbers, as doubles."""
    return _numeric_cells(spark, folder)


# DuckDB statement of keep_numeric_cells: the cell grammar, then a cast of the
# trimmed text (signed NaN and Infinity spelled out).
KEEP_NUMERIC_CELLS_SQL = f"""
WITH m AS ({MELT_METRICS_SQL}),
t AS (
  SELECT *, trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS tr FROM m
  WHERE regexp_full_match(raw, '^\\s*[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\\s*$')
)
SELECT row_id, site, time, metric,
       CASE WHEN regexp_replace(tr, '^[+-]', '') = 'NaN' THEN 'NaN'::DOUBLE
            WHEN tr = '-Infinity' THEN '-Infinity'::DOUBLE
            WHEN regexp_replace(tr, '^[+-]', '') = 'Infinity' THEN 'Infinity'::DOUBLE
            ELSE CAST(tr AS DOUBLE) END AS value
FROM t
"""


def assemble_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric meter cells as readings with a stable id, ts and sensor."""
    return meter.to_readings(_numeric_cells(spark, folder), sensor="site", order=["row_id"], ts="time")


def _use_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _numeric_cells(spark, folder).where(F.col("metric") == "use")


def scale_by_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric use cell times every profile's scale, no noise."""
    return meter.augment(_use_cells(spark, folder), tables.profiles(spark, folder), noise_sd=0.0)


SCALE_BY_PROFILES_SQL = f"""
SELECT c.row_id, c.metric, p.sensor_id, p.scale, c.value * p.scale AS value
FROM ({KEEP_NUMERIC_CELLS_SQL}) c CROSS JOIN profiles p WHERE c.metric = 'use'
"""


def augment_with_noise(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Every numeric use cell times every profile's scale plus N(0, 1) noise."""
    return meter.augment(_use_cells(spark, folder), tables.profiles(spark, folder), noise_sd=1.0,
                         seed=seed)


def meter_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and metric: numeric cells (repeated rows once), range and mean."""
    cells = _numeric_cells(spark, folder).dropDuplicates(["row_id", "metric"])
    return meter.cell_summary(cells, ["site", "metric"])


METER_METRIC_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (row_id, metric) * FROM ({KEEP_NUMERIC_CELLS_SQL})),
f AS (SELECT *, CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS fv FROM c)
SELECT site, metric, count(*) AS cells, count(fv) AS finite, min(fv) AS min_value, max(fv) AS max_value,
       avg(fv) AS mean_value
FROM f GROUP BY ALL
"""


def wide_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Meter rows exported more than once."""
    return meter.repeated_rows(tables.meter_wide(spark, folder))


WIDE_REPEATED_ROWS_SQL = "SELECT row_id, count(*) AS copies FROM meter_wide GROUP BY 1 HAVING count(*) > 1"


def parse_meter_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Meter CSV lines as (file, line, header column, cell text)."""
    return csv_lines.parse(tables.meter_lines(spark, folder))


def validate_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header columns, missing required ones, BOM flag."""
    return csv_lines.validate_headers(tables.meter_lines(spark, folder))


def csv_bad_cells_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and metric column: numeric, empty and bad cells."""
    return csv_lines.bad_cells(tables.meter_lines(spark, folder))


def csv_ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines whose cell count differs from their header."""
    return csv_lines.ragged(tables.meter_lines(spark, folder))


def csv_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines repeated within a file, with the first copy's line number."""
    return csv_lines.duplicate_lines(tables.meter_lines(spark, folder))


CSV_DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM meter_lines WHERE line_no > 1
), f AS (SELECT *, min(line_no) OVER (PARTITION BY file_name, text) AS first_line_no FROM d WHERE text <> '')
SELECT file_name, line_no, first_line_no FROM f WHERE line_no > first_line_no
"""


def ingest_meter_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Meter CSV files to a long numeric readings table, with a report of the
    cells skipped per file and column written beside it."""
    out = run_folder(spark, "ingest_meter_csv")
    lines = tables.meter_lines(spark, folder)
    csv_lines.ingest(lines).write.mode("overwrite").parquet(f"{out}/readings")
    csv_lines.bad_cells(lines).write.mode("overwrite").parquet(f"{out}/skipped_cells")
    return spark.read.parquet(f"{out}/readings")


def replay_messages(lines: DataFrame, profiles: DataFrame, seed: int = 0) -> DataFrame:
    """The producer: each numeric use cell of the CSV lines, once per profile,
    as a keyed JSON reading on topic use (value = cell * scale + N(0, 1)).

    The message id is derived from (file, line, profile), so a rerun sends the
    same message rather than a second one.
    """
    cells = csv_lines.ingest(lines).where(F.col("metric") == "use")
    fan = meter.augment(cells.withColumnRenamed("value", "cell").withColumn("value", F.col("cell")),
                        profiles, row_key=("file_name", "line_no", "metric", "cell"),
                        noise_sd=1.0, seed=seed)
    fan = fan.withColumn("reading_id", uuid_from_hash("file_name", "line_no", "sensor_id"))
    payload = F.to_json(F.struct(F.unix_millis(F.current_timestamp()).alias("timestamp"),
                                 F.col("value").alias("value"), F.col("reading_id").alias("id"),
                                 F.col("sensor_id").alias("producerId")), {"ignoreNullFields": "false"})
    return fan.select("file_name", "line_no", "sensor_id", "cell", "scale", "value", "reading_id",
                      F.col("metric").alias("topic"),
                      F.col("sensor_id").cast("binary").alias("key"),
                      payload.cast("binary").alias("payload"))


def replay_meter_export_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Replay CSV exports through the profiles onto topic folders; returns the
    residual of each message (value minus cell times scale)."""
    out = run_folder(spark, "replay_meter_export_to_topics")
    msgs = replay_messages(tables.meter_lines(spark, folder), tables.profiles(spark, folder))
    msgs.write.mode("overwrite").parquet(f"{out}/sent")
    sent = spark.read.parquet(f"{out}/sent")
    write_messages(sent.select("topic", "key", F.col("payload").alias("value")), f"{out}/topics")
    return sent.select("file_name", "line_no", "sensor_id",
                       (F.col("value") - F.col("cell") * F.col("scale")).alias("residual"))


def csv_to_alerts_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Whole system: CSV exports -> profiles with noise -> topic use -> detector
    -> alert messages on topic outliers.  Returns the alerts.

    Replayed messages are given topic positions as a producer would: the key
    picks one of eight partitions and offsets follow (file, line) order.
    """
    out = run_folder(spark, "csv_to_alerts_end_to_end")
    lines = tables.meter_lines(spark, folder)
    msgs = replay_messages(lines, tables.profiles(spark, folder))
    files = lines.select("file_name").distinct()
    files = files.withColumn("_file_no", F.row_number().over(Window.orderBy("file_name")) - 1)
    placed = (join_small(msgs, files, on="file_name")
              .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(8)).cast("int"))
              .withColumn("offset", (F.col("_file_no") * F.lit(1 << 32) + F.col("line_no")).cast("long"))
              .select("key", F.col("payload").alias("value"), "topic", "partition", "offset",
                      F.current_timestamp().alias("timestamp")))
    placed.write.mode("overwrite").partitionBy("topic").parquet(f"{out}/topics")
    stored = read_written_messages(spark, f"{out}/topics")
    valid = readings_from_messages(decode_readings(stored))
    flagged = keep_flagged(score(valid, key="sensor_id", order=["offset", "partition"]))
    flagged.select("partition", "offset", "reading_id", "sensor_id", "producer_id", "ts", "value",
                   "stdev_ratio").write.mode("overwrite").parquet(f"{out}/flagged")
    written = spark.read.parquet(f"{out}/flagged")
    write_messages(encode_alerts(to_alerts(written)), f"{out}/alerts")
    return written
