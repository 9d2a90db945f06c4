"""Every job that SQL can state, compared with its DuckDB statement, on the
generated tables and on the small folder of odd rows (nulls, repeats)."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from sensorwatch.jobs import detector, messages, meter, readings

CASES = [
    (detector.expanding_zscore, detector.EXPANDING_ZSCORE_SQL),
    (detector.expanding_zscore_conventional, detector.EXPANDING_ZSCORE_CONVENTIONAL_SQL),
    (detector.filter_outliers, detector.FILTER_OUTLIERS_SQL),
    (detector.sensor_moments, detector.SENSOR_MOMENTS_SQL),
    (detector.alert_counts_by_sensor_day, detector.ALERT_COUNTS_BY_SENSOR_DAY_SQL),
    (detector.top_alerting_sensors, detector.TOP_ALERTING_SENSORS_SQL),
    (messages.read_topic_messages, messages.READ_TOPIC_MESSAGES_SQL),
    (messages.throughput_per_second, messages.THROUGHPUT_PER_SECOND_SQL),
    (messages.throughput_per_topic_minute, messages.THROUGHPUT_PER_TOPIC_MINUTE_SQL),
    (messages.duplicate_deliveries, messages.DUPLICATE_DELIVERIES_SQL),
    (messages.keys_split_across_partitions, messages.KEYS_SPLIT_ACROSS_PARTITIONS_SQL),
    (messages.partition_offset_ranges, messages.PARTITION_OFFSET_RANGES_SQL),
    (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    (messages.consumer_lag, messages.CONSUMER_LAG_SQL),
    (readings.dedupe_readings, readings.DEDUPE_READINGS_SQL),
    (readings.out_of_order_readings, readings.OUT_OF_ORDER_READINGS_SQL),
    (readings.invalid_value_report, readings.INVALID_VALUE_REPORT_SQL),
    (readings.poisoned_sensors, readings.POISONED_SENSORS_SQL),
    (readings.stuck_sensors, readings.STUCK_SENSORS_SQL),
    (readings.silent_sensors, readings.SILENT_SENSORS_SQL),
    (readings.missing_data_gaps, readings.MISSING_DATA_GAPS_SQL),
    (readings.sensor_activity_sessions, readings.SENSOR_ACTIVITY_SESSIONS_SQL),
    (readings.skewed_sensors, readings.SKEWED_SENSORS_SQL),
    (readings.fixed_threshold_alerts, readings.FIXED_THRESHOLD_ALERTS_SQL),
    (readings.sensor_daily_summary, readings.SENSOR_DAILY_SUMMARY_SQL),
    (readings.metric_hourly_summary, readings.METRIC_HOURLY_SUMMARY_SQL),
    (readings.latest_sensor_state, readings.LATEST_SENSOR_STATE_SQL),
    (readings.state_resets, readings.STATE_RESETS_SQL),
    (meter.select_metrics, meter.SELECT_METRICS_SQL),
    (meter.melt_metrics, meter.MELT_METRICS_SQL),
    (meter.wide_repeated_rows, meter.WIDE_REPEATED_ROWS_SQL),
    (meter.csv_duplicate_lines, meter.CSV_DUPLICATE_LINES_SQL),
    (meter.keep_numeric_cells, meter.KEEP_NUMERIC_CELLS_SQL),
    (meter.scale_by_profiles, meter.SCALE_BY_PROFILES_SQL),
    (meter.meter_metric_summary, meter.METER_METRIC_SUMMARY_SQL),
    (readings.sensor_inventory, readings.SENSOR_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).df()
    assert_same(got, want)
