"""The JSON wire format of readings and alerts.

A reading message has the sensor's UUID text as key and a JSON payload
``{"timestamp": epoch ms, "value": number, "id": UUID, "producerId": UUID}``.
An alert message is keyed by the reading id and carries
``{"id", "original": <reading payload>, "stdevRation"}``.

Decoding parses each payload once into a VARIANT and checks it field by field
with built-in expressions, so the whole decoder stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.ids import is_uuid_text
from sensorwatch.functions.time import from_epoch_millis

READING_FIELDS = ("timestamp", "value", "id", "producerId")

# Text a quoted reading value may hold: a decimal number (optional sign,
# fraction and exponent), or exactly NaN, Infinity or -Infinity.
VALUE_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Kinds of whole numbers that need more than 64 bits; as a time they are valid, but no date can hold them.
_LARGE_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def _kind(v: Column) -> Column:
    """Variant type name of a field: STRING, BIGINT, DECIMAL(p,s), VOID for JSON
    null, ... and SQL null when the field is absent."""
    return F.schema_of_variant(v)


def _is_number_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def decode_readings(messages: DataFrame, on_error: str = "keep") -> DataFrame:
    """Decode topic records into readings.

    The raw payload bytes move to ``payload``; ``value`` becomes the decoded
    number.  Adds ``sensor_id`` (key text, lower case), ``reading_id``, ``producer_id``
    (UUIDs in lower case), ``ts`` (from epoch ms) and ``value`` (absent or null
    read as 0.0; quoted numbers, "NaN" and "Infinity" accepted), plus ``error``:
    null for a valid record, else the first reason it was rejected, in which
    case the decoded columns are null.

    ``on_error``: ``"keep"`` returns every record, ``"drop"`` only valid ones,
    ``"fail"`` raises on the first invalid record, as a strict consumer would.
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError("on_error must be keep, drop or fail")
    key_text = F.col("key").cast("string")
    # Each expensive step (parse, field lookup, type name) is its own column,
    # computed once per record; the checks below only read those columns.  The
    # parsed object comes out of a one-row generator: the optimizer cannot push
    # a later filter (such as "valid records only") below it, which would
    # otherwise inline the parse into the filter once for every use of it.
    # The JSON parser stops after the first value.  The payload is therefore read
    # as the first item of a list whose second and last item is its md5, which
    # text after the object would displace.
    df = messages.select("*", F.inline(F.array(F.struct(F.expr(
        "try_parse_json(concat('[', cast(value as string), ',\"', md5(value), '\"]'))").alias("_list")))))
    parsed = F.expr("if(try_variant_get(_list, '$[1]', 'string') = md5(value), "
                    "try_variant_get(_list, '$[0]', 'map<string,variant>'), null)")
    df = df.select("*", F.inline(F.array(F.struct(parsed.alias("_obj"))))).drop("_list")
    facts = [F.col("_obj").isNotNull().alias("_is_obj"),
             F.size(F.array_except(F.map_keys("_obj"),
                                   F.array(*[F.lit(f) for f in READING_FIELDS]))).alias("_unknown"),
             *[_kind(F.col("_obj")[f]).alias(f"_k_{f}") for f in READING_FIELDS],
             *[F.expr(f"variant_get(_obj['{f}'], '$', 'string')").alias(f"_s_{f}")
               for f in ("value", "id", "producerId")],
             F.expr("try_variant_get(_obj['value'], '$', 'double')").alias("_d_value"),
             F.expr("try_variant_get(_obj['timestamp'], '$', 'bigint')").alias("_l_timestamp"),
             is_uuid_text(key_text).alias("_key_ok")]
    # The field facts come out of a second one-row generator for the same reason.
    df = df.select("*", F.inline(F.array(F.struct(*facts))))
    df = df.drop("_obj")
    k_ts, k_val = F.col("_k_timestamp"), F.col("_k_value")
    k_id, k_pid = F.col("_k_id"), F.col("_k_producerId")

    def uuid_field_ok(kind: Column, name: str) -> Column:
        return kind.isNull() | (kind == "VOID") | ((kind == "STRING") & is_uuid_text(F.col(f"_s_{name}")))

    val_text = F.col("_s_value")
    error = (F.when(F.col("key").isNull(), F.lit("null key"))
             .when(~F.col("_key_ok"), F.lit("key is not a UUID"))
             .when(F.col("value").isNull(), F.lit("null payload"))
             .when(F.length(F.col("value")) == 0, F.lit("empty payload"))
             .when(~F.col("_is_obj"), F.lit("not one JSON object (malformed, repeated field or other value)"))
             .when(F.col("_unknown") > 0, F.lit("unknown field"))
             .when(~uuid_field_ok(k_id, "id"), F.lit("id is not a UUID"))
             .when(~uuid_field_ok(k_pid, "producerId"), F.lit("producerId is not a UUID"))
             .when(~(k_ts.isNull() | (k_ts == "VOID") | k_ts.isin(*_INTEGER_TYPES) | k_ts.rlike(_LARGE_INTEGER)),
                   F.lit("timestamp is not an integer"))
             .when(~(k_val.isNull() | (k_val == "VOID") | _is_number_kind(k_val)
                     | ((k_val == "STRING") & F.coalesce(val_text.rlike(VALUE_TEXT), F.lit(False)))),
                   F.lit("value is not a number")))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    value = (F.when(k_val.isNull() | (k_val == "VOID"), F.lit(0.0))
             .when(k_val == "STRING", val_text.cast("double"))
             .otherwise(F.col("_d_value")))
    ts = F.when(k_ts.isin(*_INTEGER_TYPES), from_epoch_millis("_l_timestamp"))
    out = df.select(*[c for c in messages.columns if c != "value"], F.col("value").alias("payload"),
                    F.when(ok, F.lower(key_text)).alias("sensor_id"),
                    F.when(ok & (k_id == "STRING"), F.lower("_s_id")).alias("reading_id"),
                    F.when(ok & (k_pid == "STRING"), F.lower("_s_producerId")).alias("producer_id"),
                    F.when(ok, ts).alias("ts"), F.when(ok, value).alias("value"), "error")
    if on_error == "drop":
        out = out.where(F.col("error").isNull())
    elif on_error == "fail":
        out = out.withColumn("error", F.when(F.col("error").isNotNull(),
                                             F.raise_error(F.concat(F.lit("undecodable record: "),
                                                                    F.col("error")))))
    return out


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode records of the alert topic, whatever their key.

    Adds ``alert_id``, ``producer_id`` (lower case), ``ts``, ``reading_value`` and
    ``stdev_ratio``, and ``error``: null for a valid record, else why it was rejected.
    A valid payload is one object with just id, original and stdevRation, whose
    original has just the four fields of a reading and the same id.
    """
    # One-row generators keep later filters from copying the parse; text after the
    # object displaces the md5 behind it, as in decode_readings.
    df = messages.select("*", F.inline(F.array(F.struct(F.expr(
        "try_parse_json(concat('[', cast(value as string), ',\"', md5(value), '\"]'))").alias("_list")))))
    df = df.select("*", F.inline(F.array(F.struct(F.expr(
        "if(try_variant_get(_list, '$[1]', 'string') = md5(value), "
        "try_variant_get(_list, '$[0]', 'map<string,variant>'), null)").alias("_alert")))))
    df = df.select("*", F.inline(F.array(F.struct(F.expr(
        "try_variant_get(_alert['original'], '$', 'map<string,variant>')").alias("_reading")))))

    def fact(source: str, field: str) -> list[Column]:
        item = f"{source}['{field}']"
        return [F.expr(f"schema_of_variant({item})").alias(f"_k{source}_{field}"),
                F.expr(f"try_variant_get({item}, '$', 'string')").alias(f"_s{source}_{field}")]

    facts = [*fact("_alert", "id"), *fact("_alert", "stdevRation"),
             *[x for field in READING_FIELDS for x in fact("_reading", field)],
             F.expr("array_sort(map_keys(_alert)) = array('id', 'original', 'stdevRation')").alias("_fields"),
             F.expr("array_sort(map_keys(_reading)) = array('id', 'producerId', 'timestamp', 'value')").alias("_inner"),
             F.expr("try_variant_get(_reading['timestamp'], '$', 'bigint')").alias("_ms"),
             F.expr("try_variant_get(_reading['value'], '$', 'double')").alias("_value"),
             F.expr("try_variant_get(_alert['stdevRation'], '$', 'double')").alias("_ratio")]
    df = df.select("*", F.inline(F.array(F.struct(*facts))))

    def uuid(source: str, field: str) -> Column:
        return (F.col(f"_k{source}_{field}") == "STRING") & is_uuid_text(f"_s{source}_{field}")

    def number(source: str, field: str, *texts: str) -> Column:
        kind = F.col(f"_k{source}_{field}")
        return _is_number_kind(kind) | ((kind == "STRING") & F.col(f"_s{source}_{field}").isin(*texts))

    def fails(rule: Column) -> Column:
        return ~F.coalesce(rule, F.lit(False))

    stamp, producer = F.col("_k_reading_timestamp"), F.col("_k_reading_producerId")
    error = (F.when(F.col("value").isNull(), "null payload")
             .when(F.length("value") == 0, "empty payload")
             .when(F.col("_alert").isNull(), "not one JSON object (malformed, repeated field or other value)")
             .when(fails(F.col("_fields")), "missing or unknown field")
             .when(fails(uuid("_alert", "id")), "id is not a UUID")
             .when(fails(number("_alert", "stdevRation", "Infinity")), "ratio is not a number")
             .when(fails(F.col("_inner")), "original is not a reading")
             .when(fails(uuid("_reading", "id") & (F.lower("_s_reading_id") == F.lower("_s_alert_id"))),
                   "original has another id")
             .when(fails(stamp.isin("VOID", *_INTEGER_TYPES)), "timestamp is not an integer")
             .when(fails(number("_reading", "value", "Infinity", "-Infinity")), "value is not a number")
             .when(fails((producer == "VOID") | uuid("_reading", "producerId")), "producerId is not a UUID"))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    return df.select(*messages.columns, F.when(ok, F.lower("_s_alert_id")).alias("alert_id"),
                     F.when(ok, F.lower("_s_reading_producerId")).alias("producer_id"),
                     F.when(ok, from_epoch_millis("_ms")).alias("ts"),
                     F.when(ok, F.coalesce("_value", F.expr("try_cast(_s_reading_value as double)"))).alias("reading_value"),
                     F.when(ok, F.coalesce("_ratio", F.expr("try_cast(_s_alert_stdevRation as double)"))).alias("stdev_ratio"),
                     "error")


def readings_from_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded records as readings, without the raw payload."""
    return decoded.where(F.col("error").isNull()).drop("payload", "error")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Invalid records as stored (key and payload bytes) with their reason."""
    cols = [c for c in decoded.columns
            if c not in ("payload", "sensor_id", "reading_id", "producer_id", "ts", "value", "error")]
    return decoded.where(F.col("error").isNotNull()).select(
        *cols, F.col("payload").alias("value"), F.col("error").alias("reason"))


def _reading_payload(ts: Column, value: Column, rid: Column, pid: Column) -> Column:
    return F.struct(F.unix_millis(ts.cast("timestamp")).alias("timestamp"),
                    F.coalesce(value.cast("double"), F.lit(0.0)).alias("value"),
                    rid.alias("id"), pid.alias("producerId"))


def encode_readings(readings: DataFrame, topic: str | None = None) -> DataFrame:
    """Readings as keyed JSON messages: key = sensor id, topic = metric.

    NaN and infinite values become the strings "NaN" and "Infinity"; a null
    producer id is written as null; a reading without a timestamp gets a null
    payload.  Returns reading_id, topic, key, value.
    """
    payload = F.to_json(_reading_payload(F.col("ts"), F.col("value"), F.col("reading_id"),
                                         F.col("producer_id")), {"ignoreNullFields": "false"})
    return readings.select(
        "reading_id",
        (F.lit(topic) if topic else F.col("metric")).alias("topic"),
        F.col("sensor_id").cast("binary").alias("key"),
        F.when(F.col("ts").isNotNull(), payload).cast("binary").alias("value"),
    )


def encode_alerts(alerts: DataFrame, topic: str = "outliers") -> DataFrame:
    """Alert records (id, original, stdevRation) as JSON messages keyed by the
    reading id.  An infinite ratio is written as the string "Infinity"."""
    payload = F.to_json(F.struct("id", "original", "stdevRation"), {"ignoreNullFields": "false"})
    return alerts.select(F.col("id").cast("binary").alias("key"),
                         payload.cast("binary").alias("value"),
                         F.lit(topic).alias("topic"))
