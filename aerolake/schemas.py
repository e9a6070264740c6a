"""Fixed schemas of messages, measurement documents and readings.

Schemas are applied on read: the measurement document is parsed with
``from_json`` against a schema cut down to the sections a job needs, so the
JSON parser skips everything else.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The landed topic, as a Kafka source or a Parquet copy of it delivers it.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One measured value; the value stays text so numbers and quoted numbers both
# survive parsing and are converted by one rule afterwards.
VALUE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Index values and standard percentages are read as JSON numbers only: a
# quoted or non-numeric value becomes null without affecting other fields.
INDEX = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("advice", T.StringType()),
    T.StructField("color", T.StringType()),
])

STANDARD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField("percent", T.DoubleType()),
    T.StructField("averaging", T.StringType()),
])

PERIOD_FIELDS = {
    "fromDateTime": T.StringType(),
    "tillDateTime": T.StringType(),
    "values": T.ArrayType(VALUE),
    "indexes": T.ArrayType(INDEX),
    "standards": T.ArrayType(STANDARD),
}


def period(fields=("fromDateTime", "tillDateTime", "values")) -> T.StructType:
    """A period struct holding only ``fields``."""
    return T.StructType([T.StructField(f, PERIOD_FIELDS[f]) for f in fields])


def document(current=("fromDateTime", "tillDateTime", "values"), history=None, forecast=None) -> T.StructType:
    """The measurement document schema, cut down to the requested sections.

    Each argument lists the period fields to keep for that section; ``None``
    leaves the section out of the schema so the parser skips it.
    """
    fields = []
    if current is not None:
        fields.append(T.StructField("current", period(current)))
    if history is not None:
        fields.append(T.StructField("history", T.ArrayType(period(history))))
    if forecast is not None:
        fields.append(T.StructField("forecast", T.ArrayType(period(forecast))))
    return T.StructType(fields)


READINGS = T.StructType([
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("from_time", T.TimestampType()),
    T.StructField("until_time", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.FloatType()),
])
READING_COLUMNS = [f.name for f in READINGS.fields]

# The older archiver's all-text layout.
LEGACY_READINGS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fromTime", T.StringType()),
    T.StructField("untilTime", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
