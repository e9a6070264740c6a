"""From landed messages to typed long-format readings.

A message is a binary key holding the sensor id as decimal text and a binary
value holding the JSON measurement document.  The document is parsed once
with ``from_json`` against a schema cut down to the fields a job reads, and
the nested value arrays are expanded with ``explode``; the chain is a single
shuffle-free projection that serves batch and streaming jobs alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions import finite, number, sensor_id_from_key, to_double, to_float, wall_clock_time, zoned_time

# White space of any script around a text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Plain JSON only: no single quotes, no bare NaN.
_PLAIN_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def body_text(value: Column) -> Column:
    """The message body as text (UTF-8)."""
    return value.cast("string")


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that ``text`` consists of, read with ``schema``; null if it is anything else.

    The parser stops at the end of the first value, so the text is read as
    the first of two list elements.  The second one is a mark made from the
    text itself, which no text can hold: cut-off text, text after the object,
    several objects and other values all fail.  The result has one more
    field, ``end_of_text``.
    """
    framed = T.ArrayType(T.StructType([*schema.fields, T.StructField("end_of_text", T.StringType())]))
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end_of_text":"'), mark, F.lit('"}]')), framed, _PLAIN_JSON)
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["end_of_text"] == mark), p[0]))
    return whole[0]


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one well-formed JSON object."""
    return parse_object(text, T.StructType([T.StructField("current", T.StringType())])).isNotNull()


def parse_document(value: Column, schema=None) -> Column:
    """Parse a binary message value against a (cut-down) document schema."""
    return parse_object(body_text(value), schema or schemas.document())


def with_document(df: DataFrame, text: Column, schema, keep: Sequence[str] = (), name: str = "doc") -> DataFrame:
    """``keep`` columns plus the document parsed from ``text`` as column ``name``.

    The parsed struct passes through a one-element generator, so Catalyst
    cannot copy the parse into every expression that reads one of its
    fields: each body is parsed exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parse_object(text, schema).alias(name)))))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(key, value)`` bytes to ``(sensor_id, body)``, keeping ``keep`` columns."""
    return messages.select(
        *keep,
        sensor_id_from_key(F.col("key")).alias("sensor_id"),
        body_text(F.col("value")).alias("body"),
    )


def _readings_of_period(period: Column, sensor_id: Column, keep: Sequence[str]) -> list:
    return [
        *[F.col(c) for c in keep],
        sensor_id.alias("sensor_id"),
        wall_clock_time(period["fromDateTime"]).alias("from_time"),
        wall_clock_time(period["tillDateTime"]).alias("until_time"),
    ]


def _values_to_readings(df: DataFrame, keep: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *keep,
        "sensor_id",
        *extra,
        "from_time",
        "until_time",
        F.col("e.name").alias("metric"),
        to_float(F.col("e.value")).alias("value"),
    )


def parse_documents(messages: DataFrame, schema=None, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., sensor_id, doc)``: the key decoded and the body parsed once.

    ``schema`` defaults to the current period's times and values.
    """
    keyed = messages.withColumn("sensor_id", sensor_id_from_key(F.col("key")))
    return with_document(keyed, body_text(F.col("value")), schema or schemas.document(), keep=(*keep, "sensor_id"))


def select_current(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., sensor_id, from_time, until_time, values)`` of each current period."""
    return parsed.select(
        *_readings_of_period(F.col("doc.current"), F.col("sensor_id"), keep),
        F.col("doc.current.values").alias("values"),
    )


def explode_values(periods: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``values``: its name as ``metric``, its value as FLOAT.

    A null or empty array gives no row; a null element gives nulls.
    """
    exploded = periods.select(*keep, "sensor_id", "from_time", "until_time", F.explode("values").alias("e"))
    return _values_to_readings(exploded, keep)


def flatten_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One reading per element of ``current.values`` of every message row.

    Repeated and republished messages each give their own rows.  Null or
    non-JSON bodies, a missing ``current`` and null, empty or non-array
    ``values`` give no row; a null element gives a row with null metric and
    value.  ``keep`` names message columns (such as ``timestamp``,
    ``partition`` and ``offset``) to carry along.  The document is parsed
    once per message however the readings are filtered afterwards.
    """
    return explode_values(select_current(parse_documents(messages, keep=keep), keep), keep)


def canonical_readings(messages: DataFrame) -> DataFrame:
    """Cleaned readings: true UTC times, upper-case metric names, and one row per sensor, start time and metric.

    ``messages`` carry their ``timestamp``, ``partition`` and ``offset``.  Zone
    offsets are applied, and white space around metric names goes.  Only
    readings with a sensor, start time, metric and finite value count; of
    several for one identity, that of the newest message stays (by broker
    time, then partition, offset and value).
    """
    position = ("timestamp", "partition", "offset")
    current = F.col("doc.current")
    values = parse_documents(messages, keep=position).select(
        *position, "sensor_id", zoned_time(current["fromDateTime"]).alias("from_time"),
        zoned_time(current["tillDateTime"]).alias("until_time"), F.explode(current["values"]).alias("e"))
    metric = F.upper(F.regexp_replace(F.col("e.name"), _OUTER_SPACE, ""))
    rows = values.select(*position, "sensor_id", "from_time", "until_time", metric.alias("metric"), to_float(F.col("e.value")).alias("value"))
    newest = F.max(F.struct(*position, "value", "until_time")).alias("newest")
    return (rows.where(is_clean() & (F.col("metric") != "")).groupBy("sensor_id", "from_time", "metric").agg(newest)
            .select("sensor_id", "from_time", "metric", "newest.until_time", "newest.value"))


def typed_periods(messages: DataFrame, sections: Sequence[str], keep: Sequence[str] = (), until: bool = True) -> DataFrame:
    """Every period of the named ``sections`` (``current``, ``history``, ``forecast``), from one parse of each document.

    ``values`` is an array of ``metric`` and ``value``.  ``issued_time`` is the
    message's current ``tillDateTime`` for forecasts and null for the others.
    Without ``until``, end times are not read and there is no ``until_time``.
    """
    fields = ("fromDateTime", "tillDateTime", "values") if until else ("fromDateTime", "values")
    current = dict.fromkeys([*(fields if "current" in sections else ()), *(["tillDateTime"] if "forecast" in sections else ())])
    schema = schemas.document(current or None, *(fields if name in sections else None for name in ("history", "forecast")))

    # Texts are converted inside the arrays: behind an explode, each filter on a result would convert them again.
    def typed(name: str) -> Column:
        periods = F.array("doc.current") if name == "current" else F.col(f"doc.{name}")
        return F.transform(periods, lambda p: F.struct(
            F.lit(name).alias("section"), wall_clock_time(p["fromDateTime"]).alias("from_time"),
            *([wall_clock_time(p["tillDateTime"]).alias("until_time")] if until else []),
            F.transform(p["values"], lambda e: F.struct(e["name"].alias("metric"), to_float(e["value"]).alias("value"))).alias("values")))

    # The issue time is taken before the explode, which would otherwise copy the whole document beside each of its periods.
    issued = wall_clock_time(F.col("doc.current.tillDateTime")) if "forecast" in sections else F.lit(None).cast("timestamp")
    documents = parse_documents(messages, schema, keep).select(*keep, "sensor_id", issued.alias("issued"), "doc")
    periods = documents.select(*keep, "sensor_id", "issued", F.explode(F.flatten(F.array_compact(F.array(*map(typed, sections))))).alias("p"))
    return periods.select(*keep, "sensor_id", "p.section", F.when(F.col("p.section") == "forecast", F.col("issued")).alias("issued_time"),
                          "p.from_time", *(["p.until_time"] if until else []), "p.values")


def period_readings(messages: DataFrame, sections: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One reading per value of every period in ``sections``, with its ``section`` and ``issued_time``."""
    return typed_periods(messages, sections, keep).select(
        *keep, "section", "sensor_id", "issued_time", "from_time", "until_time", F.inline("values"))


def history_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One reading per value of every past-hour period in ``history``."""
    return period_readings(messages, ["history"], keep).drop("section", "issued_time")


def forecast_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One reading per value of every coming-hour period in ``forecast``.

    ``issued_time`` is the message's current ``tillDateTime`` by the
    wall-clock rule, null when ``current`` is missing.
    """
    return period_readings(messages, ["forecast"], keep).drop("section")


def distinct_period_readings(messages: DataFrame) -> DataFrame:
    """The distinct clean readings of past and coming hours, all of a sensor's hour in one partition.

    ``section`` is ``history`` or ``forecast``; only forecasts have an
    ``issued_time``, as in ``forecast_readings``, and those without one are
    left out.  Whole periods are shuffled, once; whatever is then grouped by
    sensor and start time stays in place.
    """
    issued = F.col("issued_time").isNotNull()
    periods = typed_periods(messages, ["history", "forecast"], until=False).where((F.col("section") == "history") | issued)
    placed = (periods.where(F.col("sensor_id").isNotNull() & F.col("from_time").isNotNull())
              .select("sensor_id", "issued_time", "from_time", "values").repartition("sensor_id", "from_time"))
    readings = placed.select("sensor_id", "issued_time", "from_time", F.inline("values")).where(is_clean()).distinct()
    return readings.withColumn("section", F.when(issued, "forecast").otherwise("history"))


def _current_section(messages: DataFrame, field: str, alias: str) -> DataFrame:
    schema = schemas.document(current=("fromDateTime", "tillDateTime", field))
    parsed = with_document(messages.withColumn("sensor_id", sensor_id_from_key(F.col("key"))),
                           body_text(F.col("value")), schema, keep=("sensor_id",))
    return parsed.select(
        *_readings_of_period(F.col("doc.current"), F.col("sensor_id"), ()),
        F.explode(F.col(f"doc.current.{field}")).alias(alias),
    )


def current_indexes(messages: DataFrame) -> DataFrame:
    """One row per air-quality index element of each message's current period."""
    return _current_section(messages, "indexes", "i").select(
        "sensor_id",
        "from_time",
        "until_time",
        F.col("i.name").alias("index_name"),
        number(F.col("i.value")).alias("index_value"),
        F.col("i.level").alias("level"),
        F.col("i.description").alias("description"),
        F.col("i.advice").alias("advice"),
        F.col("i.color").alias("color"),
    )


def current_standards(messages: DataFrame) -> DataFrame:
    """One row per standard element of each message's current period."""
    return _current_section(messages, "standards", "s").select(
        "sensor_id",
        "from_time",
        "until_time",
        F.col("s.name").alias("standard_name"),
        F.col("s.pollutant").alias("pollutant"),
        to_double(F.col("s.limit")).alias("limit"),
        number(F.col("s.percent")).alias("percent"),
        F.col("s.averaging").alias("averaging"),
    )


def standard_exceedances(messages: DataFrame) -> DataFrame:
    """Current-period standards whose reported percent is above 100."""
    return current_standards(messages).where(F.col("percent") > F.lit(100.0))


def index_level_daily(indexes: DataFrame) -> DataFrame:
    """Per sensor, day and index level: distinct periods and element rows."""
    return (
        indexes.where(F.col("sensor_id").isNotNull() & F.col("from_time").isNotNull() & F.col("level").isNotNull())
        .groupBy("sensor_id", F.to_date("from_time").alias("day"), "level")
        .agg(F.count_distinct("from_time").alias("periods"), F.count(F.lit(1)).alias("elements"))
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings with the number of times each was delivered."""
    return readings.groupBy(*schemas.READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def is_clean(readings_cols=("sensor_id", "from_time", "metric")) -> Column:
    """Reading has its identity fields and a finite value."""
    cond = finite(F.col("value"))
    for c in readings_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings (copies ignored) with identity and a finite value.

    This is the input of every statistic: republished and re-landed messages
    count once, while equal values from different periods all count.
    """
    return dedupe_readings(readings.where(is_clean())).drop("copies")
