"""Shared inputs of the jobs: messages, readings and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.readings import clean_readings, flatten_readings
from aerolake.session import prepare
from aerolake.sources.messages import read_landed
from aerolake.sources.tables import read_table, table_path


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic ``sensor_messages``."""
    prepare(spark)
    return read_landed(spark, table_path(folder, "sensor_messages"))


def readings(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Readings of the current periods of all landed messages."""
    return flatten_readings(messages(spark, folder), keep=keep)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings with identity and a finite value."""
    return clean_readings(readings(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)
