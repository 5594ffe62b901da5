"""Headerless delimited contact records (``phone,name,chat id,salary``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.functions.text import strip_trailing


def split_records(records: DataFrame, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Add ``fields``: the line split on every ``sep`` with no quoting or trimming,
    after dropping trailing empty fields. An empty line gives an empty list."""
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    body = strip_trailing(F.col(line_col), sep)
    pattern = "\\" + sep if not sep.isalnum() else sep
    fields = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, pattern))
    return records.select(F.col(line_col).alias("line"), fields.alias("fields"))


def scan_delimited_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a text file (or folder) of records, keeping each line and its fields."""
    return split_records(spark.read.text(path).withColumnRenamed("value", "line"), sep)
