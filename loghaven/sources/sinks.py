"""Writing dictionaries, mapping snapshots and day partitions as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MODES = {"error": "errorifexists", "errorifexists": "errorifexists", "fail": "errorifexists",
          "replace": "overwrite", "overwrite": "overwrite"}


def write_dictionary(df: DataFrame, path: str, mode: str = "error") -> None:
    """Store a dictionary or snapshot at ``path``; by default fail if it exists,
    ``mode='replace'`` overwrites it. Parquet with snappy compression."""
    try:
        spark_mode = _MODES[mode]
    except KeyError as exc:
        raise ValueError(f"unknown write mode {mode!r}") from exc
    df.write.mode(spark_mode).parquet(path)


def read_dictionary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored dictionary back by declared schema, columns by name."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_day_partitions(df: DataFrame, root: str, partition_col: str = "dt") -> None:
    """Write rows under ``root/<partition_col>=<value>``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite); other days are untouched. To redo a
    day that may have lost all its rows, use :func:`write_day_partition`."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(root))


def write_day_partition(df: DataFrame, root: str, day) -> None:
    """Write one day's rows as partition ``dt=day`` of ``root``, replacing that day only; without rows
    the day becomes empty."""
    day = day if isinstance(day, str) else day.isoformat()
    df.drop("dt").write.mode("overwrite").parquet(f"{root.rstrip('/')}/dt={day}")


def read_day_partitions(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read a day-partitioned folder back, with ``dt`` typed as a date."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.withColumn("dt", F.col("dt").cast("date"))
