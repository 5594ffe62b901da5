"""The area table: named map points with province, city and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven import schemas
from loghaven.sources.tables import read_table

AREA_COLUMNS = tuple(schemas.AREA_POINTS.fieldNames())


def _typed(df: DataFrame) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.AREA_POINTS.fields]
    return df.select(*cols)


def scan_area_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the ``area_points`` table with declared column types."""
    return _typed(read_table(spark, root, "area_points"))


def scan_jdbc_areas(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = "area_id", lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read the area table from a relational database.

    With bounds and ``num_partitions > 1`` Spark issues one range query per partition
    on ``partition_column``; the result is the same whatever the split.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    # Databases often upper-case column names; match them case-insensitively.
    by_lower = {c.lower(): c for c in df.columns}
    return _typed(df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in AREA_COLUMNS]))
