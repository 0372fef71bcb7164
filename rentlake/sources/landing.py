"""The table of landed pages: saved result pages under their portal and snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions import text as tx
from rentlake.schema import TABLE_SCHEMAS
from rentlake.sources import sinks

DAY_FIELDS = [T.StructField("portal", T.StringType()), T.StructField("snapshot", T.StringType())]


def land_pages(pages: DataFrame, table_dir: str) -> None:
    """Write the pages that have a date in their path; a day that is landed again is replaced."""
    snapshot = tx.date_segment(F.col("path"))
    sinks.replace_days(pages.where(snapshot.isNotNull()).withColumns(
        {"portal": tx.first_segment(F.col("path")), "snapshot": snapshot}), table_dir)


def read_days(spark: SparkSession, table_dir: str, fields: list[T.StructField], days: list[tuple[str, str]] | None = None) -> DataFrame:
    """A table partitioned by portal and snapshot, or only the given days of it. Declared types
    let it be empty and keep a portal named 007 as text. An empty portal name is stored as a
    missing partition value and comes back as written."""
    table = spark.read.schema(T.StructType([*fields, *DAY_FIELDS])).parquet(table_dir)
    table = table.withColumn("portal", F.coalesce("portal", F.lit("")))
    if days is None:
        return table
    wanted = F.lit(False)
    for portal, snapshot in days:
        wanted = wanted | ((F.col("portal") == portal) & (F.col("snapshot") == snapshot))
    return table.where(wanted)


def read_landed_pages(spark: SparkSession, table_dir: str, days: list[tuple[str, str]] | None = None) -> DataFrame:
    return read_days(spark, table_dir, TABLE_SCHEMAS["listing_pages"].fields, days)
