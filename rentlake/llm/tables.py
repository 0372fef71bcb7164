"""Shared Spark steps: stored intermediate tables, hash ranges, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.session import fresh_output_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range(column: Column, n: int) -> Column:
    """Which of ``n`` equal ranges of the signed 64-bit numbers a hash lies in.

    Hashes are uniform, so equal ranges are balanced and need no sampling pass.
    """
    return F.shiftright((F.shiftright(column, 33) + F.lit(1 << 30)) * F.lit(n), 31).cast("int")


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share an id but hold different texts."""
    return F.hash(F.col(text))


def bound_batches(rows: int = 2_000) -> None:
    """Let no Arrow batch of the active session hold more than ``rows`` rows.

    Spark's default of 10,000 whole texts can exceed a Python worker's memory. The setting
    stays, because plans are executed after the operator returns; results do not depend on it.
    """
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, rows)
