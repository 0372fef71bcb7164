"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a scan with fewer partitions than the cluster's cores one partition per
    core, so CPU-heavy row work (page parsing, text cleaning) runs in parallel; a
    large scan is left as it is (no shuffle). Streams are left as they are."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
