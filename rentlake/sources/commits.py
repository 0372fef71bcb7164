"""Tables that change by whole runs.

Every run writes into folders of its own and, as its last act, one small row that names them.
Readers follow the newest such row, so a run that fails half-way is never seen, and nothing that
a reader may still use is replaced or removed. One run at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession


def new_run() -> str:
    return uuid.uuid4().hex


def read_commits(spark: SparkSession, table_dir: str, fields: str) -> DataFrame:
    """The rows of all complete runs: ``number, run`` and ``fields``. None if the table is new."""
    schema = f"number bigint, run string, {fields}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table_dir}/commits")
    return spark.read.schema(schema).parquet(f"{table_dir}/commits")


def last_commit(spark: SparkSession, table_dir: str, fields: str) -> Row | None:
    return read_commits(spark, table_dir, fields).orderBy("number", ascending=False).first()


def commit(spark: SparkSession, table_dir: str, fields: str, run: str, *values) -> None:
    """Make ``run`` the newest complete run."""
    last = last_commit(spark, table_dir, fields)
    row = (last["number"] + 1 if last else 1, run, *values)
    (spark.createDataFrame([row], f"number bigint, run string, {fields}").coalesce(1)
     .write.mode("append").parquet(f"{table_dir}/commits"))
