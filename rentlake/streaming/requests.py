"""Recommendations for budget requests as they arrive, against a static fact table.

Each micro-batch of requests runs the batch recommender against the listings, so
every request is scored on its own candidates exactly as in a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.operators import scoring
from rentlake.plans.exports import load_exports
from rentlake.session import fresh_output_dir
from rentlake.streaming.common import read_changes, read_table_stream, write_changes

RESULT_COLUMNS = ["request_id", "rank", "export_row", "valor_relativo", "uso_presupuesto", "score"]


def run_request_stream(requests: DataFrame, listings: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True):
    return write_changes(requests, out_dir, checkpoint_dir, output_mode="append",
                         transform=lambda batch: scoring.recommend_batch(batch, listings),
                         available_now=available_now)


def answered_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("request_id", T.LongType())])
    rows = read_changes(spark, out_dir, schema)
    if "rank" not in rows.columns:
        return spark.createDataFrame([], "request_id bigint, rank int, export_row bigint, valor_relativo double, "
                                         "uso_presupuesto double, score double")
    return rows.select(*RESULT_COLUMNS).dropDuplicates(["request_id", "rank"])


def stream_recommend_requests(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_output_dir(spark, "request_stream")
    listings = load_exports(spark, tables_dir)
    query = run_request_stream(read_table_stream(spark, tables_dir, "budget_requests"), listings,
                               f"{work}/answers", f"{work}/checkpoint")
    query.awaitTermination()
    return answered_requests(spark, f"{work}/answers")
