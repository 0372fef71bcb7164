"""Current question intent per conversation, kept up to date as chat turns arrive.

The streaming state per conversation is the greatest (turn, text) among its user
turns: a maximum, so repeated deliveries and late smaller turns leave it as it
is, and the state holds one small row per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.operators.chat import intent_of
from rentlake.session import fresh_output_dir
from rentlake.streaming.common import latest_per_key, read_changes, read_table_stream, write_changes

STATE_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("last_user", T.StructType([T.StructField("turn", T.IntegerType()),
                                             T.StructField("text", T.StringType())])),
])


def last_user_turn_state(turns: DataFrame) -> DataFrame:
    user = F.when(F.col("role") == "user", F.struct("turn", "text"))
    return turns.groupBy("conv_id").agg(F.max(user).alias("last_user"))


def current_intents(spark: SparkSession, out_dir: str) -> DataFrame:
    state = latest_per_key(read_changes(spark, out_dir, STATE_SCHEMA), ["conv_id"], ["last_user"])
    question = F.coalesce(F.col("last_user.text"), F.lit(""))
    return state.select("conv_id", question.alias("question"), intent_of(question).alias("intent"))


def run_intent_stream(turns: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    return write_changes(last_user_turn_state(turns), out_dir, checkpoint_dir, available_now=available_now)


def stream_question_intents(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the chat turns table through the intent state and return the result."""
    work = work_dir or fresh_output_dir(spark, "intent_stream")
    query = run_intent_stream(read_table_stream(spark, tables_dir, "chat_turns"), f"{work}/changes",
                              f"{work}/checkpoint")
    query.awaitTermination()
    return current_intents(spark, f"{work}/changes")
