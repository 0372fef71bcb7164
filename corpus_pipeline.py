"""Cleaning pipeline for a training corpus: a table of documents in, token ids out.

Every stage takes the documents that the one before kept and returns the same columns;
the last one adds the ids. Names starting with an underscore are reserved. ``run`` writes each stage's result to the shared checkpoint
folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import jaccard_join, language, line_dedup, mixing, pieces
from rentlake.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those between two languages."""
    model = language.fit_languages(docs)
    found = docs.withColumn("_found", language.language_of(F.col("text"), model))
    return found.where((F.col("_found.lang") != language.UNKNOWN) & ~F.col("_found.ambiguous")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, but for the newest document's."""
    kept = line_dedup.with_kept_text(docs).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one of repeated rows."""
    groups = jaccard_join.similar_groups(docs).select(F.col("doc_id").alias("_doc"), F.col("component").alias("_group"))
    joined = docs.join(groups, F.col("doc_id") == F.col("_doc"), "left")
    kept = joined.where(F.col("_group").isNull() | (F.col("_group") == F.col("doc_id")))
    return kept.select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, at the same total size."""
    levels = ["_length_class", "lang", "source"]
    sized = docs.withColumn("_length_class", mixing.length_class(F.col("text")))
    tokens = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))
    weights, total = mixing.smoothed_weights(sized, levels, tokens)
    taken = mixing.mixed(sized, weights, levels, tokens, total)
    return taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decodes`` (whether the ids give the same text). Columns
    that already have one of these names stay, with ``_before`` behind their names."""
    model = pieces.model_bytes()
    for name in [c for c in docs.columns if c.lower() in ("ids", "n_tokens", "decodes")]:
        free = f"{name}_before"
        while free.lower() in map(str.lower, docs.columns):
            free += "_before"
        docs = docs.withColumnRenamed(name, free)
    coded = docs.withColumn("ids", pieces.encode(F.col("text"), model))
    same = pieces.decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return coded.withColumn("n_tokens", F.size("ids")).withColumn("decodes", same)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
