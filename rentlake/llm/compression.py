"""Text quality from compression: does a text compress better behind good or behind bad examples?

Two zstandard dictionaries of equal size hold passages of texts labelled good and bad. Every
text is compressed in pieces with each of them. The difference of the two sizes, as a share of
the text's own size, becomes a probability through a logistic curve, which is fitted on labelled
texts that gave no passage to the dictionaries.

Both are fitted on a bounded sample: at most ``SAMPLE_ROWS`` labelled documents of each kind,
chosen by hashed id, and up to ``PASSAGES`` passages of each. Scoring covers whole texts.

Defined cases: a null or empty text has no difference and gets the curve's middle value. With
labels of one kind only, every score is 0 or 1 accordingly; without labels it is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.language import is_held_out
from rentlake.llm.tables import bound_batches

SAMPLE_ROWS = 2_000
PASSAGES = 8
PASSAGE_CHARS = 1_000
DICTIONARY_BYTES = 1 << 19
PIECE_BYTES = 1_000
LEVEL = 6


def build_dictionaries(good: list[list[str]], bad: list[list[str]]) -> tuple[bytes, bytes]:
    """Dictionary contents of equal size from the passages of good and bad texts. First passages
    of all texts come before second ones, so that many texts contribute."""
    contents = [b"\n".join(p.encode() for row in zip_longest(*texts) for p in row if p) for texts in (good, bad)]
    size = min(DICTIONARY_BYTES, *map(len, contents))
    return contents[0][:size], contents[1][:size]


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """(size behind bad examples - size behind good ones) / own size, for each text."""
    tools = []
    for content in (good, bad):
        examples = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        examples.precompute_compress(level=LEVEL)
        tools.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=examples, write_content_size=False).compress)
    after_good, after_bad = tools
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        data = memoryview((text or "").encode())
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        difference = sum(len(after_bad(p)) - len(after_good(p)) for p in pieces)
        out[i] = difference / max(len(data), 1)
    return out


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``x, y`` (Newton steps, slightly damped)."""
    scale = float(x.std()) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    beta, damping = np.zeros(2), np.diag([1e-4, 1e-6]) * weight.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - damping @ beta
        beta = beta + np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + damping, slope)
    return float(beta[0] / scale), float(beta[1])


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * size_differences(texts, self.good, self.bad) + self.offset, -30, 30)))


def fit_compression(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CompressionModel | float:
    """Fit on ``doc_id, text`` and ``doc_id, quality`` (1 is good). Returns the constant score
    if the labels are all of one kind."""
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") == 1).alias("good")))
    good, bad = (known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in ("good", "NOT good"))
    place = F.row_number().over(Window.partitionBy("good").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = F.broadcast(good.union(bad).withColumn("place", place))
    length = F.length("text")
    count = F.least(F.ceil(length / PASSAGE_CHARS).cast("int"), F.lit(PASSAGES))
    passages = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
        "text", (i * F.floor(length / count)).cast("int") + 1, F.lit(PASSAGE_CHARS)))
    texts = docs.select("doc_id", "text").where("text <> ''").join(sample, "doc_id")
    # Two of three sampled documents give passages, the third fits the curve.
    rows = (texts.where("place % 3 <> 0").groupBy("doc_id", "good").agg(F.min(passages).alias("passages"))
            .select("good", "passages").orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    good, bad = ([r["passages"] for r in rows if r["good"] == kind] for kind in (True, False))
    if not good or not bad:
        return 0.5 if not rows else float(bool(good))
    first, second = build_dictionaries(good, bad)

    @F.arrow_udf(T.DoubleType())
    def difference(batch: pa.Array) -> pa.Array:
        return pa.array(size_differences(batch.to_pylist(), first, second))

    found = (texts.where("place % 3 = 0").select("doc_id", "good", difference("text").alias("x"))
             .groupBy("doc_id", "good").agg(F.min("x").alias("x")).orderBy("doc_id").toPandas())
    y = found["good"].to_numpy(float)
    totals = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(set(y)) < 2:
        return CompressionModel(first, second, 100.0, 0.0)
    weight = np.where(y == 1, totals[True] / y.sum(), totals[False] / (1 - y).sum())
    return CompressionModel(first, second, *fit_curve(found["x"].to_numpy(), y, weight * len(y) / weight.sum()))


def compression_score(text: Column, model: CompressionModel | float) -> Column:
    """Probability that a text is good."""
    if isinstance(model, float):
        return F.lit(model)
    bound_batches()

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(text)


def document_scores(spark: SparkSession, tables_dir: str, least_score: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_compression(docs, labels.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), compression_score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
