"""Language identification with error-correcting output codes.

Every language gets a binary codeword. One linear classifier per bit, over hashed byte
trigrams of the whole text, predicts that bit; the codeword with the smallest loss, with
bits weighted by how reliable they were in training, names the language. A text whose two
best codewords are almost equally close is flagged as ambiguous.

The classifiers are fitted on a bounded sample (``SAMPLE_ROWS`` labelled documents, shared
equally by the languages, chosen by hashed id).

Defined cases: a null text and one without any letter are ``und`` with score 0 and not
ambiguous. With no labelled document everything is ``und``; with one language, that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.tables import bound_batches
from rentlake.llm.words import text_chunks

SAMPLE_ROWS = 2_000
BUCKETS = 4_096
UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of trigram shares, hashed to ``BUCKETS`` columns; one row per text."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[[9, 10, 11, 12, 13]] = 32
    fold[33:65] = 32
    b = fold[data]
    n = len(offsets) - 1
    counts = np.zeros((n, BUCKETS), np.float32)
    if len(b) > 2:
        code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        for i in range(n):
            lo, hi = offsets[i], max(offsets[i], offsets[i + 1] - 2)
            counts[i] = np.bincount(code[lo:hi], minlength=BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codebook(languages: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 per language (rows): all distinct splits for up to five
    languages, else the most distant of several random codes."""
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
        return (2 * bits - 1).astype(np.float64)
    rng = np.random.default_rng(seed)
    width = 4 * int(np.ceil(np.log2(languages))) + 8
    codes = [rng.choice([-1.0, 1.0], (languages, width)) for _ in range(50)]
    distance = [((width - c @ c.T) / 2 + width * np.eye(languages)).min() for c in codes]
    return codes[int(np.argmax(distance))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its score (0 to 1) and the ambiguity flag."""
        margins = x @ self.weights + self.bias
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.codes[None], -30, 30))) @ self.trust
        order = np.argsort(loss, axis=1, kind="stable")
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        rows = np.arange(len(x))
        best = share[rows, order[:, 0]]
        second = share[rows, order[:, 1]] if loss.shape[1] > 1 else np.zeros(len(x))
        return order[:, 0], best, best - second < 0.05


def fit_bits(x: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Logistic regression for every bit of the code at once, by gradient steps with momentum."""
    codes = codebook(len(languages))
    target = codes[language]
    weights, bias = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1])
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    balance = (1 / np.bincount(language, minlength=len(languages))[language])[:, None] / len(languages)
    for _ in range(steps):
        pull = -target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30))) * balance
        speed = 0.9 * speed - 20 * (x.T @ pull.astype(np.float32) + 1e-5 * weights)
        bias_speed = 0.9 * bias_speed - 2 * pull.sum(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    right = ((np.sign(x @ weights + bias) == target) * balance).sum(axis=0)
    trust = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return LanguageModel(languages, codes, weights, bias, trust / trust.mean())


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang`` rows; null languages and texts are left out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    languages = sorted(r[0] for r in known.select("lang").distinct().limit(sample_rows).collect())
    if not languages:
        return None
    each = max(1, sample_rows // len(languages))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "doc_id"))
    chosen = (known.select("lang", "doc_id", F.xxhash64("doc_id").alias("_order")).distinct()
              .withColumn("_place", place).where(F.col("_place") <= each).select("lang", "doc_id"))

    @F.arrow_udf(T.BinaryType())
    def features(texts: pa.Array) -> pa.Array:
        rows = [row.tobytes() for _, _, data, offsets in text_chunks(texts, max_texts=200)
                for row in trigram_features(data, offsets).astype(np.float16)]
        return pa.array(rows, pa.binary())

    rows = (known.where(F.col("text").isNotNull()).join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", features("text").alias("x")).toPandas())
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(len(rows), BUCKETS).astype(np.float32)
    languages = sorted(rows["lang"].unique())
    return fit_bits(x, np.searchsorted(languages, rows["lang"].to_numpy(str)), languages)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang``, ``score`` and ``ambiguous`` for a text column."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if model is None:
        return unknown
    bound_batches()

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(trigram_features(data, offsets))
                     for _, _, data, offsets in text_chunks(texts, max_texts=200)]
            best, score, unsure = (np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in range(3))
            yield pa.StructArray.from_arrays(
                [pa.array([model.languages[i] for i in best], pa.string()), pa.array(score, pa.float64()),
                 pa.array(unsure, pa.bool_())], ["lang", "score", "ambiguous"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")
