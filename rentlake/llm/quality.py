"""Document quality: fixed rules plus gradient-boosted trees over text statistics.

Statistics come from numpy passes over whole Arrow columns. The trees are fitted here on
a bounded sample of labelled documents (``SAMPLE_ROWS``), with chosen features forced to
push the score in one direction only, then flattened into node arrays so that scoring is a
few gathers per tree level for a whole batch.

Defined cases: a null or empty text has no words and fails the fixed rules. Without labels
of both kinds no trees are fitted and the fixed rules decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.tables import bound_batches
from rentlake.llm.words import mix, scan, text_chunks

SAMPLE_ROWS = 20_000
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Direction in which each feature may move the quality score: -1 down only, 0 free.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "upper": -1, "digits": 0, "marks": -1, "wide": 0, "distinct": 0}
STATS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                     + [T.StructField("features", T.ArrayType(T.FloatType()))])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _keys_by_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_words(words, size: int) -> np.ndarray:
    """Per text: words inside a window of ``size`` words that the text holds twice or more."""
    first, hashes = words.windows(size)
    keys = _keys_by_text(hashes, words.text[first])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = first[np.concatenate([order[1:][same], order[:-1][same]])]
    change = np.zeros(len(words.starts) + 1, np.int32)
    at = np.unique(repeated)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return _per_text(np.cumsum(change[:-1]) > 0, words.bounds)


def _distinct_words(words) -> np.ndarray:
    keys = _keys_by_text(words.hashes, words.text)
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return np.bincount(words.text[order[new]], minlength=len(words.bounds) - 1)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _byte_classes() -> dict[str, np.ndarray]:
    byte = np.arange(256)
    word = ~np.isin(byte, [9, 10, 11, 12, 13, 32])
    return {"word_chars": word & (byte & 0xC0 != 0x80), "n_symbols": np.isin(byte, list(SYMBOLS)),
            "upper": (byte >= 65) & (byte <= 90), "digits": (byte >= 48) & (byte <= 57),
            "marks": np.isin(byte, list(b"!?|=_~^{}[]\\/@")), "wide": byte >= 0xC0}


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Counts and model features of every text."""
    classes, parts = _byte_classes(), []
    for _, _, data, offsets in text_chunks(texts):
        words = scan(data, offsets)
        got = {name: _per_text(table[data], offsets) for name, table in classes.items()}
        got["n_words"] = np.diff(words.bounds)
        got["n_repeat_words"] = _repeated_words(words, WINDOW)
        raw = data.tobytes()
        got["n_dup_lines"] = np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        n, chars = np.maximum(got["n_words"], 1), np.maximum(got["word_chars"], 1)
        lines = _per_text(data == 10, offsets) + 1
        got["features"] = np.stack([
            np.log1p(got["n_words"]), got["word_chars"] / n, got["n_symbols"] / n, got["n_dup_lines"] / lines,
            got["n_repeat_words"] / n, got["upper"] / chars, got["digits"] / chars, got["marks"] / chars,
            got["wide"] / chars, _distinct_words(words) / n], axis=1).astype(np.float32)
        parts.append(got)
    if not parts:
        return pa.array([], pa.struct([(c, pa.int64()) for c in COUNTS] + [("features", pa.list_(pa.float32()))]))
    table = {c: np.concatenate([p[c] for p in parts]) for c in [*COUNTS, "features"]}
    n, width = table["features"].shape
    features = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(table["features"].ravel()))
    return pa.StructArray.from_arrays([*(pa.array(table[c], pa.int64()) for c in COUNTS), features], [*COUNTS, "features"])


@F.arrow_udf(STATS)
def statistics(texts: pa.Array) -> pa.Array:
    return text_statistics(texts)


@dataclass
class Trees:
    """Boosted trees as node arrays (tree, node): children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node].sum(axis=1))))


def _best_split(bins, grad, hess, n_bins, directions, low, high, ridge):
    """Best (gain, feature, bin, left value, right value) of one node under the directions."""
    best = (1e-6, -1, 0, 0.0, 0.0)
    g_all, h_all = grad.sum(), hess.sum()
    for f, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, f], grad, n_bins))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hess, n_bins))[:-1]
        left = np.clip(-g / (h + ridge), low, high)
        right = np.clip(-(g_all - g) / (h_all - h + ridge), low, high)
        gain = -(g * left + 0.5 * (h + ridge) * left**2) - ((g_all - g) * right + 0.5 * (h_all - h + ridge) * right**2)
        allowed = (h > 1) & (h_all - h > 1) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain - 0.5 * g_all**2 / (h_all + ridge), -np.inf)
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (float(gain[at]), f, at, float(left[at]), float(right[at]))
    return best


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.15, n_bins: int = 64, ridge: float = 1.0) -> Trees:
    """Histogram boosting with logistic loss. A split on a directed feature keeps its
    children's values in order, and their midpoint bounds everything below them."""
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    out = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), base, depth)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds, values = {0: (-4.0, 4.0)}, {0: 0.0}
        for i in range(nodes):
            if i not in bounds:
                continue
            out.value[t, i] = rate * values[i]
            if 2 * i + 2 >= nodes:
                continue
            rows, (low, high) = np.flatnonzero(node == i), bounds[i]
            _, f, at, left, right = _best_split(bins[rows], grad[rows], hess[rows], n_bins, directions, low, high, ridge)
            if f < 0:  # rows go left unchanged
                bounds[2 * i + 1], values[2 * i + 1] = (low, high), values[i]
                node[rows] = 2 * i + 1
                continue
            out.feature[t, i], out.threshold[t, i] = f, cuts[f][at]
            middle = (left + right) / 2
            ordered = directions[f] != 0
            lower, upper = (low, middle if ordered else high), (middle if ordered else low, high)
            bounds[2 * i + 1], bounds[2 * i + 2] = (lower, upper) if directions[f] >= 0 else (upper, lower)
            values[2 * i + 1], values[2 * i + 2] = left, right
            node[rows] = 2 * i + 1 + (bins[rows, f] > at)
        total += out.value[t, node]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Fit the trees on at most ``sample_rows`` labelled documents, chosen by hashed id."""
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", statistics("text")["features"].alias("x")).toPandas())
    y = rows["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return None
    return fit_trees(np.stack(rows["x"].to_list()).astype(np.float32), y, list(FEATURES.values()))


def quality_score(features: Column, trees: Trees) -> Column:
    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy().reshape(len(batch), -1)
            yield pa.array(np.concatenate([trees.score(x[i:i + 2000]) for i in range(0, len(x), 2000)] or [np.empty(0)]))

    return score(features)


def judge_quality(docs: DataFrame, trees: Trees | None, least_score: float = 0.3) -> DataFrame:
    """``doc_id``, the counts, the fixed rules' verdict and the final one for every document."""
    bound_batches()
    found = docs.select("doc_id", statistics("text").alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    score = quality_score(F.col("features"), trees) if trees else F.lit(None).cast("double")
    return (found.withColumn("base_failed", failed).withColumn("score", score)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(1.0)) >= least_score))
            .drop("features"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, with trees fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    return judge_quality(docs, fit_quality(docs, labels))
