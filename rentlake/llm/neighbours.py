"""Approximate nearest neighbours by inner product, with collision counting.

Vectors are dealt to blocks of bounded size. A block keeps one sorted array per random
projection. A query opens a window around its own position in the arrays where it lies
furthest out: there windows hold few vectors, and near ones stand out most. It widens all
windows step by step (virtual rehashing) until enough vectors collide with it in enough
arrays; those are verified with the exact inner product. Queries visit every block as
a stream, so memory is bounded by a block and a batch of queries.

An extra coordinate makes all vectors equally long, so that a large inner product is a
small distance. Recall against brute force is part of the tests; ``share`` trades it for time.

Defined cases: vectors that are null, zero, or hold null or non-finite components take no
part, nor do those with a null id or another length than the smallest valid id's vector.
Rows equal in id and vector count once. A query never finds its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.tables import stored

BLOCK_ROWS = 8_192
PROJECTIONS = 384
OPENED = 32
AGREEMENT = 0.3
SHARE = 0.2
#: Vectors verified in any block; smaller blocks are searched completely.
LEAST_VERIFIED = 1_500


class Block:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        shadow = np.ascontiguousarray((np.column_stack([vectors, rest]) @ self.directions / longest).T)
        self.order = np.argsort(shadow, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(shadow, self.order, axis=1)

    def candidates(self, query: np.ndarray, enough: float) -> np.ndarray:
        """Vectors that collide with the query in ``AGREEMENT`` of the opened arrays, at the
        smallest window width at which at least ``enough`` of them do."""
        centre = (query / np.sqrt((query**2).sum())) @ self.directions[:-1]
        opened = np.argsort(-np.abs(centre), kind="stable")[:OPENED]
        arrays = [(self.sorted[i], self.order[i], centre[i]) for i in opened]
        hits = np.zeros(len(self.ids), np.int64)
        low = high = [int(a.searchsorted(c)) for a, _, c in arrays]
        width = 1.0
        while True:
            new_low = [int(a.searchsorted(c - width)) for a, _, c in arrays]
            new_high = [int(a.searchsorted(c + width)) for a, _, c in arrays]
            sides = [(order[a:b], order[c:d]) for (_, order, _), a, b, c, d
                     in zip(arrays, new_low, low, high, new_high, strict=True)]
            hits += np.bincount(np.concatenate([side for pair in sides for side in pair]), minlength=len(hits))
            low, high = new_low, new_high
            found = np.flatnonzero(hits >= AGREEMENT * OPENED)
            if len(found) >= enough:
                return found
            width *= 1.15

    def nearest(self, query_id: int, query: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        enough = max(share * len(self.ids), LEAST_VERIFIED, 4 * k)
        found = self.candidates(query, enough) if enough < len(self.ids) else np.arange(len(self.ids))
        found = found[self.ids[found] != query_id]
        score = np.einsum("ij,j->i", self.vectors[found], query)
        best = np.lexsort((self.ids[found], -score))[:k]
        return self.ids[found[best]], score[best]


def _search_blocks(batches, k: int, share: float, longest: float):
    """Rows sorted by (block, is a query): build each block, then stream its queries."""
    number, ids, vectors, block = None, [], [], None
    for batch in batches:
        blocks, query, vec_ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        values = batch.column(3).flatten().to_numpy().reshape(len(blocks), -1) if len(blocks) else None
        out = []
        for i in range(len(blocks)):
            if blocks[i] != number:
                number, ids, vectors, block = blocks[i], [], [], None
            if not query[i]:
                ids.append(vec_ids[i])
                vectors.append(values[i])
            elif ids:
                block = block or Block(np.array(ids), np.stack(vectors), longest)
                near, score = block.nearest(vec_ids[i], values[i], k, share)
                out.append((np.full(len(near), vec_ids[i]), near, score))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best found for every row that ``is_query`` marks.

    ``vectors`` holds ``vec_id`` and ``embedding``.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.select(F.col("vec_id").cast("long"), value.alias("embedding"), is_query.alias("query"))
             .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite))
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    valid = stored(valid.where(norm > 0).dropDuplicates(["vec_id", "embedding"]), "vectors")
    facts = valid.agg(F.count(F.lit(1)), F.sqrt(F.max(norm)), F.min_by(F.size("embedding"), "vec_id")).first()
    blocks = max(1, -(-facts[0] // BLOCK_ROWS))
    same = valid.where(F.size("embedding") == (facts[2] or 0))
    members = same.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = same.where("query").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.lit(True).alias("query"), "vec_id", "embedding")
    ordered = members.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "query", "vec_id")
    longest = facts[1] or 1.0
    found = ordered.mapInArrow(lambda b: _search_blocks(b, k, share, longest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, against all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
