"""Removal of passages that appear earlier in the corpus.

A passage counts as repeated from ``SPAN`` consecutive words on. Seeds are short word
sequences picked by winnowing: every span contains the seed with the smallest hash among
its own, so equal spans share that seed wherever they stand. Documents meet on their seeds;
each seed occurrence carries its extensions, the 64-bit hash of every span it was picked
by, and a span whose hash also occurs earlier is removed. Overlapping spans add up to
maximal repeats.

Inside each batch of documents repeats are found at once and only first occurrences are
sent, so a passage that everybody copies costs one row per batch. What a task remembers is
the distinct extensions of the one seed it is reading. A phrase that stands in very many
different contexts would fill a task, so the commonest seeds are looked up in a sample and
their spans travel alone, by their own hash, which still brings equal spans together.

Defined cases: a null or empty text has no words. Rows sharing both id and text are one
document; texts sharing only the id count as different documents. A null id sorts first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.tables import bound_batches, hash_range, shuffle_partitions, text_key
from rentlake.llm.words import mix, scan, text_chunks

SPAN = 20
SEED_WORDS = 8
SAMPLE = 0.01
COMMON = 50  # occurrences in the sample from which on a seed is common
# meet: upper half of the seed's hash, which only brings rows together, then the first word's number
SEED_SCHEMA = "meet long, doc_id long, text_key int, spans long, extensions binary"
FOUND_SCHEMA = "doc_id long, text_key int, first int, spans long"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _picked_seeds(words, first: np.ndarray, span: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the seed picked by the span starting at each word of ``first``."""
    at, hashes = words.windows(seed_words)
    by_word = np.full(len(words.starts), np.iinfo(np.uint64).max, np.uint64)
    by_word[at] = hashes
    best, where = by_word[first], first.copy()
    for step in range(1, span - seed_words + 1):
        other = by_word[first + step]
        less = other < best
        best = np.where(less, other, best)
        where[less] = first[less] + step
    return where, best


def _later_copies(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks entries whose key already occurred at a different place (entries in corpus order)."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    leader = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(keys), bool)
    later[order] = places[order] != places[leader]
    return later


def _pack(start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sorted span starts into (index of first entry, bit mask) per group of under 63 words."""
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.ones(len(start), bool)
    new[1:] = group[1:] != group[:-1]
    heads = np.flatnonzero(new)
    bit = np.int64(1) << (start - np.repeat(start[heads], np.diff(np.append(heads, len(start)))))
    return heads, np.bitwise_or.reduceat(bit, heads), np.diff(np.append(heads, len(start)))


def _seed_rows(batches, span: int, seed_words: int, common: np.ndarray):
    """Seed occurrences with their extensions; spans repeated inside the batch come settled.

    Spans picking one of the ``common`` seeds get a row each, with their own hash as seed.
    """
    for batch in batches:
        ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
        keys = batch.column(1).to_numpy()
        order = np.lexsort((keys, ids))
        texts = batch.column(2).take(pa.array(order))
        ids, keys = ids[order], keys[order]
        for lo, _, data, offsets in text_chunks(texts):
            words = scan(data, offsets)
            first, hashes = words.windows(span)
            if not len(first):
                continue
            text = words.text[first]
            start = first - words.bounds[text]
            places = mix(mix(ids[lo + text].view(np.uint64) + keys[lo + text].astype(np.uint64) * _ODD) + start.astype(np.uint64))
            settled = _later_copies(hashes, places)
            where, seed = _picked_seeds(words, first, span, seed_words)
            seed = mix(seed)  # smallest hashes are not uniform
            alone = np.isin(seed >> _HALF, common)
            where[alone] = -1 - first[alone]
            seed[alone] = hashes[alone]
            for part, fresh in ((np.flatnonzero(~settled), True), (np.flatnonzero(settled), False)):
                group = where[part] if fresh else text[part] * (1 << 32) + start[part] // 60
                heads, masks, sizes = _pack(start[part], group)
                if not len(heads):
                    continue
                rows = part[heads]
                own = lo + text[rows]
                bounds = np.concatenate([[0], np.cumsum(sizes)]) * 8 if fresh else np.zeros(len(heads) + 1)
                raw = hashes[part] if fresh else np.empty(0, np.uint64)
                packed = pa.Array.from_buffers(pa.binary(), len(heads), [
                    None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])
                key = seed[rows] if fresh else mix(places[rows])
                meet = (key >> _HALF << _HALF) + start[rows].astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(meet.view(np.int64)), pa.array(ids[own]), pa.array(keys[own], pa.int32()), pa.array(masks), packed],
                    names=["meet", "doc_id", "text_key", "spans", "extensions"])


def _bits(masks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the set bits of every mask, in order (``sizes``: bits per mask)."""
    table = (masks[:, None] >> np.arange(63)) & 1
    return np.nonzero(table)[1] if sizes.sum() else np.empty(0, np.int64)


def _repeated_spans(batches):
    """Stream seed occurrences in corpus order; yield the spans that occur earlier."""
    last, seen_keys, seen_places = None, np.empty(0, np.uint64), np.empty(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        meet, ids, text, masks = (batch.column(i).to_numpy() for i in range(4))
        seed, first = meet >> 32, (meet & 0xFFFFFFFF).astype(np.int32)
        packed = batch.column(4).cast(pa.large_binary())
        bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1]
        raw = packed.buffers()[2]
        keys = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]].view(np.uint64) if raw is not None else np.empty(0, np.uint64)
        sizes = np.diff(bounds) // 8
        row = np.repeat(np.arange(len(seed)), sizes)
        offset = _bits(np.where(sizes > 0, masks, 0), sizes)
        places = mix(mix(ids.view(np.uint64) + text.astype(np.uint64) * _ODD)[row] + (first[row] + offset).astype(np.uint64))
        if seed[0] != last:
            seen_keys, seen_places = np.empty(0, np.uint64), np.empty(0, np.uint64)
        known = len(seen_keys)
        keys, places = np.concatenate([seen_keys, keys]), np.concatenate([seen_places, places])
        later = _later_copies(keys, places)
        tail = np.concatenate([np.full(known, seed[0] == seed[-1]), seed[row] == seed[-1]])
        last = seed[-1]
        seen_keys, at = np.unique(keys[tail], return_index=True)
        seen_places = places[tail][at]
        found = np.where(sizes > 0, 0, masks)
        np.bitwise_or.at(found, row[later[known:]], np.int64(1) << offset[later[known:]])
        hit = found != 0
        if hit.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(text[hit]), pa.array(first[hit]), pa.array(found[hit])],
                                             names=["doc_id", "text_key", "first", "spans"])


def _common_seeds(docs: DataFrame, span: int, seed_words: int, most: int) -> np.ndarray:
    """Upper hash halves of the commonest seeds in a sample of the documents, at most ``most``."""
    none = np.empty(0, np.uint64)
    sample = docs.sample(SAMPLE, seed=1).select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    counts = (sample.mapInArrow(lambda b: _seed_rows(b, span, seed_words, none), SEED_SCHEMA)
              .where(F.length("extensions") > 0).groupBy(F.shiftright("meet", 32).alias("seed")).count().where(F.col("count") >= COMMON))
    found = counts.orderBy(F.desc("count")).limit(most).collect()
    return np.array([r["seed"] for r in found], np.int64).view(np.uint64) & np.uint64(0xFFFFFFFF)


def repeated_spans(docs: DataFrame, span: int = SPAN, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per document with repeats: ``found``, its repeated spans as (first word, bit mask) pairs.

    Bit ``b`` of a mask stands for the span of ``span`` words starting at word ``first + b``.
    """
    if not 0 < seed_words <= span <= seed_words + 60:
        raise ValueError("seed_words must be at most span, and span at most 60 words longer")
    bound_batches()
    source = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    n = shuffle_partitions(docs)
    common = _common_seeds(docs, span, seed_words, 4 * n)
    seeds = source.mapInArrow(lambda b: _seed_rows(b, span, seed_words, common), SEED_SCHEMA)
    ordered = (seeds.repartitionById(n, hash_range(F.col("meet"), n))
               .sortWithinPartitions(F.shiftright("meet", 32), "doc_id", "text_key", "meet"))
    return (ordered.mapInArrow(_repeated_spans, FOUND_SCHEMA).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("first", "spans")).alias("found")))


def without_repeats(docs: DataFrame, span: int = SPAN, seed_words: int = SEED_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` per row; kept words are joined by one space."""
    kept_type = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                              T.StructField("kept_text", T.StringType())])

    @F.arrow_udf(kept_type)
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        n_words, n_removed, kept_text = [], [], []
        for text, spans in zip(texts, found, strict=True):
            words = (text.as_py() or "").encode().split()
            if spans.is_valid:
                pairs = spans.values
                masks = pairs.field("spans").to_numpy()
                table = (masks[:, None] >> np.arange(63)) & 1
                row, bit = np.nonzero(table)
                at = pairs.field("first").to_numpy()[row] + bit
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + span, -1)
                stay = np.cumsum(change[:-1]) == 0
                left = list(compress(words, stay.tolist()))
            else:
                left = words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept_text.append(b" ".join(left).decode())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept_text, pa.string())], ["n_words", "n_removed", "kept_text"])

    spans = repeated_spans(docs, span, seed_words).withColumnsRenamed({"doc_id": "_doc", "text_key": "_key", "found": "_found"})
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    joined = docs.select("doc_id", "text").join(spans, (own == F.col("_doc")) & (text_key() == F.col("_key")), "left")
    return joined.select("doc_id", kept("text", "_found").alias("k")).select("doc_id", "k.*")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeated and the digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
