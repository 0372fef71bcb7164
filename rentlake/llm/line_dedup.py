"""Removal of lines that many documents share.

A line's key is the line without surrounding white space, A-Z lower-cased. Keys of at
least ``min_chars`` code points found in at least ``min_docs`` documents keep only the
lines of the largest document id holding them.

The hashed keys are dealt to equal hash ranges and sorted by key and descending document
id; one streaming pass then sees the surviving occurrence of every key first and needs to
remember one more document until a key's count is certain. The result is one compressed
keep bitmap per changed document, not text. Before the shuffle, each batch of documents
sends at most ``min_docs`` documents per key for judgement. The others certainly lose the
line; their rows are spread by document and line number, so a line found everywhere fills
no task.

Defined cases: a null or empty text is one empty line and never changes. Rows sharing a
document id count as one document. A null id counts as the smallest document.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.tables import bound_batches, hash_range, shuffle_partitions, text_key
from rentlake.llm.words import mix

NO_ID = -(1 << 63)
STRIPPED = b" \t\n\x0b\x0c\r"
LINE_SCHEMA = "key_hi long, key_lo long, doc_id long, text_key int, line int, n_lines int, settled boolean"


def _line_rows(batches, min_chars: int, min_docs: int):
    """One row per candidate line; lines that are certain to go are marked settled."""
    for batch in batches:
        found: dict[bytes, list[tuple]] = {}
        ids, keys, texts = (batch.column(i).to_pylist() for i in range(3))
        for row, text in enumerate(texts):
            if not text or len(text) < min_chars:
                continue
            lines = text.encode().split(b"\n")
            for at, line in enumerate(lines):
                line = line.strip(STRIPPED).lower()  # bytes.lower() folds A-Z only
                if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                    place = (row, at, len(lines))
                    found.setdefault(hashlib.blake2b(line, digest_size=16).digest(), []).append(place)
        digests, rows = [], []
        for digest, places in found.items():
            last = None
            if len(places) > min_docs:
                held = sorted({NO_ID if ids[r] is None else ids[r] for r, _, _ in places}, reverse=True)
                last = held[min_docs - 1] if len(held) > min_docs else None
            for r, at, n in places:
                settled = last is not None and (ids[r] is None or ids[r] < last)
                digests.append(digest)
                rows.append((ids[r], keys[r], at, n, settled))
        if not rows:
            continue
        halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2).copy()
        doc, key, at, n, settled = zip(*rows, strict=True)
        certain = np.flatnonzero(settled)
        if len(certain):
            place = np.array([(doc[i] or 0, key[i], at[i]) for i in certain], np.int64).view(np.uint64)
            halves[certain, 0] = mix(mix(mix(place[:, 0]) + place[:, 1]) + place[:, 2]).view(np.int64)
            halves[certain, 1] = 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(doc, pa.int64()), pa.array(key, pa.int32()),
             pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(settled, pa.bool_())],
            names=["key_hi", "key_lo", "doc_id", "text_key", "line", "n_lines", "settled"])


def _dropped_lines(batches, min_docs: int):
    """Stream rows sorted by key and descending document id; yield the lines that go.

    The first document of a key survives. Later ones wait until the key has
    ``min_docs`` documents, so at most ``min_docs - 2`` documents' lines are held.
    """
    key, doc, docs, waiting = None, None, 0, []
    for batch in batches:
        out = []
        for hi, lo, doc_id, text, line, n, settled in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if settled:
                out.append((doc_id, text, line, n))
                continue
            if (hi, lo) != key:
                key, doc, docs, waiting = (hi, lo), doc_id, 1, []
            elif doc_id != doc:
                doc, docs = doc_id, docs + 1
            if docs > 1:
                waiting.append((doc_id, text, line, n))
            if docs >= min_docs and waiting:
                out += waiting
                waiting = []
        if out:
            cols = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                names=["doc_id", "text_key", "line", "n_lines"])


@F.arrow_udf(T.BinaryType())
def pack_keep_bits(dropped: pa.Array, n_lines: pa.Array) -> pa.Array:
    """Compressed bitmap with one bit per line, 1 for lines that stay."""
    out = []
    for lines, n in zip(dropped, n_lines.to_pylist(), strict=True):
        keep = np.ones(n, dtype=bool)
        keep[lines.values.to_numpy(zero_copy_only=False)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StringType())
def kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The text's lines whose bit is set; a null bitmap keeps all, a null text is empty."""
    out = []
    for t, bits in zip(text, keep.to_pylist(), strict=True):
        t = t.as_py() or ""
        if bits is not None:
            lines = t.split("\n")
            flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines))
            t = "\n".join([line for line, flag in zip(lines, flags.tolist(), strict=True) if flag])
        out.append(t)
    return pa.array(out, pa.string())


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, text_key, n_dropped, keep`` for every document that loses a line."""
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    bound_batches()
    source = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    lines = source.mapInArrow(lambda b: _line_rows(b, min_chars, min_docs), LINE_SCHEMA)
    n = shuffle_partitions(docs)
    ordered = (lines.repartitionById(n, hash_range(F.col("key_hi"), n))
               .sortWithinPartitions("key_hi", "key_lo", F.desc_nulls_last("doc_id")))
    dropped = ordered.mapInArrow(lambda b: _dropped_lines(b, min_docs),
                                 "doc_id long, text_key int, line int, n_lines int")
    gone = dropped.groupBy("doc_id", "text_key").agg(
        F.collect_set("line").alias("lines"), F.max("n_lines").alias("n_lines"))
    return gone.select("doc_id", "text_key", F.size("lines").cast("long").alias("n_dropped"),
                       pack_keep_bits("lines", "n_lines").alias("keep"))


def with_kept_text(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with two more columns: ``kept_text`` and ``n_dropped`` (lines removed)."""
    marks = keep_bitmaps(docs, **rules).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("n_dropped").alias("_n"), "keep")
    joined = docs.join(marks.withColumnRenamed("keep", "_keep"),
                       docs["doc_id"].cast("long").eqNullSafe(F.col("_doc")) & (text_key() == F.col("_key")), "left")
    own = [docs[c] for c in docs.columns if c not in ("kept_text", "n_dropped")]
    return joined.select(*own, kept_lines("text", "_keep").alias("kept_text"),
                         F.coalesce("_n", F.lit(0)).alias("n_dropped"))


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before removal, lines removed and the digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    return with_kept_text(docs).select("doc_id", n_lines.alias("n_lines"), "n_dropped",
                                       F.sha2("kept_text", 256).alias("kept_sha256"))
