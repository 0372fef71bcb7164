"""Token sequences in training order, as fixed-stride binary shards.

Documents are encoded once and cut into sequences of ``length`` ids (the last one padded).
Every task numbers its sequences from its own start, and a keyed Feistel permutation with
cycle-walking gives each number its place in the training order: no shuffle buffer and no
table of the order. Places are dealt to shards by range and sorted. As tasks leave most numbers
unused, a sequence's slot is its rank by place: the slots before its shard plus its position
there. Slots run from 0 without gaps, and a reader resumes at any slot with one seek.

Layout of a record (see ``record_type``), little-endian: document id (8 bytes), number of the
sequence in its document and number of ids (4 bytes each), the ids (2 bytes, or 4 for vocabularies
over 65,536), the end id. Shard ``s`` is the file ``part-<s>...``.

Defined cases: a null or empty text has no sequence. Repeated rows are separate documents.
An empty table has no sequence. Padding is id 0. A null document id is stored as the smallest
64-bit number and returned as null.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.pieces import PieceEncoder, encoded_batches, model_bytes
from rentlake.llm.tables import bound_batches, stored
from rentlake.llm.words import mix
from rentlake.session import fresh_output_dir

LENGTH = 256
SHARD_TEXT_BYTES = 32 << 20
END_ID = 2
ROUNDS = 4
TASK_NUMBERS = 10**12
PLACES = 10**18
NO_ID = np.iinfo(np.int64).min
RECORDS_PER_BATCH = 10_000


def permuted(numbers: np.ndarray, total: int, key: int, inverse: bool = False) -> np.ndarray:
    """Keyed permutation of ``0 .. total - 1``: a balanced Feistel network over the next even
    number of bits, repeated for values that fall outside."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    keys = mix(np.uint64(key) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        if inverse:
            for k in keys[::-1]:
                left, right = right ^ (mix(left ^ k) & low), left
        else:
            for k in keys:
                left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def record_type(length: int, kind: str) -> np.dtype:
    """Layout of one stored sequence; ``kind`` is the type of an id."""
    return np.dtype([("doc_id", "<i8"), ("piece", "<i4"), ("n_tokens", "<i4"), ("ids", kind, (length,)), ("end", kind)])


def _placed_records(batches, model: bytes, length: int, kind: str, key: int):
    """Sequences of all documents (without the end id) and their places in the training order."""
    encoder, layout = PieceEncoder(model), record_type(length, kind)
    stride = layout.itemsize - layout["end"].itemsize
    number = TaskContext.get().partitionId() * TASK_NUMBERS
    if number >= PLACES:
        raise ValueError(f"more than {PLACES // TASK_NUMBERS} tasks: read the documents in larger splits")
    for batch in batches:
        ids, sizes = encoded_batches(encoder, batch.column(1))
        docs = batch.column(0).fill_null(NO_ID).to_numpy()
        pieces = -(-sizes // length)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        n_tokens = np.minimum(sizes[doc] - piece * length, length)
        ends = np.cumsum(n_tokens)
        for lo in range(0, len(doc), RECORDS_PER_BATCH):
            part = slice(lo, lo + RECORDS_PER_BATCH)
            records = np.zeros(len(doc[part]), layout)
            records["doc_id"], records["piece"], records["n_tokens"] = docs[doc[part]], piece[part], n_tokens[part]
            filled = np.arange(length) < n_tokens[part, None]
            records["ids"][filled] = ids[ends[lo] - n_tokens[lo]:ends[part][-1]]
            place = permuted(number + np.arange(len(records)), PLACES, key)
            number += len(records)
            body = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1)[:, :stride])
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.FixedSizeBinaryArray.from_buffers(pa.binary(stride), len(records), [None, pa.py_buffer(body)]).cast(pa.binary())],
                names=["place", "record"])


def _stored_places(batches, length: int, kind: str):
    """Shard, position and header of every sequence in some shard files."""
    layout = record_type(length, kind)
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            records = np.frombuffer(content.as_buffer(), layout)
            shard = int(re.search(r"part-(\d+)[^/]*$", path)[1])
            doc_id = np.array(records["doc_id"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(records), shard, np.int32)), pa.array(np.arange(len(records))), pa.array(doc_id, mask=doc_id == NO_ID),
                 pa.array(np.array(records["piece"])), pa.array(np.array(records["n_tokens"]))],
                names=["shard", "position", "doc_id", "piece", "n_tokens"])


def write_training_order(docs: DataFrame, model: bytes, path: str, key: int = 1, length: int = LENGTH,
                         shard_text_bytes: int = SHARD_TEXT_BYTES) -> DataFrame:
    """Write the shards under ``path`` and return where each sequence lies:
    ``slot, doc_id, piece, n_tokens, shard, byte_offset``.

    ``docs`` should be read from a table, so that a repeated task sees its rows in the same order.
    A shard holds the sequences of about ``shard_text_bytes`` of text.
    """
    bound_batches()
    spark = docs.sparkSession
    kind = "<u2" if PieceEncoder(model).library.vocab_size() <= 1 << 16 else "<u4"
    end = END_ID.to_bytes(np.dtype(kind).itemsize, "little").decode()
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_text_bytes + 1
    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _placed_records(b, model, length, kind, key), "place long, record binary")
    (placed.repartitionById(shards, (F.col("place") / F.lit(PLACES / shards)).cast("int"))
     .sortWithinPartitions("place").select(F.col("record").cast("string")).write.option("lineSep", end).text(path))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    stride = record_type(length, kind).itemsize
    sizes = files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("_shard"), (F.col("length") / stride).cast("long").alias("n"))
    before = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = stored(sizes.select("_shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard-starts")
    found = files.select("path", "content").mapInArrow(
        lambda b: _stored_places(b, length, kind), "shard int, position long, doc_id long, piece int, n_tokens int")
    return found.join(starts, F.col("shard") == F.col("_shard")).select(
        (F.col("start") + F.col("position")).alias("slot"), "doc_id", "piece", "n_tokens", "shard", (F.col("position") * stride).alias("byte_offset"))


def _sequences_from(batches, slot: int, length: int, kind: str):
    """The sequences of some shard files from ``slot`` on; a file comes with the slot it starts at."""
    layout = record_type(length, kind)
    for batch in batches:
        for start, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            records = np.frombuffer(content.as_buffer(), layout)
            for lo in range(max(0, slot - start), len(records), RECORDS_PER_BATCH):
                part = records[lo:lo + RECORDS_PER_BATCH]
                doc_id, n_tokens = np.array(part["doc_id"]), np.array(part["n_tokens"])
                ids = part["ids"][np.arange(length) < n_tokens[:, None]].astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(start + lo + np.arange(len(part))), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(np.array(part["piece"])),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["slot", "doc_id", "piece", "ids"])


def read_training_order(spark: SparkSession, path: str, slot: int = 0, length: int = LENGTH, kind: str = "<u2") -> DataFrame:
    """Resume reading at ``slot``: ``slot, doc_id, piece, ids`` (without padding) of that sequence
    and all later ones. Shards that end before it are not opened. ``length`` and ``kind`` are those
    of the written records (``<u4`` for vocabularies over 65,536)."""
    bound_batches()
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    before = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sizes = files.select(number.alias("_shard"), (F.col("length") / record_type(length, kind).itemsize).cast("long").alias("n"))
    starts = stored(sizes.select("_shard", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard-starts")
    first = starts.where(F.col("start") + F.col("n") > slot).agg(F.min("_shard")).first()[0]
    # A condition on the file's name is checked before the file is opened.
    wanted = files.where(number >= F.lit(first)).select(number.alias("shard"), "content")
    return wanted.join(starts, F.col("shard") == F.col("_shard")).select("start", "content").mapInArrow(
        lambda b: _sequences_from(b, slot, length, kind), "slot long, doc_id long, piece int, ids array<int>")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in training order and list every sequence's place."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_training_order(docs, model_bytes(), fresh_output_dir(spark, "training-order"))
