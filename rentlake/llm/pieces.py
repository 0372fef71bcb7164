"""SentencePiece encoding and decoding of whole texts.

When no piece of the model contains a white-space marker after another character, merges
never cross the start of a marked word. Each batch of texts is therefore cut into marked
words, every distinct one is segmented once and kept in a table, and the ids are joined
back by position with one gather. Models that break this condition encode whole texts.

Defined cases: a null text counts as empty and has no ids; any other text gives exactly
the ids of the library, without begin or end ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.tables import bound_batches
from rentlake.llm.words import text_chunks

MARK = "▁"
TABLE_WORDS = 200_000
PROBES = ("a b", "  a  b ", " ", "a\n b\t", f"x{MARK}y", "é 世 \U0001f600")


def model_bytes(path: str | None = None) -> bytes:
    """The model's file; without a path, the 32k piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts through a table of distinct marked words."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table_words = table_words
        self.marker_id = self.library.piece_to_id(MARK)
        self._clear()
        names = self.library.id_to_piece(list(range(self.library.vocab_size())))
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", name) for name in names) and all(
            self._ids_by_word(pa.array([p]))[0].tolist() == self.library.encode(p) for p in PROBES)

    def _clear(self):
        self.rows: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)

    @staticmethod
    def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All marked words of some texts, without their own first marker, and how many each has."""
        spaced = pc.or_(pc.starts_with(texts, " "), pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, MARK)))
        if pc.any(pc.or_(spaced, pc.equal(texts, ""))).as_py():  # runs of markers belong to the next word
            split = [re.findall(f"{MARK}+[^{MARK}]*", MARK + t.replace(" ", MARK)) if t else [] for t in texts.to_pylist()]
            return pa.array([w[1:] for ws in split for w in ws], pa.string()), np.array([len(ws) for ws in split], np.int64)
        split = pc.split_pattern(texts, " ")
        return split.flatten(), np.diff(split.offsets.to_numpy())

    def _learn(self, words: list[str]):
        """Segment words that the table lacks, all in one call."""
        at = len(self.rows)
        found = self.library.encode(words, num_threads=1)
        found = [ids if word else [self.marker_id] for word, ids in zip(words, found, strict=True)]
        flat = np.fromiter(chain.from_iterable(found), np.int32)
        ends = self.ends[at] + np.cumsum([len(ids) for ids in found])
        while len(self.ends) < at + len(words) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.ends[at]:ends[-1]] = flat
        self.ends[at + 1:at + len(words) + 1] = ends
        self.rows.update(zip(words, range(at, at + len(words)), strict=True))

    def _ids_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts and the number of ids per text."""
        words, counts = self.marked_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.rows]
        if new:
            if len(self.rows) + len(new) > self.table_words:
                self._clear()
                new = distinct
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        first, size = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - total[:-1], size) + np.arange(total[-1])]
        return ids, np.diff(total[np.concatenate([[0], np.cumsum(counts)])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each text."""
        if self.by_word:
            return self._ids_by_word(texts)
        found = self.library.encode(texts.to_pylist(), num_threads=1)
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found], np.int64)


def encoded_batches(encoder: PieceEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode a column piece by piece (null as empty)."""
    texts = texts.fill_null("")
    ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for lo, hi, _, _ in text_chunks(texts):
        found = encoder.encode(texts.slice(lo, hi - lo))
        ids.append(found[0])
        sizes.append(found[1])
    return np.concatenate(ids), np.concatenate(sizes)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of a text column."""
    bound_batches()

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            ids, sizes = encoded_batches(encoder, texts)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.int32()))

    return piece_ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of a column of piece ids, by the library's own decoder."""
    bound_batches()

    @F.arrow_udf(T.StringType())
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield pa.array([library.decode(row.as_py() or []) for row in rows], pa.string())

    return piece_text(ids)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the text decoded from them."""
    model = model_bytes()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = docs.select("doc_id", encode(F.col("text"), model).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"))
