"""Phrases whose words occur together far more often than their parts would suggest.

Counting follows the stripes pattern: every prefix keys a counter of the words that follow
it. A batch of texts yields such counters for all its prefixes, Spark deals them out by
prefix, and counters of one prefix are added up elementwise. A merged stripe gives the counts
of all extensions, which are in turn the prefix totals of the next length and bound what a
shorter phrase can be part of. The empty prefix comes first: its counter holds the words.

A phrase is as rare as its rarest part, so a longer one is counted only where both its parts
of one word less may be frequent. That test is a bitmap of fixed size (``FILTER_BITS``): it
passes every frequent part, and further ones only cost time. The followers of a prefix are
dealt to eight parts, so that no task gets all followers of a very common word.

Defined cases: A-Z is lower-cased; phrases never cross ``.,;:!?`` or a line end. A null text is
empty and a null language is ``und``. Words are told apart by 64-bit hashes while counting.
Counts may reach ten trillion; scores are computed in exact decimals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.tables import bound_batches, shuffle_partitions, stored
from rentlake.llm.vocabulary import word_texts
from rentlake.llm.words import mix, scan, text_chunks

UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 8 << 20
FILTER_BITS = 27
#: Slices of the hash space per shuffle partition; a task merges one slice at a time.
SLICES = 8
RANK_PARTS = 64
STRIPES = "slice int, prefix binary, size binary, next binary, n binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def extend(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Number of the phrase made of a phrase and one more word."""
    return mix(prefix * _ODD + following)


def _read(batches):
    """Words of each chunk of ``lang, text`` rows: (languages, language of each word, words,
    their numbers, whether a word and its successor stand in one piece)."""
    is_break = np.isin(np.arange(256), list(BREAKS))
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[is_break] = 32
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        names = lang.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
        code = lang.indices.to_numpy()
        for lo, hi, data, offsets in text_chunks(batch.column(1), max_bytes=CHUNK_BYTES, max_texts=1 << 20):
            words = scan(fold[data], offsets)
            if not len(words.starts):
                continue
            of = code[lo:hi][words.text]
            piece = np.cumsum(is_break[data], dtype=np.int32)[words.starts]
            together = (piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1])
            yield names, of, words, mix(words.hashes ^ salt[of]), together


def _word_rows(batches):
    """The empty prefix's counters: ``lang, word, id, n``, and per language all words without a text."""
    for names, of, words, ids, _ in _read(batches):
        found, first, n = np.unique(ids, return_index=True, return_counts=True)
        total = np.bincount(of, minlength=len(names))
        texts = pa.concat_arrays([word_texts(words, first), pa.nulls(len(names), pa.string())])
        lang = pa.DictionaryArray.from_arrays(np.concatenate([of[first], np.arange(len(names))]), pa.array(names, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [lang.cast(pa.string()), texts, pa.array(np.concatenate([found.view(np.int64), np.zeros(len(names), np.int64)])),
             pa.array(np.concatenate([n, total]), pa.int64())], names=["lang", "word", "id", "n"])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _stripe_rows(batches, length: int, known: np.ndarray, slices: int):
    """Stripes for phrases of ``length`` words whose two parts pass the bitmap ``known``."""
    for _, _, _, ids, together in _read(batches):
        part, inside = ids, np.ones(len(ids), bool)
        for k in range(1, length - 1):
            n = max(len(ids) - k, 0)
            part, inside = extend(part[:n], ids[k:]), inside[:n] & together[k - 1:k - 1 + n]
        place = part >> np.uint64(64 - FILTER_BITS)
        good = inside & (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(good[:-1] & good[1:] & together[length - 2:]) if len(good) > 1 else np.empty(0, np.int64)
        if not len(at):
            continue
        prefix, following = part[at], ids[at + length - 1]
        _, first, n = np.unique(extend(prefix, following), return_index=True, return_counts=True)
        prefix, following = prefix[first], following[first]
        where = (mix(prefix + (following >> np.uint64(61))) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        order = np.lexsort((prefix, where))
        prefix, following, n, where = prefix[order], following[order], n[order].astype(np.int32), where[order]
        new_row = np.append(True, where[1:] != where[:-1])
        stripe = np.flatnonzero(new_row | np.append(True, prefix[1:] != prefix[:-1]))
        row = np.append(np.flatnonzero(new_row), len(prefix))
        in_row = np.searchsorted(stripe, row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(where[row[:-1]].astype(np.int32)), _packed(prefix[stripe], in_row),
             _packed(np.diff(np.append(stripe, len(prefix))).astype(np.int32), in_row), _packed(following, row), _packed(n, row)],
            names=["slice", "prefix", "size", "next", "n"])


def _merged_rows(batches, least: int):
    """Rows sorted by slice: add up the stripes of a slice elementwise, keep counts of ``least`` or more."""
    def merged(rows):
        prefix, size, following, n = (np.concatenate([np.frombuffer(r[i], kind) for r in rows])
                                      for i, kind in enumerate((np.uint64, np.int32, np.uint64, np.int32)))
        prefix = np.repeat(prefix, size)
        phrase = extend(prefix, following)
        order = np.argsort(phrase)
        start = np.flatnonzero(np.append(True, np.diff(phrase[order]) != 0))
        total = np.add.reduceat(n[order], start, dtype=np.int64)
        frequent = total >= least
        first = order[start[frequent]]
        return pa.RecordBatch.from_arrays([*(pa.array(x[first].view(np.int64)) for x in (phrase, prefix, following)),
                                           pa.array(total[frequent])], names=["phrase", "prefix", "next", "n"])

    current, rows = None, []
    for batch in batches:
        for at, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != current and rows:
                yield merged(rows)
                rows = []
            current = at
            rows.append(row)
    if rows:
        yield merged(rows)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the leading ``FILTER_BITS`` bits of every phrase number (16 MB at any size)."""
    place = F.shiftrightunsigned("phrase", 64 - FILTER_BITS)
    rows = (phrases.groupBy(F.shiftright(place, 15).alias("at"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32_767))).alias("bits")).toLocalIterator())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in rows:
        bits[r["at"] * 4096:(r["at"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in their language
    (``phrase, ids, lang, text, n``), and the number of all words per language (``lang, total``)."""
    bound_batches()
    source = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    partitions = shuffle_partitions(docs)
    words = stored(source.mapInArrow(_word_rows, "lang string, word string, id long, n long")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    levels = [words.where("word IS NOT NULL").select(F.col("id").alias("phrase"), F.array("id").alias("ids"), "lang",
                                                     F.col("word").alias("text"), "n")]
    last = levels[0].select(F.col("phrase").alias("next"), F.col("text").alias("last"))
    for length in range(2, longest + 1):
        known = _bitmap(levels[-1])

        def stripes(batches, length=length, known=known):
            return _stripe_rows(batches, length, known, SLICES * partitions)

        found = (source.mapInArrow(stripes, STRIPES).repartitionById(partitions, F.col("slice") % partitions)
                 .sortWithinPartitions("slice").mapInArrow(lambda b: _merged_rows(b, least), "phrase long, prefix long, next long, n long"))
        shorter = levels[-1].select(F.col("phrase").alias("prefix"), "ids", "lang", "text")
        levels.append(stored(found.join(shorter, "prefix").join(last, "next").select(
            "phrase", F.concat("ids", F.array("next")).alias("ids"), "lang", F.concat_ws(" ", "text", "last").alias("text"), "n"), "phrases"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    return counts, words.where("word IS NULL").select("lang", F.col("n").alias("total"))


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """``a² / (left * right)`` in whole millionths, exact for counts below ten trillion."""
    a, left, right = (c.cast("decimal(13,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000, percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is scored at its weakest cut into two parts. It is left out if one longer frequent
    phrase accounts for ``percent`` in a hundred of its occurrences or more."""
    counts, totals = phrase_counts(docs, longest, least)
    phrases = counts.where(F.size("ids") > 1)
    halves = (phrases.select("phrase", "ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
              .select("phrase", "a", "cut", F.slice("ids", F.lit(1), F.col("cut")).alias("left"),
                      F.slice("ids", F.col("cut") + 1, F.lit(longest)).alias("right")))
    left, right = (counts.select(F.col("ids").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    cuts = halves.join(left, "left").join(right, "right")
    weakest = (cuts.groupBy("phrase").agg(F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("c"))
               .select("phrase", "c.score", "c.l", "c.r"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))
    within = (phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "n")
              .groupBy("ids").agg(F.max("n").alias("longer")))
    own = (phrases.join(within, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n")))
           .select("phrase", "lang", "text", F.col("n").alias("a")))
    best = own.join(weakest, "phrase").withColumn("_part", F.pmod("phrase", F.lit(RANK_PARTS)))
    for family in (["lang", "_part"], ["lang"]):  # only the best of every part are ranked together
        place = F.row_number().over(Window.partitionBy(*family).orderBy(F.desc("score"), F.desc("a"), "text"))
        best = best.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"),
                                            "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
