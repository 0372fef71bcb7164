"""Groups words that differ by one letter and finds each one's likely intended form.

Two words one edit apart have nearly the same letters: their letter counts differ by one
(a letter more or less) or at most two (a letter replaced) in squared distance. Counts of a
whole block of words against another follow from one matrix product. Blocks hold words of one
length and the next, as others cannot be near. They are cut further: a single edit leaves
the first or the second half of a word alone, so near words share one of the two. Pairs that
pass are then compared letter by letter. A block of very many words is compared in parts of
``PART_WORDS``, every two parts in a task of their own.

A word's form is its most frequent near word, if that occurs ``ratio`` times as often; forms
are followed to the last one, the root.

Defined cases: words are runs of ASCII letters and the code points U+00C0 to U+00FF, A-Z
lower-cased. A null text has no words. Ties go to the smallest word in code-point order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.tables import bound_batches, shuffle_partitions, stored
from rentlake.llm.vocabulary import word_texts
from rentlake.llm.words import scan, text_chunks

PART_WORDS = 2_048
PAIR_CELLS = 1 << 20
LETTERS = 26 + 64


def letter_mask(data: np.ndarray) -> np.ndarray:
    """True for the bytes of ASCII letters and of U+00C0 to U+00FF (two bytes, the first 0xC3)."""
    ascii_letter = np.zeros(256, bool)
    ascii_letter[65:91] = ascii_letter[97:123] = True
    mask = ascii_letter[data] | (data == 0xC3)
    mask[1:] |= data[:-1] == 0xC3
    return mask


def letter_runs(data: np.ndarray, offsets: np.ndarray):
    """Maximal runs of letters of some texts, A-Z lower-cased."""
    folded = np.where((data >= 65) & (data < 91), data + np.uint8(32), data)
    return scan(np.where(letter_mask(data), folded, np.uint8(32)), offsets)


def _word_rows(batches, min_chars: int):
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0), max_bytes=4 << 20, max_texts=1 << 20):
            words = letter_runs(data, offsets)
            _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            leads = np.concatenate([[0], np.cumsum(words.data == 0xC3, dtype=np.int32)])
            chars = words.ends - words.starts - (leads[words.ends] - leads[words.starts])
            long = chars[first] >= min_chars
            yield pa.RecordBatch.from_arrays([word_texts(words, first[long]), pa.array(n[long], pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, min_chars: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` for words of ``min_chars`` or more code points that occur ``least`` times or more."""
    bound_batches()
    rows = docs.select("text").mapInArrow(lambda b: _word_rows(b, min_chars), "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of Latin-1 codes."""
    letter = np.where(codes < 128, codes - 97, codes - 192 + 26).astype(np.int64)
    place = letter + np.arange(len(codes))[:, None] * LETTERS
    return np.bincount(place.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row: words that differ by one replaced letter, or by one letter that ``other`` has more."""
    width = one.shape[1]
    same = one == other[:, :width]
    if other.shape[1] == width:
        return same.sum(axis=1) == width - 1
    shifted = one == other[:, 1:]
    start = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    end = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    return start + end >= width


def near_in_block(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``i`` of ``one`` and ``j`` of ``other`` (Latin-1 codes) that are one edit apart."""
    counts, others = letter_counts(one), letter_counts(other)
    norm, norms = (counts**2).sum(axis=1), (others**2).sum(axis=1)
    found = [(np.empty(0, np.int64),) * 2]
    step = max(1, PAIR_CELLS // max(len(other), 1))
    for lo in range(0, len(one), step):
        distance = norm[lo:lo + step, None] + norms[None] - 2 * (counts[lo:lo + step] @ others.T)
        i, j = np.nonzero(distance <= 2)
        near = one_edit_apart(one[i + lo], other[j])
        found.append((i[near] + lo, j[near]))
    i, j = (np.concatenate(side) for side in zip(*found, strict=True))
    return i, j


def _near_rows(batches):
    """Rows sorted by key, parts and word. Per word and block: its near words' number and the best."""
    def block(key, x, y, part, chars, codes, start):
        """Pairs of one block as indexes into its words."""
        side = "<" if "<" in key else ">"
        length = int(key.split(side)[0])
        short, long = (np.flatnonzero(chars == size) for size in (length, length + 1))
        pairs = []
        for others in (short, long):
            if not len(short) or not len(others):
                continue
            matrix, second = (codes[start[rows][:, None] + np.arange(chars[rows[0]])] for rows in (short, others))
            i, j = near_in_block(matrix, second)
            keep = (short[i] < others[j]) if others is short else np.ones(len(i), bool)
            if x != y:
                keep &= part[short[i]] != part[others[j]]
            if side == ">":  # equal first halves meet in the other block
                keep &= (matrix[i, :length // 2] != second[j, :length // 2]).any(axis=1)
            pairs.append((short[i[keep]], others[j[keep]]))
        if not pairs:
            return np.empty((2, 0), np.int64)
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return np.stack([np.concatenate([a, b]), np.concatenate([b, a])])

    def near(table):
        """All whole blocks of a table."""
        words = table["word"].combine_chunks()
        raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        raw = raw[offsets[0]:offsets[-1]]
        lead = raw == 0xC3
        codes = np.where(raw >= 128, raw + np.uint8(64), raw)[~lead]
        start = offsets - offsets[0]
        start = start - np.concatenate([[0], np.cumsum(lead)])[start]
        x, y, part, n = (table[c].to_numpy() for c in ("x", "y", "part", "n"))
        bounds = _bounds(table)
        of, to = [], []
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo > 1:
                i, j = block(table["key"][int(lo)].as_py(), x[lo], y[lo], part[lo:hi], np.diff(start[lo:hi + 1]), codes, start[lo:hi])
                of.append(i + lo)
                to.append(j + lo)
        of, to = (np.concatenate(a) if a else np.empty(0, np.int64) for a in (of, to))
        order = np.lexsort((to, -n[to], of))  # words of a block are in code-point order
        of, to = of[order], to[order]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(of[first])), pa.array(np.diff(np.append(first, len(of))), pa.int64()),
             pa.array(n[to[first]], pa.int64()), words.take(pa.array(to[first]))], names=["word", "n_near", "near_n", "near"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])]).combine_chunks()
        last = int(_bounds(table)[-2])
        if last:
            yield near(table.slice(0, last))
        held = table.slice(last)
    if held is not None:
        yield near(held)


def _bounds(table: pa.Table) -> np.ndarray:
    """Where the blocks of a sorted table begin, and its length."""
    key = table["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    x, y = table["x"].to_numpy(), table["y"].to_numpy()
    new = (key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(key)]])


def near_words(words: DataFrame, min_chars: int = 5) -> DataFrame:
    """``word, n_near, near, near_n`` for words with a near one; ``near`` is the most frequent."""
    bound_batches(10_000)
    length = F.length("word")
    keys = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        keys += [F.when(size >= min_chars, F.concat(size.cast("string"), F.lit(mark), text)) for mark, text in (
            ("<", F.substring("word", F.lit(1), half)), (">", F.substring("word", length - (size - half) + 1, size - half)))]
    keyed = words.select("word", "n", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    parts = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
             .select("key", F.ceil(F.col("words") / PART_WORDS).cast("int").alias("parts")))
    part, other = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.col("other")
    rows = (keyed.join(parts, "key").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("key", F.least("part", other).alias("x"), F.greatest("part", other).alias("y"), "part", "word", "n"))
    found = (rows.repartition(shuffle_partitions(words), "key", "x", "y").sortWithinPartitions("key", "x", "y", "word")
             .mapInArrow(_near_rows, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", F.col("b.word").alias("near"), (-F.col("b.n")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, form`` without a cycle. Every pass doubles the steps
    taken, so a chain of n forms takes about log n passes; each is stored."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "forms")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_chars: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts that is frequent enough."""
    words = stored(word_counts(docs, min_chars, least), "word-counts")
    near = words.join(near_words(words, min_chars), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
                               F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
