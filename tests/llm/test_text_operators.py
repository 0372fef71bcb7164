"""Text operators against plain Python on made-up documents, and their defined odd cases."""

from __future__ import annotations

import glob
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from brute import groups, made_up_documents, shared_lines, without_repeats, words
from pyspark.sql import functions as F

from rentlake.llm import jaccard_join, language, line_dedup, pieces, quality, repeats, sequences
from rentlake.llm.words import scan

SCHEMA = "doc_id long, text string, keep string, score double"  # the last two clash with operators' own names


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with a null id, repeated rows and an id with two texts."""
    text = " ".join(f"w{i}" for i in range(40))
    return spark.createDataFrame([(None, text, None, None), (1, text, "a", 1.0), (1, text, "a", 1.0), (1, "other", "b", None),
                                  (2, None, None, None), (3, text, "c", 0.0)], SCHEMA)


def test_shared_lines(docs, rows):
    got = {r["doc_id"]: r for r in line_dedup.with_kept_text(docs).collect()}
    expected = shared_lines(rows)
    assert {i: r["kept_text"] for i, r in got.items()} == expected
    assert sum(r["n_dropped"] for r in got.values()) > 0
    assert all(r["keep"] == "x" for r in got.values())


def test_shared_lines_odd_rows(odd):
    got = line_dedup.with_kept_text(odd, min_docs=2).collect()
    assert len(got) == 6
    assert {r["n_dropped"] for r in got if r["doc_id"] == 3} == {0}
    assert {r["n_dropped"] for r in got if r["doc_id"] == 1 and r["text"] != "other"} == {1}
    assert line_dedup.with_kept_text(odd.limit(0)).count() == 0


def test_rows_of_a_line_found_everywhere_are_spread():
    n = 100
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([7] * n, pa.int32()), pa.array(["a line in every document"] * n)],
                                       names=["doc_id", "text_key", "text"])
    (rows,) = line_dedup._line_rows([batch], 20, 3)
    sent = [r for r in rows.to_pylist() if r["settled"]]
    assert len(sent) == n - 3 and len({r["key_hi"] for r in sent}) == n - 3


def test_repeated_passages(docs, rows):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.without_repeats(docs).collect()}
    assert got == without_repeats(rows)


def test_repeated_passages_odd_rows(odd):
    got = repeats.without_repeats(odd).collect()
    assert len(got) == 6
    assert {(r["doc_id"], r["n_words"]): r["n_removed"] for r in got} == {(None, 40): 0, (1, 40): 40, (1, 1): 0, (2, 0): 0, (3, 40): 40}
    assert repeats.without_repeats(odd.limit(0)).count() == 0


def test_repeated_passages_half_equal_hashes(spark):
    """Two made-up passages that share a phrase and half of their hash are still different."""
    texts = [" ".join([*(f"p1417x{i}" for i in range(8)), *(f"{k}w{i}" for i in range(12))]) for k in (31913, 35904)]
    data = "".join(texts).encode()
    found = scan(np.frombuffer(data, np.uint8), np.array([0, len(texts[0]), len(data)]))
    a, b = found.windows(20)[1].tolist()
    assert a != b and a >> 32 == b >> 32
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert [r["n_removed"] for r in repeats.without_repeats(rows).collect()] == [0, 0]


def test_repeated_passages_of_common_phrases(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "COMMON", 2)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.without_repeats(docs).collect()}
    assert got == without_repeats(rows)


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 60)])
def test_similar_groups(docs, rows, size, percent):
    found = {r["doc_id"]: r["component"] for r in jaccard_join.similar_groups(docs, size, percent).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == groups(rows, size, percent)


def test_similar_groups_without_a_common_centre(spark):
    """Made-up chain: each text shares most words with the next one only."""
    texts = [(i, " ".join(f"w{j}" for j in range(9 * i, 9 * i + 100))) for i in range(12)]
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), 1, 80).collect()
    assert {r["doc_id"]: r["component"] for r in found} == dict.fromkeys(range(12), 0)


def test_similar_groups_odd_rows(odd):
    found = {r["doc_id"]: r["component"] for r in jaccard_join.similar_groups(odd).collect()}
    assert found == {1: 1, 3: 1}
    assert jaccard_join.similar_groups(odd.limit(0)).count() == 0


def test_shared_segments_are_shuffled_once_per_key(spark):
    """Made-up segments: 1, 2 and 3 share two or three of them, 4 meets 3 on a segment of its own."""
    rows = [(k, d, 50, d != 4) for k, members in enumerate([(1, 2, 3), (1, 2, 3), (2, 3), (3, 4), (4, 5)]) for d in members]
    buckets = spark.createDataFrame(rows, jaccard_join.BUCKETS.removesuffix(", twin long"))
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "node long, component long")
    hubs, still_open = jaccard_join._hub_pairs(buckets), jaccard_join._open_segments(buckets, groups)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (hubs, still_open)]
    assert shuffles[0] <= 4 and shuffles[1] <= 3
    assert {(r["a"], r["b"]) for r in hubs.collect()} == {(3, 1), (3, 2), (3, 4)}
    assert {(r["key"], r["doc_id"], r["component"], r["parts"]) for r in still_open.collect()} == {(3, 3, 1, 1), (3, 4, 4, 1), (4, 4, 4, 1), (4, 5, 5, 1)}


def test_segments_cover_the_threshold():
    """The segments' tolerances always add up to more than the largest possible difference."""
    starts = jaccard_join.size_bands(85, 20_000)
    for low, end in zip(starts[:-1], starts[1:], strict=True):
        count, tolerant, spare = jaccard_join.segments(int(low), int(end) - 1, 85)
        widest = (int(end) - 1) + (int(end) - 1) * 100 // 85
        assert count - spare + tolerant > 15 * widest // 185


def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_piece_round_trip(spark, rows):
    odd_texts = ["  two  runs ", "▁mark ▁▁ in▁side", "a　b\x00c", " \n \t", "<s> </s>", "🙂 ﬁn"]
    texts = [t for _, t in rows] + odd_texts
    model = pieces.model_bytes()
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = data.withColumn("ids", pieces.encode(F.col("text"), model)).withColumn("back", pieces.decode(F.col("ids"), model))
    for r in coded.collect():
        expected = library().encode(r["text"] or "")
        assert r["ids"] == expected
        assert r["back"] == library().decode(expected)


def test_piece_table_overflow():
    import pyarrow as pa
    texts = [f"alpha{i} beta{i % 7} gamma" for i in range(500)]
    encoder = pieces.PieceEncoder(pieces.model_bytes(), table_words=50)
    ids = [encoder.encode(pa.array([t]))[0].tolist() for t in texts]
    assert ids == [library().encode(t) for t in texts]


def test_permutation_is_a_bijection():
    for total in (1, 2, 3, 17, 1000, 70_001):
        slots = sequences.permuted(np.arange(total), total, key=9)
        assert np.array_equal(np.sort(slots), np.arange(total))
        assert np.array_equal(sequences.permuted(slots, total, key=9, inverse=True), np.arange(total))


def test_training_order_shards(docs, rows, scratch_dir):
    path = f"{scratch_dir}/shards"
    places = sequences.write_training_order(docs, pieces.model_bytes(), path, length=32, shard_text_bytes=20_000).collect()
    layout = sequences.record_type(32, "<u2")
    shards = {int(re.search(r"part-(\d+)", f)[1]): np.fromfile(f, layout) for f in glob.glob(f"{path}/part-*")}
    assert len(shards) > 3
    assert sorted(r["slot"] for r in places) == list(range(sum(map(len, shards.values()))))
    ids = {i: [] for i, _ in rows}
    for r in sorted(places, key=lambda r: (r["doc_id"], r["piece"])):
        record = shards[r["shard"]][r["byte_offset"] // layout.itemsize]
        assert record["end"] == sequences.END_ID and not record["ids"][r["n_tokens"]:].any()
        assert (record["doc_id"], record["piece"]) == (r["doc_id"], r["piece"])
        ids[r["doc_id"]] += record["ids"][:r["n_tokens"]].tolist()
    assert ids == {i: library().encode(t or "") for i, t in rows}

    for slot in (0, len(places) // 2, len(places) - 1, len(places)):
        later = sequences.read_training_order(docs.sparkSession, path, slot, length=32)
        expected = sorted((r["slot"], r["doc_id"], r["piece"], shards[r["shard"]][r["byte_offset"] // layout.itemsize]["ids"][:r["n_tokens"]].tolist())
                          for r in places if r["slot"] >= slot)
        assert sorted(map(tuple, later.collect())) == expected


def test_training_order_of_nothing(docs, scratch_dir):
    assert sequences.write_training_order(docs.limit(0), pieces.model_bytes(), f"{scratch_dir}/none").count() == 0
    unnamed = docs.where("text <> ''").limit(1).select(F.lit(None).cast("long").alias("doc_id"), "text")
    found = sequences.write_training_order(unnamed, pieces.model_bytes(), f"{scratch_dir}/unnamed").collect()
    assert found and {r["doc_id"] for r in found} == {None}


def test_text_statistics(docs, rows):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, None).collect()}
    for i, text in rows:
        found = words(text)
        windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
        repeated = {at for k, w in enumerate(windows) if windows.count(w) > 1 for at in range(k, k + 8)} if len(found) < 5000 else set()
        lines = [line for line in (text or "").split("\n") if words(line)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row["kept"] != row["base_failed"]


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3)).astype(np.float32)
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3) | (rng.random(3000) < 0.05)).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((trees.score(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.9
    line = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
    line[:, :, 0] = np.linspace(0, 1, 40)
    score = trees.score(line.reshape(-1, 3)).reshape(50, 40)
    assert (np.diff(score, axis=1) <= 1e-12).all()


def test_language_by_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !? 34", "en"), (4, "the cat and the dog", "en"), (5, "der Hund und die Katze", "de"), (6, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("doc_id", language.language_of(F.col("text"), language.fit_languages(docs)).alias("p")).collect()
    langs = {r["doc_id"]: r["p"]["lang"] for r in found}
    assert [langs[i] for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert language.fit_languages(docs.where("lang IS NULL")) is None


@pytest.mark.parametrize("languages", [1, 2, 4, 5, 9, 40])
def test_codewords_differ(languages):
    codes = language.codebook(languages)
    assert len({tuple(c) for c in codes}) == languages


