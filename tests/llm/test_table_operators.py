"""Neighbour search, URL filter, source mixing and the pipeline on small made-up tables."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from brute import made_up_documents
from pyspark.sql import functions as F

import corpus_pipeline
from rentlake.llm import components, mixing, neighbours, url_filter
from rentlake.llm.tables import stored


def test_neighbours_recall(spark):
    """Made-up vectors of different lengths, with copies and invalid rows."""
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    x[7] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, [1.0] * 24), rows[3]]
    data = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") % 40 == 0, k=10).collect()
    exact, hits = x.astype(float), 0
    for q in range(0, 3000, 40):
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        score = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        assert [r["score"] for r in mine] == pytest.approx([score[r["vec_id"]] for r in mine], abs=1e-12)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits / 750 >= 0.9


def test_neighbours_of_few_vectors(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0.5), (2, 0.5)]
    assert neighbours.nearest_neighbours(data.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbours_recall_of_stored_vectors(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = spark.read.parquet(f"{path}/embeddings.parquet").where("embedding IS NOT NULL AND vec_id IS NOT NULL").collect()
    rows = {r["vec_id"]: r["embedding"] for r in rows if None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    ids, x = np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)], float)
    found = neighbours.embedding_neighbours(spark, path).collect()
    hits = wanted = 0
    for q in ids[ids % 20 == 0]:
        best = ids[np.argsort(-(x @ rows[q]), kind="stable")]
        best = set(best[best != q][:20].tolist())
        hits, wanted = hits + len(best & {r["vec_id"] for r in found if r["query_id"] == q}), wanted + len(best)
    assert hits >= 0.9 * wanted


def test_url_rules_and_trust(spark):
    """Made-up pages: a linking host shares the distrust of the blocked host it links to."""
    link = '<a href="http://bad.net/x">x</a>'
    rows = [(1, "http://Bad.NET/x?q", ""), (2, "http://friend.info/a", link), (3, "http://calm.info/b#c", ""), (4, None, None),
            (5, "no scheme", ""), (6, "http://a.example.net/en/1", '<a href="//liked.info/">y</a>'), (7, "http://liked.info", link),
            (8, "http://example.com/de/1", ""), (9, "http://example.com/en", ""), (9, "http://example.com/en", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).collect()
    assert len(found) == 10
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert got[1] == ("bad.net", "/x", "net/", "block")
    assert got[2] == ("friend.info", "/a", None, "block")
    assert got[3] == ("calm.info", "/b", None, "allow")
    assert got[4] == ("", "", None, "allow") and got[5] == ("", "", None, "allow")
    assert got[6] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[7] == ("liked.info", "", None, "allow")
    assert got[8][2:] == ("example.com/de/", "block") and got[9][2:] == (None, "allow")


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0, 1.0), ("a", "y", 500.0, 1.0), ("b", "x", 500.0, 2.0), ("b", None, 500.0, 0.0)],
                                   "top string, leaf string, tokens double, weight double")
    parts = {(r["top"], r["leaf"]): r["part"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 400, 1).collect()}
    assert parts == {("a", "x"): 10.0, ("a", "y"): 190.0, ("b", "x"): 200.0}
    full = {(r["top"], r["leaf"]): r["part"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 1e6, 1).collect()}
    assert full == {("a", "x"): 10.0, ("a", "y"): 500.0, ("b", "x"): 500.0}


def test_leaves_without_weight_leave_no_budget_unspent(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0, 1.0), ("a", "y", 900.0, 0.0), ("b", "x", 500.0, 1.0), ("b", "y", 50.0, None)],
                                   "top string, leaf string, tokens double, weight double")
    parts = {(r["top"], r["leaf"]): r["part"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 600, 1).collect()}
    assert parts == {("a", "x"): 100.0, ("b", "x"): 500.0}


def test_mix_meets_budgets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
                                    F.lit(10).alias("size"), F.lit("kept").alias("copies"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 2.0)], "source string, weight double")
    taken = mixing.mixed(docs, weights, ["source"], F.col("size"), 24_000, max_epochs=3)
    sums = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    assert sums == {"small": 8_000, "large": 16_000}
    assert mixing.mixed(docs.limit(0), weights, ["source"], F.col("size"), 100).count() == 0


def test_encoding_keeps_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a text", "x", 7, 8)], "doc_id long, text string, ids string, n_tokens int, n_tokens_before int")
    row = corpus_pipeline.encode_texts(spark, docs, "").first()
    assert (row["ids_before"], row["n_tokens_before_before"], row["n_tokens_before"], row["decodes"]) == ("x", 7, 8, True)


def test_mixing_keeps_a_length_class_column(spark):
    docs = spark.createDataFrame([(i, "some words", "en", "s", "KEEP") for i in range(9)], "doc_id long, text string, lang string, source string, length_class string")
    assert {r["length_class"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} == {"KEEP"}


def test_workers_need_no_installed_package(tmp_path):
    """Tasks run although the workers cannot import the library."""
    code = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(mixing.__file__.rsplit("/", 1)[0]))!r})
from pyspark.sql import SparkSession
from rentlake.llm import collocations, jaccard_join, spelling
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate())
docs = spark.createDataFrame([(i, "en", "seven words that are the same everywhere") for i in range(3)], "doc_id long, lang string, text string")
print("groups", sorted(map(tuple, jaccard_join.similar_groups(docs).collect())))
print("phrases", collocations.collocations(docs, least=3).count(), "words", spelling.word_counts(docs).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300, check=False)
    assert "groups [(0, 0), (1, 0), (2, 0)]" in done.stdout, done.stderr[-2000:]
    assert "phrases 5 words 3" in done.stdout


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | {80: 80, 90: 80}


def test_pipeline_stages(spark):
    """Made-up documents with repeated rows, null columns and extra columns that clash with the operators' own."""
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}" if i % 5 else None, 1, "x") for i, t in made_up_documents(60)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, lang string, source string, n_chars long, component string")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = stored(stage(spark, docs, ""), "stage")
    assert docs.where("NOT decodes").count() == 0
    assert docs.count() > 10


def test_distrust_reaches_far_hosts_of_a_small_seed(spark):
    """A chain of made-up hosts leads to a blocked one that holds a millionth of all distrust."""
    n = 22
    seeds = spark.createDataFrame([("elsewhere", 0.0, 1e6), ("h0", 0.0, 1.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1.0, 1.0) for i in range(n)],
                                  "source string, target string, share double, back_share double")
    ranks = {r["host"]: r["distrust"] for r in url_filter.spread_trust(seeds, links).collect()}
    assert ranks[f"h{n}"] == pytest.approx(0.15 * 0.85 ** n / (1e6 + 1))
