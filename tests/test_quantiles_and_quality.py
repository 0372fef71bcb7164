"""Exact quantiles at any group size, deduplication and the quality rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators import quality


def test_quantiles_equal_percentile(spark):
    """One group holds most rows; null groups, null, NaN, negative and zero values occur."""
    rng = random.Random(7)
    odd = [None, 0.0, -0.0, float("nan"), float("inf"), -1.5, 5e-324]
    rows = [(rng.choice(["a"] * 8 + ["b", None]), rng.choice([rng.choice(odd), float(rng.randint(-9, 30)), rng.random() * 90]),
             rng.randint(1, 10**6)) for _ in range(2500)] + [("empty", None, None)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    qs = [Quantile("m", "v", 0.5), Quantile("p1", "v", 0.1), Quantile("p9", "v", 0.9), Quantile("top", "v", 1.0), Quantile("w5", "w")]
    plain = [F.percentile(q.value, F.lit(q.prob)).alias(q.name) for q in qs]
    for keys in (["k"], []):
        found = aggregate_with_quantiles(df, keys, [F.count("*").alias("n")], qs, small_input=0).collect()
        expected = df.groupBy(*keys).agg(F.count("*").alias("n"), *plain).collect()
        assert sorted(map(repr, found)) == sorted(map(repr, expected))
    nothing = aggregate_with_quantiles(df.limit(0), [], [], qs, small_input=-1).collect()
    assert [tuple(r) for r in nothing] == [(None,) * 5]


def rows_frame(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, id string, servicio string, precio bigint")


def test_dedup_keeps_first_row_and_one_null_id(spark):
    rows = [(5, None, "a", 500000), (2, None, "b", 500000), (9, None, "c", 500000),
            (4, "M1", "Apartamento En Venta", 500000), (6, "M1", "x", 500000), (1, "M2", "x", 500000)]
    df = rows_frame(spark, rows)
    kept = sorted(r.seq for r in quality.first_per_id(df, ["seq"]).collect())
    assert kept == [1, 2, 4]
    assert sorted(r.seq for r in quality.first_per_id(df.repartition(5), ["seq"]).collect()) == kept
    fact = quality.prepare_listings(df, ["seq"])
    assert sorted(r.seq for r in fact.collect()) == [1, 2]


def test_price_bounds_and_sale_rule(spark):
    rows = [(1, "a", "x", 399999), (2, "b", "x", 400000), (3, "c", "x", 100000000), (4, "d", "x", 100000001),
            (5, "e", "x", None), (6, "f", "Con Ventanal", 500000), (7, "g", None, 500000), (8, "h", "x", 0)]
    kept = sorted(r.seq for r in quality.prepare_listings(rows_frame(spark, rows), ["seq"]).collect())
    assert kept == [2, 3, 5, 7]


def test_audit_counts_add_up(spark):
    rows = [(1, "M1", "x", 500000), (2, "M1", "x", 500000), (3, "M2", "venta", 500000),
            (4, "M3", "x", 1), (5, None, "x", None), (6, None, "x", 500000)]
    a = quality.quality_audit(rows_frame(spark, rows), ["seq"]).first()
    assert (a.rows_in, a.duplicates, a.sales, a.out_of_range, a.rows_out) == (6, 2, 1, 1, 2)
    dup = {r.id: (r.copies, r.first_seq, r.last_seq) for r in quality.duplicate_report(rows_frame(spark, rows)).collect()}
    assert dup == {"M1": (2, 1, 2)}


@pytest.mark.parametrize("single_pass", [True, False])
def test_rows_without_an_id_can_all_be_kept(spark, single_pass):
    rows = spark.createDataFrame([(1, None), (2, "M1"), (3, None), (4, "M1"), (5, None)], "seq bigint, id string").withColumns(
        {"servicio": F.lit("Casa"), "precio": F.lit(900_000)})
    kept = {keep: sorted(r.seq for r in quality.prepare_listings(rows, ["seq"], single_pass=single_pass, keep_null_ids=keep).collect())
            for keep in (False, True)}
    assert kept == {False: [1, 2], True: [1, 2, 3, 5]}
