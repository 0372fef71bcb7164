"""Physical plans: filters reach the scan, Python runs only in extraction, and
no window spans the fact table without a partition key."""

from __future__ import annotations

import contextlib
import io

from rentlake.operators import dashboard
from rentlake.plans import exports, lake


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_market_filter_reaches_parquet_scan(spark, sf001):
    flt = dashboard.MarketFilter(precio_min=1_000_000, precio_max=5_000_000, barrios=["Los Cerezos"])
    plan = plan_text(exports.market_kpis(spark, sf001, flt))
    assert "GreaterThanOrEqual(precio,1000000)" in plan and "LessThanOrEqual(precio,5000000)" in plan
    assert "In(barrio, [Los Cerezos])" in plan or "EqualTo(barrio,Los Cerezos)" in plan


def test_python_only_in_extraction(spark, sf001):
    for df in (exports.m2_ranking(spark, sf001), lake.prepare_listings(spark, sf001),
               exports.search_listings(spark, sf001)):
        plan = plan_text(df)
        assert "ArrowEval" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan
    assert "MapInArrow" in plan_text(lake.extract_listings(spark, sf001))


def test_dedup_is_an_aggregate_not_a_window(spark, sf001):
    plan = plan_text(lake.prepare_listings(spark, sf001))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan
    assert "partial_min_by" in plan


def test_fact_rows_are_not_sorted_for_their_first_posting(spark, sf001):
    plan = plan_text(lake.prepare_listings(spark, sf001))
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_rent_changes_carry_no_texts_but_the_id(spark, sf001):
    plan = plan_text(lake.listing_price_changes(spark, sf001))
    assert "SortAggregate" not in plan and "url_img" not in plan


def test_pages_are_parsed_once_per_fact_build(spark, sf001):
    from rentlake.operators import quality
    rows = lake.html_fact_rows(lake.newest_pages(spark, sf001))
    import re
    nodes = re.findall(r"^\(\d+\) MapInArrow", plan_text(quality.prepare_listings(rows, ["path", "pos"])), re.M)
    assert len(nodes) == 1


def test_hot_listing_id_is_combined_map_side(spark):
    from pyspark.sql import functions as F

    from rentlake.operators import quality
    # Made-up rows: one listing id holds a third of them, and nulls another slice.
    rows = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("M1")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("M"), (F.col("id") + 10).cast("string"))).alias("id"),
        F.lit("Apartamento").alias("servicio"), F.lit(1_000_000).cast("bigint").alias("precio"))
    kept = quality.first_per_id(rows.repartition(16), ["seq"])
    plan = plan_text(kept)
    assert "partial_min" in plan
    got = sorted(r.seq for r in kept.collect())
    firsts = {}
    for r in sorted(rows.collect(), key=lambda r: r.seq):
        firsts.setdefault(r.id, r.seq)
    assert got == sorted(firsts.values())
