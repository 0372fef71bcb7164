"""Pages against extracts: counts of the job, and of plain Python over the same cleaned rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from rentlake.operators.clean import clean_listings
from rentlake.plans import reconcile


def first_rows(df, order):
    kept = {}
    for r in sorted(df.where("id IS NOT NULL").collect(), key=lambda r: tuple(r[c] for c in order)):
        kept.setdefault((r.snapshot, r.id), [r[c] for c in reconcile.COMPARED])
    return kept


def test_nulls_and_missing_listings(spark):
    """Made-up listings: equal nulls don't differ, a null and a value do."""
    fields = "snapshot date, id string, barrio string, precio bigint, area double, habitaciones int, banos double, parqueaderos int"

    def side(*rows):
        return spark.createDataFrame([(*r, 1, 1.0, None) for r in rows], fields).withColumn("snapshot", F.lit("2026-01-05").cast("date"))

    html = side((None, "M1", None, 5, 40.0), (None, "M2", "Centro", None, 40.0), (None, "M3", "Centro", 5, 40.0))
    csv = side((None, "M1", None, 5, 40.0), (None, "M2", "Norte", 7, 40.0), (None, "M4", "Centro", 5, 40.0))
    compared = reconcile.compare_listings(html, csv)
    assert {r.id: r.differs for r in compared.collect()} == {"M1": [], "M2": ["barrio", "precio"], "M3": [], "M4": []}
    days = spark.sql("SELECT DATE '2026-01-05' AS snapshot UNION ALL SELECT DATE '2026-01-08'")
    assert [tuple(r)[1:] for r in reconcile.reconciliation(compared, days).orderBy("snapshot").collect()] == [
        (2, 1, 1, 1, 1, 0, 0, 0, 0), (0,) * 9]
