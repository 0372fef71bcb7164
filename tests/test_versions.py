"""Listing versions: snapshot by snapshot, all at once, and against the rows they stand for."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from rentlake.plans import versions

ROWS = "id string, snapshot date, barrio string, servicio string, precio bigint, area double, habitaciones int, banos double, parqueaderos int"


def table(df):
    return sorted(map(tuple, df.select(*versions.VERSION).collect()), key=repr)


def test_one_by_one_equals_all_at_once(spark, tmp_path):
    """Made-up listings that change, vanish and come back; one snapshot has none."""
    rng = random.Random(2)
    days = [datetime.date(2026, 1, 5) + datetime.timedelta(days=3 * i) for i in range(6)]
    rows = [(f"M{i}", day, rng.choice(["Centro", None]), "Flat", rng.choice([900_000, 900_000, None]), 40.0, 1, None, 0)
            for day in days if day != days[3] for i in range(8) if rng.random() < 0.8]
    history = spark.createDataFrame(rows, ROWS)
    dates = spark.createDataFrame([(d,) for d in days], "day date")
    whole, store = versions.versions_of(history, dates), str(tmp_path / "store")
    for day in days:
        versions.add_snapshot(history.where(F.col("snapshot") == F.lit(day)), day, store)
    found = versions.read_versions(spark, store)
    assert table(found) == table(whole)
    for day in days:
        on_offer = versions.market_of(found, F.lit(day)).select("id", *versions.STATE).collect()
        assert sorted(map(tuple, on_offer), key=repr) == sorted(((r[0], *r[2:]) for r in rows if r[1] == day), key=repr)
    assert found.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0

    versions.add_snapshot(history.limit(0), days[-1], store)
    assert table(versions.read_versions(spark, store)) == table(whole)
    with pytest.raises(ValueError, match="older"):
        versions.add_snapshot(history, days[0], store)


def test_known_versions(spark):
    """A rent that rises, and a flat that comes back unchanged."""
    d = [datetime.date(2026, 2, n) for n in (1, 4, 7, 10)]
    flat = ("Centro", "Flat")
    rest = (50.0, 2, 1.0, None)
    rows = [("M1", d[0], *flat, 800_000, *rest), ("M1", d[1], *flat, 800_000, *rest), ("M1", d[2], *flat, 850_000, *rest),
            ("M2", d[0], *flat, 700_000, *rest), ("M2", d[2], *flat, 700_000, *rest), ("M2", d[3], *flat, 700_000, *rest)]
    found = versions.versions_of(spark.createDataFrame(rows, ROWS), spark.createDataFrame([(x,) for x in d], "day date"))
    assert [tuple(r)[:4] + (r.precio,) for r in found.orderBy("id", "valid_from").collect()] == [
        ("M1", d[0], d[2], 2, 800_000), ("M1", d[2], d[3], 1, 850_000), ("M2", d[0], d[1], 1, 700_000), ("M2", d[2], None, 2, 700_000)]
