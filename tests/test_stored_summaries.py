"""The word index and the market cube: kept up to date piece by piece, answered from their tables."""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rentlake.operators import cube, word_index

ROWS = "id string, snapshot date, seq bigint, barrio string, servicio string, precio bigint"


def made_up_history(n=160, seed=4):
    """Listings that change title, neighbourhood or rent between three dates; some values are missing."""
    rng = random.Random(seed)
    titles = ["Loft Amoblado", "loft 2-B", "Casa (amoblada)", "Ático m² 30", "  ", None, "LOFT amoblado con vista", "Con_guion"]
    return [(f"M{rng.randint(1, 40)}", date(2026, 1, 5) + timedelta(days=3 * (i * 3 // n)), i, rng.choice(["Río Alto", "Alto", None, "Bajo Río"]),
             rng.choice(titles), rng.choice([None, 900_000, 1_200_000, 1_500_000])) for i in range(n)]


@pytest.fixture(scope="module")
def indexes(spark, scratch_dir):
    """The same rows indexed at once and date by date, the newest date twice."""
    rows = spark.createDataFrame(made_up_history(), ROWS).coalesce(2).cache()
    once, by_date = (tempfile.mkdtemp(dir=scratch_dir) for _ in range(2))
    word_index.add_to_index(rows, once)
    dates = sorted({r[1] for r in made_up_history()})
    for day in [*dates, dates[-1]]:
        word_index.add_to_index(rows.where(F.col("snapshot") == day), by_date)
    return once, by_date


def test_index_by_date_equals_index_at_once(spark, indexes):
    once, by_date = (sorted(map(tuple, word_index.word_figures(spark, s).collect())) for s in indexes)
    assert once == by_date
    latest = {r[0]: r for r in made_up_history()}
    words = [row for row in latest.values() if "loft" in (row[4] or "").lower()]
    assert {w: n for w, n, _ in once}["loft"] == len(words)
    assert {"2", "b", "m", "30", "río", "guion"} <= {w for w, *_ in once}


def test_an_unchanged_snapshot_adds_no_rows(spark, indexes):
    store = indexes[1]
    before = [spark.read.parquet(f"{store}/{t}").count() for t in ("listings", "postings")]
    rows = made_up_history()
    newest = [r for r in rows if r[1] == rows[-1][1]]
    word_index.add_to_index(spark.createDataFrame(newest, ROWS), store)
    assert [spark.read.parquet(f"{store}/{t}").count() for t in ("listings", "postings")] == before


@pytest.mark.parametrize("keyword", ["loft", "OFT", "t amo", "2-b", "m² 3", "(", "con_", "alto", "río al", "nothing here", ""])
def test_search_equals_a_scan(spark, indexes, keyword):
    latest = {r[0]: r for r in made_up_history()}
    expected = {i for i, r in latest.items() if not keyword or any(keyword.lower() in (t or "").lower() for t in r[3:5])}
    assert {r.id for r in word_index.find_listings(spark, indexes[1], keyword).collect()} == expected


def test_exact_words_reach_the_files(spark, indexes):
    plan = word_index.postings(spark, indexes[0], F.col("palabra") == "loft")._jdf.queryExecution().toString()
    assert "EqualTo(palabra,loft)" in plan


LISTINGS = "export_date string, barrio string, tipo string, habitaciones int, precio bigint, valor_m2 double, area double"


def made_up_exports(n=9_000, seed=6):
    """Two exports; most listings share one cell, more than a sketch keeps."""
    rng = random.Random(seed)
    return [(f"2026-01-{5 + i % 2}", rng.choice(["Hot"] * 8 + ["Calm", "", None]), rng.choice(["A", "A", "B"]), rng.choice([1, 1, 1, 2, None]),
             rng.choice([None, rng.randint(1, 10**9)]), rng.lognormvariate(3, 2), None if i % 3 else float(i)) for i in range(n)]


def assert_median(value, values):
    values = sorted(v for v in values if v is not None)
    if not values:
        assert value is None
        return
    positions = [i for i, v in enumerate(values, 1) if v == value]
    assert min(abs(p - (len(values) + 1) / 2) for p in positions) <= 0.01 * len(values) + 1


def test_cube_of_exports_added_one_by_one(spark, scratch_dir):
    rows, store = made_up_exports(), tempfile.mkdtemp(dir=scratch_dir)
    listings = spark.createDataFrame(rows, LISTINGS).repartition(3).cache()
    for day in ("2026-01-5", "2026-01-6", "2026-01-5"):
        cube.summarise_exports(listings.where(F.col("export_date") == day), store)
    summaries = cube.read_summaries(spark, store)
    found = {tuple(r)[:4]: r for r in cube.market_cube(summaries).collect()}
    expected = {}
    for r in rows:
        for mask in range(8):
            key = [r[1 + i] if mask >> i & 1 else None for i in range(3)]
            fixed = [name for i, name in enumerate(cube.FACETS) if mask >> i & 1]
            if sum(v is not None for v in key) == len(fixed):
                expected.setdefault((",".join(fixed), *key), []).append(r)
    assert found.keys() == expected.keys()
    for key, mine in expected.items():
        r, rents = found[key], [m[4] for m in mine if m[4] is not None]
        assert (r.inmuebles, r.media_precio) == (len(mine), pytest.approx(sum(rents) / len(rents)) if rents else None)
        for value, at in ((r.mediana_precio, 4), (r.mediana_valor_m2, 5), (r.mediana_area, 6)):
            assert_median(value, [m[at] for m in mine])

    several = cube.slice_figures(summaries, barrio=["Hot", "Calm"], habitaciones=[1]).first()
    mine = [r for r in rows if r[1] in ("Hot", "Calm") and r[3] == 1]
    assert several.inmuebles == len(mine)
    assert_median(several.mediana_valor_m2, [m[5] for m in mine])
    assert tuple(cube.slice_figures(summaries, barrio=["Nowhere"]).first()) == (0, None, None, None, None)
    with pytest.raises(ValueError, match="colour"):
        cube.slice_figures(summaries, colour=["red"])
