"""Facts rebuilt by day, requests answered as of their date, and demand against supply."""

from __future__ import annotations

import glob
import os
import random
import statistics
import tempfile
from datetime import date

import pytest

from rentlake.operators import demand
from rentlake.plans import backfill
from rentlake.sources import landing


def page(*cards):
    """A made-up result page; a card is (id, rent, area, title)."""
    return "".join(f"<div class='property-card__container'><a href='/x/{i}'></a><div class='property-card__detail-title'><h2>{t}</h2></div>"
                   f"<div class='property-card__detail-price'>$ {p}</div><div class='pt-main-specs--feature'>{a} m2</div></div>" for i, p, a, t in cards)


def files_by_day(table):
    found = {}
    for path in glob.glob(f"{table}/portal=*/snapshot=*/*.parquet"):
        found.setdefault(tuple(part.split("=")[1] for part in path.split("/")[-3:-1]), set()).add((os.path.basename(path), os.path.getmtime(path)))
    return found


def figures(spark, facts):
    return {(r.portal, r.snapshot): tuple(r)[2:] for r in backfill.day_figures(spark, facts).collect()}


def test_one_day_runs_again_and_leaves_the_others(spark, scratch_dir):
    out = tempfile.mkdtemp(dir=scratch_dir)
    schema = "page_id bigint, path string, saved_at timestamp, html string"
    sale = ("M3", "900.000", 10, "Casa En Venta")
    rows = [(2, "007/2026-01-05/a.html", None, page(("M1", "800.000", 40, "B"))),
            (1, "007/2026-01-05/a.html", None, page(("M1", "600.000", 40, "A"), ("M2", "500.000", 10, "A"), sale)),
            (3, "007/2026-01-08/a.html", None, page(("M1", "700.000", 35, "A"))), (4, "/2026-01-08/a.html", None, ""),
            (5, "undated/a.html", None, page(sale))]
    landing.land_pages(spark.createDataFrame(rows, schema), f"{out}/pages")
    backfill.backfill_days(spark, f"{out}/pages", f"{out}/facts")
    first = figures(spark, f"{out}/facts")
    assert first == {("007", "2026-01-05"): (2, 4, 2, 1, 550_000.0, 32_500.0), ("007", "2026-01-08"): (1, 1, 1, 1, 700_000.0, 20_000.0),
                     ("", "2026-01-08"): (1, 0, 0, 0, None, None)}
    files = files_by_day(f"{out}/facts")

    # The day is saved again and now holds a sale only: its old facts go, all other files stay.
    landing.land_pages(spark.createDataFrame([(9, "007/2026-01-05/b.html", None, page(sale))], schema), f"{out}/pages")
    backfill.backfill_days(spark, f"{out}/pages", f"{out}/facts", [("007", "2026-01-05")])
    day = ("007", "2026-01-05")
    assert figures(spark, f"{out}/facts") == first | {day: (1, 1, 0, 0, None, None)}
    again = files_by_day(f"{out}/facts")
    assert {k: v for k, v in again.items() if k != day} == {k: v for k, v in files.items() if k != day}
    assert backfill.read_fact_days(spark, f"{out}/facts", [day]).count() == 0
    assert backfill.read_fact_days(spark, f"{out}/facts", [("007", "2026-01-08")]).first().id == "M1"
    backfill.backfill_days(spark, f"{out}/pages", f"{out}/facts", [])
    assert files_by_day(f"{out}/facts") == again


def test_no_dated_page_gives_no_day(spark, scratch_dir, tmp_path):
    spark.createDataFrame([(1, "x/a.html", None, "")], "page_id bigint, path string, saved_at timestamp, html string").write.parquet(f"{tmp_path}/listing_pages.parquet")
    assert backfill.snapshot_fact_backfill(spark, str(tmp_path), tempfile.mkdtemp(dir=scratch_dir)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_demand_against_every_candidate(spark, seed):
    """Made-up requests and listings, most of them in one neighbourhood and at one price."""
    rng = random.Random(seed)
    barrios = ["Hot"] * 6 + ["Calm", "Quiet", "Only listed", None]
    listings = [(rng.choice(barrios), rng.choice([900_000, 900_000, rng.randint(4, 60) * 100_000, None]), rng.choice([None, 1, 2, 5]),
                 rng.choice([None, 1e4, 1e4, 1e4])) for _ in range(150)]
    asked = [(i, rng.choice(["income", "budget"]), rng.choice([None, 1.5e6, rng.uniform(1e5, 2e7)]), rng.choice([0.0, 0.1, 2.0]),
              rng.choice([None, 0, 1, 3, 6]), rng.choice([None, [], ["Hot"], ["Hot", "Hot", None], ["Calm", "Nowhere"], ["Quiet", "Hot"]])) for i in range(250)]
    supply = spark.createDataFrame(listings, "barrio string, precio bigint, habitaciones int, valor_m2 double").repartition(3)
    requests = spark.createDataFrame(asked, "request_id bigint, mode string, amount double, tolerance double, min_bedrooms int, barrios array<string>")
    expected = {}
    for b in {b for b, *_ in listings if b} | {b for *_, names in asked for b in names or [] if b}:
        mine = [(a * 0.3 if mode == "income" and a else a, tol, beds) for _, mode, a, tol, beds, names in asked if b in (names or [])]
        served = [any(x == b and p and v and 0.6 * a <= p <= a * (1 + tol) and (not beds or (h or 0) >= beds) for x, p, h, v in listings)
                  for a, tol, beds in mine if a]
        budgets = [a for a, _, _ in mine if a]
        expected[b] = (sum(x == b for x, *_ in listings), len(mine), len(mine) - sum(served), statistics.median(budgets) if budgets else None)
    got = {r.barrio: tuple(r)[1:] for r in demand.neighbourhood_demand(requests, supply).collect()}
    assert got.keys() == expected.keys()
    for b, row in got.items():
        assert row[:3] == expected[b][:3] and row[3] == (pytest.approx(expected[b][3]) if expected[b][3] else None), b
    assert demand.neighbourhood_demand(requests.limit(0), supply.limit(0)).count() == 0
