"""Market figures of a small made-up table against plain Python over the same rows."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentlake.operators import dashboard, market, summary
from rentlake.operators.clean import with_price_per_m2, with_property_type

BARRIOS = ["Alameda", "Bosque", "Colina", "Dársena", None]
FIELDS = "export_row bigint, id string, barrio string, servicio string, precio bigint, area double, habitaciones int, banos double, parqueaderos int"


def made_up_row(i):
    """Every column steps through its values at a pace of its own; some values are missing."""
    return (i, f"M{i}", BARRIOS[(i * 3 + i // 5) % 5], "Apartaestudio" if i % 7 == 3 else "Apartamento", None if i == 9 else 700_000 + 130_000 * (i * 8 % 23),
            None if i == 4 else 24.0 + 5.5 * (i * 6 % 19), 1 + i % 3, 1 + i % 4 / 2, i % 2)


ROWS = [dict(zip([f.split()[0] for f in FIELDS.split(", ")], made_up_row(i), strict=True)) for i in range(22)]
for row in ROWS:
    row["valor_m2"] = row["precio"] / row["area"] if row["precio"] and row["area"] else None


def column(name, rows=ROWS):
    return [r[name] for r in rows if r[name] is not None]


def by(key, value, figure=statistics.median, rows=ROWS):
    groups = defaultdict(list)
    for r in rows:
        if r[key] is not None and r[value] is not None:
            groups[r[key]].append(r[value])
    return {k: figure(v) for k, v in groups.items()}


def best(figures, k):
    return sorted(figures.items(), key=lambda item: (-item[1], item[0]))[:k]


@pytest.fixture(scope="module")
def fact(spark):
    df = spark.createDataFrame([made_up_row(i) for i in range(22)], FIELDS).withColumn("link", F.concat(F.lit("/"), "id"))
    return with_property_type(with_price_per_m2(df)).coalesce(1).cache()


def pairs(df, *names):
    return {r[names[0]]: r[names[1]] if len(names) == 2 else tuple(r[n] for n in names[1:]) for r in df.collect()}


def test_extremes_and_counts(fact):
    ends = pairs(market.price_extremes(fact), "extreme", "precio")
    assert ends == {"max": max(column("precio")), "min": min(column("precio"))}
    assert market.neighbourhood_count(fact).first().barrios == 4


def test_shares_segments_and_rankings(fact):
    offers = by("barrio", "id", len)
    assert pairs(market.offer_distribution(fact), "barrio", "cantidad_ofertas") == offers
    assert [tuple(r) for r in market.top_by_offers(fact, 2).orderBy("rank").select("barrio", "ofertas").collect()] == best(offers, 2)
    medians = by("barrio", "precio")
    order = sorted(medians, key=medians.get)
    labels = {r.barrio: r.segmento for r in market.price_segments(fact).collect()}
    assert labels[order[0]] == "Segmento bajo" and labels[order[-1]] == "Segmento alto"
    top = market.top_price_segments(fact, 3).orderBy("rank").collect()
    assert [(r.barrio, r.mediana) for r in top] == best(medians, 3)
    assert len({r.segmento for r in top}) == 3
    assert pairs(market.m2_ranking(fact), "barrio", "mediana_valor_m2") == pytest.approx(by("barrio", "valor_m2"))


def test_means_by_rooms(fact):
    assert pairs(market.mean_price_by(fact, "banos"), "banos", "precio_promedio") == pytest.approx(by("banos", "precio", statistics.mean))
    assert pairs(market.mean_price_by(fact, "habitaciones"), "habitaciones", "precio_promedio") == pytest.approx(
        by("habitaciones", "precio", statistics.mean))
    means, steps = by("parqueaderos", "precio", statistics.mean), market.impact_by(fact, "parqueaderos", "cant").orderBy("cant").collect()
    assert [r.variacion_vs_anterior for r in steps] == [None, pytest.approx(means[1] - means[0])]


def test_area_bins_hold_every_listing_with_an_area(fact):
    bins = market.impact_area(fact).orderBy("bin").collect()
    assert (bins[0].lo, bins[-1].hi) == (min(column("area")), max(column("area")))
    for b in bins:
        inside = [r["precio"] for r in ROWS if r["area"] and r["precio"] and (b.lo < r["area"] <= b.hi or b.bin == 0 and r["area"] == b.lo)]
        assert (b.total_inmuebles, b.precio_promedio) == (len(inside), pytest.approx(statistics.mean(inside)))


def test_correlation_and_comparables(fact):
    both = [(r["precio"], r["area"]) for r in ROWS if r["precio"] and r["area"]]
    found = {r.variable: r for r in market.correlation_matrix(fact).collect()}
    assert found["precio"].area == pytest.approx(statistics.correlation(*zip(*both, strict=True)))
    same = [r for r in ROWS if (r["habitaciones"], r["banos"], r["parqueaderos"]) == (2, 1.5, 1)]
    units = market.comparable_units(fact, bedrooms=2, bathrooms=1.5).orderBy("rank").collect()
    assert same and [(r.barrio, r.mediana) for r in units] == best(by("barrio", "precio", rows=same), 5)


def test_relative_value_premium_and_cheapest(fact):
    medians = by("barrio", "valor_m2")
    expected = {r["export_row"]: r["valor_m2"] / medians[r["barrio"]] if r["barrio"] and r["valor_m2"] else None for r in ROWS}
    got = pairs(market.relative_value(fact, ["export_row"]), "export_row", "valor_relativo")
    assert {k: v for k, v in got.items() if v} == pytest.approx({k: v for k, v in expected.items() if v}) and len(got) == 22
    city = statistics.median(column("valor_m2"))
    assert pairs(dashboard.premium_index(fact), "barrio", "indice_premium") == pytest.approx({b: m / city for b, m in medians.items()})
    cheap = sorted((r["valor_m2"], r["export_row"]) for r in ROWS if r["valor_m2"])[:4]
    assert [r.export_row for r in market.cheapest_per_m2(fact, 4).orderBy("rank").collect()] == [row for _, row in cheap]


def test_facets_and_enriched_listings(fact):
    values = defaultdict(set)
    for r in dashboard.facet_domains(fact).collect():
        values[r.facet].add(r.text_value if r.text_value is not None else r.num_value)
    assert values["barrio"] == set(column("barrio")) and values["banos"] == set(column("banos"))
    assert values["tipo"] == {"Apartaestudio", "Apartamento"}
    assert values["precio_min"] == {min(column("precio"))} and values["area_max"] == {max(column("area"))}
    offers, medians = by("barrio", "id", len), by("barrio", "precio")
    rows = dashboard.enrich_listings(fact).collect()
    assert len(rows) == 22
    for r in rows:
        assert (r.cantidad_ofertas, r.mediana) == (offers.get(r.barrio), medians.get(r.barrio))


def test_constant_column_in_many_files(spark, scratch_dir):
    """Partial sums of several files must not turn a constant into a correlation."""
    rows = [(1_000_000 + 7_919 * (i * i % 101), 30.0 + i % 37, i % 4, 0.1, 1) for i in range(196)]
    path = f"{scratch_dir}/constant"
    spark.createDataFrame(rows, "precio long, area double, habitaciones int, banos double, parqueaderos int").repartition(4).write.parquet(path)
    for r in market.correlation_matrix(spark.read.parquet(path)).collect():
        assert r.banos is None and r.parqueaderos is None
        assert (r.precio is None) == (r.variable in ("banos", "parqueaderos"))


def test_constant_columns_and_one_neighbourhood(spark, fact):
    same = fact.withColumn("habitaciones", F.lit(2)).withColumn("barrio", F.lit("Alameda"))
    corr = {r.variable: r for r in market.correlation_matrix(same).collect()}
    assert corr["habitaciones"].precio is None and corr["habitaciones"].habitaciones is None
    assert {r.segmento for r in market.price_segments(same).collect()} == {"N/D"}
    assert market.impact_area(fact.withColumn("area", F.lit(50.0))).count() == 0
