"""Dashboard figures under non-default filters, against a direct pandas computation."""

from __future__ import annotations

import math

import pytest

from rentlake.operators import dashboard
from rentlake.plans import exports


@pytest.fixture(scope="module")
def frames(spark, sf001):
    df = exports.load_exports(spark, sf001).persist()
    yield df, df.toPandas()
    df.unpersist()


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a))


def passing(pdf, flt, facets=None):
    m = pdf["precio"].notna()
    if flt.precio_min is not None:
        m &= pdf["precio"] >= flt.precio_min
    if flt.precio_max is not None:
        m &= pdf["precio"] <= flt.precio_max
    m &= pdf["tipo"].isin(flt.tipos)
    if flt.barrios:
        m &= pdf["barrio"].isin(flt.barrios)
    if facets is not None:
        m &= pdf["area"].notna()
        if facets.area_min is not None:
            m &= pdf["area"] >= facets.area_min
        if facets.area_max is not None:
            m &= pdf["area"] <= facets.area_max
        for col in ("habitaciones", "banos", "parqueaderos"):
            values = getattr(facets, col)
            if values is not None:
                m &= pdf[col].isin(values)
        kw = facets.keyword.strip().lower()
        if kw:
            hit = (pdf["barrio"].str.lower().str.contains(kw, regex=True, na=False)
                   | pdf["servicio"].str.lower().str.contains(kw, regex=True, na=False))
            m &= hit
    return pdf[m]


FILTERS = [
    dashboard.MarketFilter(precio_min=2_000_000, precio_max=6_000_000),
    dashboard.MarketFilter(tipos=["Apartaestudio"], barrios=["Los Cerezos", "Villa Olmeda", "Nowhere"]),
    dashboard.MarketFilter(tipos=[]),
]


@pytest.mark.parametrize("flt", FILTERS)
def test_kpis_under_filters(frames, flt):
    df, pdf = frames
    got = dashboard.market_kpis(df, flt).first()
    rows = passing(pdf, flt)
    assert got.inmuebles == len(rows) and got.barrios == rows["barrio"].nunique()
    if len(rows):
        assert close(got.mediana_precio, float(rows["precio"].median()))
        assert close(got.media_precio, float(rows["precio"].astype(float).mean()))
        assert close(got.mediana_valor_m2, float(rows["valor_m2"].median()))
    else:
        assert got.mediana_precio is None and got.media_precio is None


@pytest.mark.parametrize("flt", FILTERS)
def test_offer_share_under_filters(frames, flt):
    df, pdf = frames
    got = {r.barrio: (r.ofertas, r.participacion) for r in dashboard.offer_share(df, flt).collect()}
    base = passing(pdf, dashboard.MarketFilter(flt.precio_min, flt.precio_max, flt.tipos, []))
    rows = passing(pdf, flt)
    counts = rows["barrio"].dropna().value_counts()
    assert set(got) == set(counts.index)
    for b, n in counts.items():
        assert got[b][0] == n and close(got[b][1], n / len(base))


@pytest.mark.parametrize("sort", sorted(dashboard.SEARCH_SORTS))
def test_search_sorts_and_facets(frames, sort):
    df, pdf = frames
    flt = dashboard.MarketFilter(precio_min=1_000_000)
    facets = dashboard.FacetFilter(area_min=40, area_max=120, habitaciones=[2, 3], banos=[1.0, 1.5, 2.0],
                                   keyword="  LOS ")
    got = dashboard.search_listings(df, flt, facets, sort=sort, k=20).orderBy("rank").collect()
    rows = passing(pdf, flt, facets)
    column, descending = dashboard.SEARCH_SORTS[sort]
    ordered = rows.sort_values([column, "export_row"], ascending=[not descending, True], na_position="last")
    assert [r.export_row for r in got] == list(ordered["export_row"].head(20))
    assert all(r.hits == len(rows) for r in got)


def test_search_k_bounds(frames):
    df, _ = frames
    for k in (2, 49):
        with pytest.raises(ValueError):
            dashboard.search_listings(df, k=k)
