"""The rent model against a least-squares solve, approximate figures against
their exact counterparts."""

from __future__ import annotations

import numpy as np

from rentlake.plans import exports, model


def test_rent_model_matches_least_squares(spark, sf001):
    fact = exports.refreshed_fact(spark, sf001)
    train = model.training_rows(fact).toPandas()
    X = np.column_stack([np.ones(len(train))] + [train[c].to_numpy() for c in model.MODEL_FEATURES])
    y = train["precio"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    r2 = 1 - ((y - X @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.term: r.coefficient for r in model.rent_price_model(spark, sf001).collect()}
    assert np.allclose([got[t] for t in ["intercept"] + model.MODEL_FEATURES], beta, rtol=1e-6, atol=1e-3)
    assert abs(got["r2"] - r2) < 1e-9


def position_ok(values, chosen):
    """A value whose position is within 1 % of the count (+1) of the median position."""
    vals = sorted(values)
    n = len(vals)
    if n == 0:
        return chosen is None
    target = (n + 1) / 2
    positions = [i + 1 for i, v in enumerate(vals) if v == chosen]
    return any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_approx_medians_within_bounds(spark, sf001):
    fact = exports.load_exports(spark, sf001).collect()
    got = exports.approx_market_medians(spark, sf001).first()
    for col in ("precio", "valor_m2", "area"):
        vals = [float(r[col]) for r in fact if r[col] is not None]
        assert position_ok(vals, got[f"mediana_{col}"]), col
    per = {r.barrio: r.mediana_valor_m2 for r in exports.approx_m2_ranking(spark, sf001).collect()}
    for barrio, med in per.items():
        vals = [r.valor_m2 for r in fact if r.barrio == barrio and r.valor_m2 is not None]
        assert position_ok(vals, med), barrio


def test_approx_neighbourhood_count_within_five_percent(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        exact = exports.neighbourhood_count(spark, tables).first().barrios
        approx = exports.approx_neighbourhood_count(spark, tables).first().barrios
        assert abs(approx - exact) <= 0.05 * exact
