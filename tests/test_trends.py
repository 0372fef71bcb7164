"""Rent index, supply trend, time on market and rent estimates on small tables made up for these tests."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from rentlake.plans import exports, model

D1, D2, D3, D4 = (date(2026, 1, d) for d in (5, 8, 11, 14))


def test_rent_estimates_equal_least_squares(spark, sf0001):
    """The same estimates as one regression with a column for every neighbourhood."""
    fact = exports.refreshed_fact(spark, sf0001)
    got = model.estimate_rents(fact).toPandas()
    names = ["barrio", *model.MODEL_FEATURES]
    usable = got[names].notna().all(axis=1) & (got["area"] > 0)
    train = got[usable & got["precio"].notna()]
    barrios = sorted(train["barrio"].unique())

    def matrix(rows):
        numbers = rows[model.MODEL_FEATURES].astype(float).assign(area=lambda d: np.log(d["area"])).to_numpy()
        return np.hstack([numbers, rows["barrio"].to_numpy()[:, None] == np.array(barrios)])

    weights = np.linalg.lstsq(matrix(train), np.log(train["precio"].astype(float)), rcond=None)[0]
    assert np.allclose(train["precio_estimado"], np.exp(matrix(train) @ weights), rtol=1e-8)
    assert got.loc[~usable, "precio_estimado"].isna().all()
    assert len(got) == fact.count()
    assert model.estimate_rents(fact.where(F.lit(False))).count() == 0
