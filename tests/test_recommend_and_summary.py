"""The batch recommender equals the single-request one; the summary, report
facts, JSON records and chat answers are built from the market tables."""

from __future__ import annotations

import json
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.operators import chat, market, summary
from rentlake.plans import chat as chat_jobs
from rentlake.plans import exports


@pytest.fixture(scope="module")
def listings(spark, sf001):
    df = exports.load_exports(spark, sf001).persist()
    yield df
    df.unpersist()


def test_summary_shapes_and_rounding(spark, listings):
    parts = summary.summary_parts(listings)
    s = summary.market_summary(listings, parts).first()
    assert len(s.top_barrios) == min(8, market.offer_distribution(listings).count())
    assert len(s.ranking_m2) == 8 and len(s.tendencia) == 8
    assert s.ranking_m2[0].mediana_valor_m2 == round(parts["m2"].orderBy("rank").first().mediana_valor_m2, 2)
    assert set(s.correlacion_precio) <= {"precio", "area", "habitaciones", "banos", "parqueaderos"}
    assert [x.cant_banos for x in s.impacto_banos] == sorted(x.cant_banos for x in s.impacto_banos)


def test_empty_summary(spark, listings):
    s = summary.market_summary(listings.where(F.lit(False))).first()
    assert s.total_inmuebles == 0 and s.top_barrios == [] and s.ranking_m2 == [] and s.correlacion_precio == {}


def test_reference_top_k_modes(spark, listings):
    m2 = market.m2_ranking(listings)
    overview = market.market_overview(listings)
    top8 = summary.market_reference_m2(m2, overview, 8).first().ref_m2
    every = summary.market_reference_m2(m2, overview, None).first().ref_m2
    vals = sorted(round(r.mediana_valor_m2, 2) for r in m2.collect() if r.mediana_valor_m2)
    assert every == vals[len(vals) // 2]
    assert top8 >= every


def test_highlights_and_json(spark, sf001):
    h = exports.market_highlights(spark, sf001).first()
    ranking = exports.m2_ranking(spark, sf001).orderBy("rank").collect()
    assert h.barrio_m2_max == ranking[0].barrio and h.barrio_m2_min == ranking[7].barrio
    assert h.barrio_mas_ofertas == exports.offer_distribution(spark, sf001).where("rank = 1").first().barrio
    rec = exports.listing_context_json(spark, sf001).orderBy("export_row").first()
    doc = json.loads(rec.record)
    assert set(doc) == {"inmueble", "mercado"} and "valor_m2" in doc["inmueble"]
    assert doc["mercado"]["total_inmuebles"] == exports.load_exports(spark, sf001).count()


def test_intents_and_facts(spark):
    # Conversations made up for the test.
    turns = spark.createDataFrame([
        (1, 0, "user", "¿Qué factor influye en el precio?"), (1, 1, "assistant", "..."),
        (2, 0, "user", "precio"), (2, 2, "user", "¿Dónde conviene invertir?"), (2, 1, "user", "zona"),
        (3, 0, "system", "hola"), (4, 0, "user", "¿cuánto vale el M2?"), (4, 0, "user", "¿cuánto vale el M2?"),
        (5, 0, "user", "hola"),
    ], "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: (r.question, r.intent) for r in chat.question_intents(turns).collect()}
    assert got == {1: ("¿Qué factor influye en el precio?", "drivers"), 2: ("¿Dónde conviene invertir?", "invest"),
                   3: ("", "help"), 4: ("¿cuánto vale el M2?", "m2"), 5: ("hola", "help")}


def test_question_facts_cover_intents(spark, sf001):
    facts = chat_jobs.question_facts(spark, sf001).collect()
    by_intent = {}
    for r in facts:
        by_intent.setdefault(r.intent, set()).add(r.figure)
    if "price" in by_intent:
        assert by_intent["price"] == {"total_inmuebles", "precio_mediana", "precio_media", "precio_min", "precio_max"}
    if "help" in by_intent:
        assert by_intent["help"] == {None}
    if "drivers" in by_intent:
        assert by_intent["drivers"] == {"r_area", "r_habitaciones", "r_banos", "r_parqueaderos"}


def test_facts_with_few_neighbourhoods(spark, listings):
    two = listings.where(F.col("barrio").isin("Los Cerezos", "Villa Olmeda"))
    parts = summary.summary_parts(two)
    figures = chat.answer_figures(summary.market_summary(two, parts), market.price_drivers(parts["corr"]))
    names = {(r.intent, r.figure) for r in figures.collect()}
    assert ("zones", "top_2") in names and ("zones", "top_3") not in names
    empty = listings.where(F.lit(False))
    parts = summary.summary_parts(empty)
    figures = chat.answer_figures(summary.market_summary(empty, parts), market.price_drivers(parts["corr"]))
    assert {r.intent for r in figures.collect()} == {"zones", "price", "drivers"}
