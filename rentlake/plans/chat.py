"""Chat-log jobs: question intents and the market figures that answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake.functions import text as tx
from rentlake.operators import chat, dashboard, market, place_names, summary
from rentlake.plans import exports
from rentlake.plans.exports import load_exports
from rentlake.sources.tables import read_table


def question_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.question_intents(read_table(spark, tables_dir, "chat_turns"))


def _intent_case_sql(q: str) -> str:
    parts = []
    for intent, words in chat.INTENT_KEYWORDS:
        test = " OR ".join(f"contains(lower({q}), '{w}')" for w in words)
        parts.append(f"WHEN {test} THEN '{intent}'")
    return "CASE " + " ".join(parts) + f" ELSE '{chat.FALLBACK_INTENT}' END"


QUESTION_INTENTS_SQL = f"""
WITH t AS (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns),
q AS (SELECT conv_id, coalesce(arg_max(text, turn) FILTER (WHERE role = 'user'), '') AS question
      FROM t GROUP BY conv_id)
SELECT conv_id, question, {_intent_case_sql('question')} AS intent FROM q
"""


def question_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    intents = question_intents(spark, tables_dir)
    df = load_exports(spark, tables_dir)
    parts = summary.summary_parts(df)
    figures = chat.answer_figures(summary.market_summary(df, parts), market.price_drivers(parts["corr"]))
    return chat.question_facts(intents, figures)


def _question_facts_sql() -> str:
    return f"""
WITH qi AS ({QUESTION_INTENTS_SQL}),
m AS (SELECT * FROM ({exports.M2_RANKING_SQL}) WHERE rank <= 8),
od AS (SELECT * FROM ({exports.OFFER_DISTRIBUTION_SQL}) WHERE rank <= 8),
o AS ({exports.MARKET_OVERVIEW_SQL}),
d AS ({exports.PRICE_DRIVERS_SQL}),
f AS (
  SELECT 'm2' AS intent, 'm2_max' AS figure, barrio AS label, round_even(mediana_valor_m2, 2) AS value
    FROM m WHERE rank = 1
  UNION ALL SELECT 'm2', 'm2_min', barrio, round_even(mediana_valor_m2, 2) FROM m WHERE rank = (SELECT max(rank) FROM m)
  UNION ALL SELECT 'invest', 'barrio_barato', barrio, round_even(mediana_valor_m2, 2) FROM m
    WHERE rank = (SELECT max(rank) FROM m)
  UNION ALL SELECT 'invest', 'barrio_caro', barrio, round_even(mediana_valor_m2, 2) FROM m WHERE rank = 1
  UNION ALL SELECT 'invest', 'barrio_mas_ofertas', barrio, cantidad_ofertas::DOUBLE FROM od WHERE rank = 1
  UNION ALL SELECT 'zones', 'total_barrios', NULL, total_barrios::DOUBLE FROM o
  UNION ALL SELECT 'zones', 'top_' || rank, barrio, cantidad_ofertas::DOUBLE FROM od WHERE rank <= 5
  UNION ALL SELECT 'price', 'total_inmuebles', NULL, total_inmuebles::DOUBLE FROM o
  UNION ALL SELECT 'price', 'precio_mediana', NULL, precio_mediana FROM o
  UNION ALL SELECT 'price', 'precio_media', NULL, precio_media FROM o
  UNION ALL SELECT 'price', 'precio_min', NULL, precio_min FROM o
  UNION ALL SELECT 'price', 'precio_max', NULL, precio_max FROM o
  UNION ALL SELECT 'drivers', 'r_' || variable, NULL, r FROM d)
SELECT qi.conv_id, qi.intent, f.figure, f.label, f.value FROM qi LEFT JOIN f ON qi.intent = f.intent
"""


QUESTION_FACTS_SQL = _question_facts_sql()


def question_neighbourhood_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user question that names neighbourhoods, with the figures of each one."""
    fact = load_exports(spark, tables_dir)
    figures = dashboard.market_kpis_by_neighbourhood(fact).select("barrio", "inmuebles", "mediana_precio", "mediana_valor_m2")
    premium = dashboard.premium_index(fact).select("barrio", "indice_premium")
    questions = read_table(spark, tables_dir, "chat_turns").where("role = 'user'").select("conv_id", "turn", "text").distinct()
    named = place_names.names_in_texts(questions, ["conv_id", "turn"], fact.where("precio IS NOT NULL AND barrio IS NOT NULL").select("barrio"))
    return (named.withColumnRenamed("name", "barrio").join(figures, "barrio").join(premium, "barrio", "left")
            .select("conv_id", "turn", "barrio", "inmuebles", "mediana_precio", "mediana_valor_m2", "indice_premium"))


def _plain_sql(s: str) -> str:
    ws = tx.WHITESPACE_CLASS
    return f"regexp_replace(lower(regexp_replace({s}, '^{ws}+|{ws}+$', '', 'g')), '{ws}+', ' ', 'g')"


QUESTION_NEIGHBOURHOOD_FACTS_SQL = f"""
WITH k AS ({exports.MARKET_KPIS_BY_NEIGHBOURHOOD_SQL}), p AS ({exports.PREMIUM_INDEX_SQL}),
q AS (SELECT DISTINCT conv_id, turn, {_plain_sql('text')} AS q FROM chat_turns WHERE role = 'user'),
n AS (SELECT barrio, {_plain_sql('barrio')} AS n FROM k WHERE regexp_matches(barrio, '{place_names.WORD}')),
c AS (SELECT conv_id, turn, q, barrio, n, unnest(range(1, length(q) + 1)) AS i FROM q JOIN n ON contains(q, n)),
h AS (SELECT *, i + length(n) AS e FROM c
      WHERE substring(q, i, length(n)) = n AND (i = 1 OR NOT regexp_matches(substring(q, i - 1, 1), '{place_names.WORD}'))
        AND NOT regexp_matches(substring(q, i + length(n), 1), '{place_names.WORD}'))
SELECT DISTINCT conv_id, turn, barrio, inmuebles, mediana_precio, k.mediana_valor_m2, indice_premium
FROM h JOIN k USING (barrio) LEFT JOIN p USING (barrio)
WHERE NOT EXISTS (SELECT 1 FROM h AS o WHERE o.conv_id = h.conv_id AND o.turn = h.turn
                  AND o.i <= h.i AND o.e >= h.e AND length(o.n) > length(h.n))
"""
