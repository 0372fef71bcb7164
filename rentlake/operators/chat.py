"""Chat logs: the last user question of each conversation, its intent, and the
market figures that answer it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intent keyword lists, tried in this order on the lower-cased question; the
# first list with a substring hit names the intent.
INTENT_KEYWORDS = [
    ("drivers", ["influye", "determina", "correlac", "factor", "depende", "afecta"]),
    ("m2", ["m2", "m²", "metro cuadrado"]),
    ("invest", ["invertir", "invers", "oportunidad", "recomiend", "donde", "dónde", "conviene"]),
    ("zones", ["barrio", "zona", "sector", "ubicac"]),
    ("price", ["precio", "canon", "arriendo", "cuesta", "vale", "caro", "barato"]),
]
FALLBACK_INTENT = "help"


def intent_of(question: Column) -> Column:
    q = F.lower(question)
    expr = None
    for intent, words in INTENT_KEYWORDS:
        hit = None
        for w in words:
            test = q.contains(w)
            hit = test if hit is None else hit | test
        expr = F.when(hit, intent) if expr is None else expr.when(hit, intent)
    return expr.otherwise(FALLBACK_INTENT)


def last_user_question(turns: DataFrame) -> DataFrame:
    """Per conversation, the text of its greatest-turn user row ('' if none).
    Repeated deliveries of a row do not change the result."""
    user_turn = F.when(F.col("role") == "user", F.col("turn"))
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max_by(F.col("text"), user_turn), F.lit("")).alias("question"))


def question_intents(turns: DataFrame) -> DataFrame:
    return last_user_question(turns).select("conv_id", "question", intent_of(F.col("question")).alias("intent"))


def _fact(intent: str, figure: str | Column, label: Column, value: Column, order: int | Column,
          present: Column | None = None) -> Column:
    figure_col = F.lit(figure) if isinstance(figure, str) else figure
    order_col = F.lit(order) if isinstance(order, int) else order
    return F.struct(F.lit(intent).alias("intent"), figure_col.cast("string").alias("figure"),
                    label.cast("string").alias("label"), value.cast("double").alias("value"),
                    order_col.cast("int").alias("ord"),
                    (present if present is not None else F.lit(True)).alias("present"))


def answer_figures(summary: DataFrame, drivers: DataFrame) -> DataFrame:
    """The figures each intent answers with, one row per (intent, figure). A
    figure taken from a list entry that does not exist (an empty ranking, fewer
    than five neighbourhoods) is left out."""
    none = F.lit(None)
    first_m2 = F.try_element_at("ranking_m2", F.lit(1))
    last_m2 = F.try_element_at("ranking_m2", F.lit(-1))

    def top(i: int) -> Column:
        return F.try_element_at("top_barrios", F.lit(i))

    facts = [
        _fact("m2", "m2_max", first_m2["barrio"], first_m2["mediana_valor_m2"], 0, first_m2.isNotNull()),
        _fact("m2", "m2_min", last_m2["barrio"], last_m2["mediana_valor_m2"], 1, last_m2.isNotNull()),
        _fact("invest", "barrio_barato", last_m2["barrio"], last_m2["mediana_valor_m2"], 0, last_m2.isNotNull()),
        _fact("invest", "barrio_caro", first_m2["barrio"], first_m2["mediana_valor_m2"], 1, first_m2.isNotNull()),
        _fact("invest", "barrio_mas_ofertas", top(1)["barrio"], top(1)["cantidad_ofertas"], 2, top(1).isNotNull()),
        _fact("zones", "total_barrios", none, F.col("total_barrios"), 0),
    ] + [
        _fact("zones", f"top_{i}", top(i)["barrio"], top(i)["cantidad_ofertas"], i, top(i).isNotNull())
        for i in range(1, 6)
    ] + [
        _fact("price", name, none, F.col(name), i)
        for i, name in enumerate(["total_inmuebles", "precio_mediana", "precio_media", "precio_min", "precio_max"])
    ]
    from_summary = summary.select(F.explode(F.array(*facts)).alias("f")).select("f.*")
    from_drivers = drivers.select(
        _fact("drivers", F.concat(F.lit("r_"), F.col("variable")), none, F.col("r"), F.col("rank")).alias("f")
    ).select("f.*")
    return from_summary.unionByName(from_drivers).where(F.col("present")).drop("present")


def question_facts(intents: DataFrame, figures: DataFrame) -> DataFrame:
    """Each tagged question with the figures of its intent; help, or an intent
    without figures, gives one row with a null figure."""
    figs = figures.select("intent", "figure", "label", "value", "ord")
    return (intents.select("conv_id", "intent").join(F.broadcast(figs), "intent", "left")
            .select("conv_id", "intent", "figure", "label", "value"))
