"""The one-row market summary, and the valuations and highlights that read it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators import market

SUMMARY_TOP = 8


def _sorted_structs(df: DataFrame, order: Column, fields: list[Column], name: str) -> DataFrame:
    """One row holding ``df`` (a small table) as an array of structs in ``order``."""
    packed = df.select(F.struct(order.alias("_o"), F.struct(*fields).alias("_v")).alias("_e"))
    return packed.agg(F.transform(F.array_sort(F.collect_list("_e")), lambda e: e["_v"]).alias(name))


def summary_parts(df: DataFrame) -> dict[str, DataFrame]:
    """The market tables the summary is built from, over the rows given."""
    stats = market.neighbourhood_stats(df)
    return {
        "overview": market.market_overview(df),
        "distribution": market.distribution_from_stats(stats),
        "segments": market.segments_from_stats(stats),
        "m2": market.m2_ranking_from_stats(stats),
        "banos": market.impact_by(df, "banos", "cant_banos"),
        "habitaciones": market.impact_by(df, "habitaciones", "cant_habit"),
        "corr": market.correlation_matrix(df),
    }


def market_summary(df: DataFrame, parts: dict[str, DataFrame] | None = None, top: int = SUMMARY_TOP) -> DataFrame:
    """Overview figures, the top neighbourhoods by offers, price tendency and rent
    per m², the bathroom and bedroom impact tables (2 decimals, halves to even)
    and the correlations with rent (3 decimals)."""
    p = parts or summary_parts(df)

    def r2(c: str) -> Column:
        return F.bround(F.col(c), 2)

    top_barrios = _sorted_structs(
        p["distribution"].where(F.col("rank") <= top), F.col("rank"),
        [F.col("barrio"), F.col("cantidad_ofertas"), r2("porcentaje_ofertas").alias("porcentaje_ofertas")],
        "top_barrios")
    seg = market.ranked(p["segments"], [F.desc_nulls_last("mediana"), F.asc("barrio")], "_r")
    tendencia = _sorted_structs(
        seg.where(F.col("_r") <= top), F.col("_r"),
        [F.col("barrio"), r2("media").alias("media"), r2("mediana").alias("mediana"), F.col("minimo"),
         F.col("maximo"), F.col("segmento")], "tendencia")
    ranking = _sorted_structs(
        p["m2"].where(F.col("rank") <= top), F.col("rank"),
        [F.col("barrio"), r2("mediana_valor_m2").alias("mediana_valor_m2")], "ranking_m2")
    banos = _sorted_structs(
        p["banos"], F.col("cant_banos"),
        [r2("cant_banos").alias("cant_banos"), r2("precio_promedio").alias("precio_promedio"),
         F.col("total_inmuebles"), r2("variacion_vs_anterior").alias("variacion_vs_anterior")], "impacto_banos")
    habit = _sorted_structs(
        p["habitaciones"], F.col("cant_habit"),
        [F.col("cant_habit"), r2("precio_promedio").alias("precio_promedio"), F.col("total_inmuebles"),
         r2("variacion_vs_anterior").alias("variacion_vs_anterior")], "impacto_habitaciones")
    corr = (p["corr"].select(F.struct(F.col("variable").alias("key"), F.bround("precio", 3).alias("value")).alias("e"))
            .where(F.col("e.value").isNotNull())
            .agg(F.map_from_entries(F.collect_list("e")).alias("correlacion_precio")))
    out = p["overview"]
    for part in (top_barrios, tendencia, ranking, banos, habit, corr):
        out = market.attach_one_row(out, part)
    return out


def market_reference_m2(m2_rank: DataFrame, overview: DataFrame, top_k: int | None = SUMMARY_TOP) -> DataFrame:
    """Benchmark rent per m²: the upper median of the (2-decimal) medians of the
    top_k dearest neighbourhoods, skipping nulls and zeros; else median rent over
    max(median area, 1)."""
    rows = m2_rank if top_k is None else m2_rank.where(F.col("rank") <= top_k)
    vals = rows.select(F.bround("mediana_valor_m2", 2).alias("v")).where(F.col("v").isNotNull() & (F.col("v") != 0))
    upper = vals.agg(F.sort_array(F.collect_list("v")).alias("_vs")).select(
        F.get(F.col("_vs"), F.floor(F.size("_vs") / 2).cast("int")).alias("_upper"))
    fallback = overview.select(
        F.try_divide(F.col("precio_mediana"), F.greatest(F.col("area_mediana"), F.lit(1.0))).alias("_fb"))
    return market.attach_one_row(upper, fallback).select(F.coalesce("_upper", "_fb").alias("ref_m2"))


def listing_verdicts(df: DataFrame, reference: DataFrame, keep: list[str]) -> DataFrame:
    """Buy below -10 % of the benchmark, negotiate above +10 % or in line, discard
    when the value or the benchmark is missing or zero."""
    joined = market.attach_one_row(df, reference)
    v, ref = F.col("valor_m2"), F.col("ref_m2")
    missing = v.isNull() | ref.isNull() | (v == 0) | (ref == 0)
    delta = (v - ref) / ref * F.lit(100.0)
    return joined.select(
        *keep,
        F.when(missing, None).otherwise(delta).alias("delta_pct"),
        F.when(missing, "sin_referencia").when(delta < -10, "debajo").when(delta > 10, "encima")
        .otherwise("en_linea").alias("posicion"),
        F.when(missing, "Descartar").when(delta < -10, "Comprar").otherwise("Negociar").alias("veredicto"))


def market_highlights(parts: dict[str, DataFrame], drivers: DataFrame, top_k: int | None = SUMMARY_TOP) -> DataFrame:
    """Size, median rent, strongest driver, first and last of the top_k rent-per-m²
    neighbourhoods, and the neighbourhood with most offers."""
    m2 = parts["m2"] if top_k is None else parts["m2"].where(F.col("rank") <= top_k)
    ends = m2.agg(
        F.min_by("barrio", "rank").alias("barrio_m2_max"),
        F.bround(F.min_by("mediana_valor_m2", "rank"), 2).alias("m2_max"),
        F.max_by("barrio", "rank").alias("barrio_m2_min"),
        F.bround(F.max_by("mediana_valor_m2", "rank"), 2).alias("m2_min"))
    first_driver = drivers.agg(F.min_by("variable", "rank").alias("driver"),
                               F.min_by("r", "rank").alias("driver_r"))
    most = parts["distribution"].agg(F.min_by("barrio", "rank").alias("barrio_mas_ofertas"),
                                     F.min_by("cantidad_ofertas", "rank").alias("ofertas"))
    out = parts["overview"].select("total_inmuebles", "precio_mediana")
    for part in (first_driver, ends, most):
        out = market.attach_one_row(out, part)
    return out.select("total_inmuebles", "precio_mediana",
                      F.coalesce("driver", F.lit("area")).alias("driver"), "driver_r",
                      "barrio_m2_max", "m2_max", "barrio_m2_min", "m2_min", "barrio_mas_ofertas", "ofertas")


def listing_context_json(df: DataFrame, summary: DataFrame, fields: list[str], row_id: str = "export_row") -> DataFrame:
    """One JSON record per listing: its fields (nulls written out) and the summary."""
    mercado = summary.select(F.struct(*summary.columns).alias("mercado"))
    joined = market.attach_one_row(df.select(row_id, F.struct(*fields).alias("inmueble")), mercado)
    record = F.to_json(F.struct("inmueble", "mercado"), {"ignoreNullFields": "false"})
    return joined.select(row_id, record.alias("record"))
