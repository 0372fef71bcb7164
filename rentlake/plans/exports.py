"""Market, dashboard and valuation jobs over earlier fact exports (``listing_exports``).

The export rows are used as given (no deduplication), with ``valor_m2`` and the
property type derived on read. Each ``*_SQL`` constant states the same result in
DuckDB SQL over a view named ``listing_exports``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators import comparables, cube, dashboard, market, quality, scoring, summary
from rentlake.operators.clean import with_price_per_m2, with_property_type
from rentlake.schema import CORRELATION_VARIABLES, FACT_COLUMNS
from rentlake.session import fresh_output_dir
from rentlake.sources import sinks
from rentlake.sources.tables import read_table

ROW_ID = "export_row"


def load_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with rent per m² and property type added."""
    return with_property_type(with_price_per_m2(read_table(spark, tables_dir, "listing_exports")))


# Shared DuckDB fragments: the export rows with rent per m² and type, exact mean.
EXPORTS_VIEW_SQL = """
SELECT *,
       CASE WHEN area = 0 THEN NULL ELSE precio::DOUBLE / area END AS valor_m2,
       CASE WHEN coalesce(contains(lower(servicio), 'apartaestudio'), false)
            THEN 'Apartaestudio' ELSE 'Apartamento' END AS tipo
FROM listing_exports
"""


def _with_fact(sql: str) -> str:
    return f"WITH fact AS ({EXPORTS_VIEW_SQL})\n{sql}"


def dashboard_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_exports(spark, tables_dir).select(
        ROW_ID, "barrio", "servicio", "precio", "area", "habitaciones", "banos", "parqueaderos", "id", "link",
        "valor_m2", "tipo")


DASHBOARD_FACT_SQL = _with_fact("""
SELECT export_row, barrio, servicio, precio, area, habitaciones, banos, parqueaderos, id, link, valor_m2, tipo
FROM fact""")


def price_per_m2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_exports(spark, tables_dir).select(ROW_ID, *FACT_COLUMNS, "valor_m2")


PRICE_PER_M2_SQL = _with_fact(f"SELECT export_row, {', '.join(FACT_COLUMNS)}, valor_m2 FROM fact")


def price_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_extremes(load_exports(spark, tables_dir), ROW_ID)


PRICE_EXTREMES_SQL = """
WITH b AS (SELECT min(precio) lo, max(precio) hi FROM listing_exports)
SELECT 'min' AS extreme, export_row, id, barrio, precio, link FROM listing_exports, b WHERE precio = lo
UNION ALL
SELECT 'max', export_row, id, barrio, precio, link FROM listing_exports, b WHERE precio = hi
"""


def offer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.offer_distribution(load_exports(spark, tables_dir))


OFFER_DISTRIBUTION_SQL = """
WITH c AS (SELECT barrio, count(*) AS cantidad_ofertas FROM listing_exports WHERE barrio IS NOT NULL GROUP BY barrio)
SELECT barrio, cantidad_ofertas,
       100.0::DOUBLE * cantidad_ofertas / sum(cantidad_ofertas) OVER () AS porcentaje_ofertas,
       row_number() OVER (ORDER BY cantidad_ofertas DESC, barrio)::INTEGER AS rank
FROM c
"""


def neighbourhood_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.neighbourhood_count(load_exports(spark, tables_dir))


NEIGHBOURHOOD_COUNT_SQL = "SELECT count(DISTINCT barrio) AS barrios FROM listing_exports"


def approx_neighbourhood_count(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct neighbourhoods (1 % standard error)."""
    df = load_exports(spark, tables_dir)
    return df.agg(F.approx_count_distinct("barrio", rsd).cast("bigint").alias("barrios"))


def price_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_tendency(load_exports(spark, tables_dir))


TENDENCY_CTE = """
t AS (SELECT barrio, sum(precio)::DOUBLE / nullif(count(precio), 0) AS media,
             median(precio)::DOUBLE AS mediana, min(precio) AS minimo, max(precio) AS maximo
      FROM listing_exports WHERE barrio IS NOT NULL GROUP BY barrio)"""

PRICE_TENDENCY_SQL = f"""
WITH {TENDENCY_CTE}
SELECT barrio, media, mediana, minimo, maximo,
       row_number() OVER (ORDER BY mediana DESC NULLS LAST, barrio)::INTEGER AS rank
FROM t
"""


def price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_segments(load_exports(spark, tables_dir))


def _tertile_label_sql(value: str, labels: list[str]) -> str:
    arr = ", ".join(f"'{x}'" for x in labels)
    return f"""CASE WHEN {value} IS NULL THEN NULL
            WHEN round(e0, 6) = round(e1, 6) OR round(e0, 6) = round(e2, 6) OR round(e0, 6) = round(e3, 6)
              OR round(e1, 6) = round(e2, 6) OR round(e1, 6) = round(e3, 6) OR round(e2, 6) = round(e3, 6)
              THEN 'N/D'
            ELSE [{arr}][1 + (CASE WHEN round(e1, 6) < round({value}, 6) THEN 1 ELSE 0 END)
                           + (CASE WHEN round(e2, 6) < round({value}, 6) THEN 1 ELSE 0 END)] END"""


PRICE_SEGMENTS_SQL = f"""
WITH {TENDENCY_CTE},
e AS (SELECT quantile_cont(mediana, 0.0) e0, quantile_cont(mediana, 1::DOUBLE / 3) e1,
             quantile_cont(mediana, 2::DOUBLE / 3) e2, quantile_cont(mediana, 1.0) e3 FROM t)
SELECT barrio, media, mediana, minimo, maximo, {_tertile_label_sql('mediana', market.SEGMENT_LABELS)} AS segmento
FROM t, e
"""


def m2_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.m2_ranking(load_exports(spark, tables_dir))


M2_RANKING_SQL = _with_fact("""
, m AS (SELECT barrio, median(valor_m2) AS mediana_valor_m2 FROM fact WHERE barrio IS NOT NULL GROUP BY barrio)
SELECT barrio, mediana_valor_m2,
       row_number() OVER (ORDER BY mediana_valor_m2 DESC NULLS LAST, barrio)::INTEGER AS rank
FROM m""")


def approx_m2_ranking(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-neighbourhood median rent per m² from mergeable quantile sketches
    (rank error at most 1/accuracy of the group size)."""
    df = market.with_barrio(load_exports(spark, tables_dir))
    return df.groupBy("barrio").agg(F.percentile_approx("valor_m2", 0.5, accuracy).alias("mediana_valor_m2"))


def approx_market_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    df = load_exports(spark, tables_dir)
    return df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"mediana_{c}")
                    for c in ("precio", "valor_m2", "area")])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.correlation_matrix(load_exports(spark, tables_dir))


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_count({a}, {a}) >= 2 AND regr_sxx({a}, {a}) > 0 THEN 1.0::DOUBLE END"
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


def _correlation_sql() -> str:
    V = CORRELATION_VARIABLES
    cells = ", ".join(f"{_corr_sql(a, b)} AS {a}__{b}" for i, a in enumerate(V) for b in V[i:])
    rows = []
    for a in V:
        cols = ", ".join(f"{(a + '__' + b) if V.index(a) <= V.index(b) else (b + '__' + a)} AS {b}" for b in V)
        rows.append(f"SELECT '{a}' AS variable, {cols} FROM c")
    casts = ", ".join(f"{v}::DOUBLE AS {v}" for v in V)
    return (f"WITH d AS (SELECT {casts} FROM listing_exports), c AS (SELECT {cells} FROM d)\n"
            + "\nUNION ALL\n".join(rows))


CORRELATION_MATRIX_SQL = _correlation_sql()


def price_by_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.mean_price_by(load_exports(spark, tables_dir), "banos").orderBy("banos")


PRICE_BY_BATHROOMS_SQL = """
SELECT banos, sum(precio)::DOUBLE / nullif(count(precio), 0) AS precio_promedio
FROM listing_exports WHERE banos IS NOT NULL GROUP BY banos ORDER BY banos
"""


def price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.mean_price_by(load_exports(spark, tables_dir), "habitaciones").orderBy("habitaciones")


PRICE_BY_BEDROOMS_SQL = """
SELECT habitaciones, sum(precio)::DOUBLE / nullif(count(precio), 0) AS precio_promedio
FROM listing_exports WHERE habitaciones IS NOT NULL GROUP BY habitaciones ORDER BY habitaciones
"""


def comparable_units(spark: SparkSession, tables_dir: str, bedrooms: int = 1, bathrooms: float = 1.0,
                     parking: int = 1, k: int = 5) -> DataFrame:
    return market.comparable_units(load_exports(spark, tables_dir), bedrooms, bathrooms, parking, k)


COMPARABLE_UNITS_SQL = """
WITH m AS (SELECT barrio, median(precio)::DOUBLE AS mediana FROM listing_exports
           WHERE habitaciones = 1 AND banos = 1 AND parqueaderos = 1 AND barrio IS NOT NULL GROUP BY barrio),
r AS (SELECT barrio, mediana, row_number() OVER (ORDER BY mediana DESC NULLS LAST, barrio)::INTEGER AS rank FROM m)
SELECT * FROM r WHERE rank <= 5
"""


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_overview(load_exports(spark, tables_dir))


MARKET_OVERVIEW_SQL = """
SELECT count(*) AS total_inmuebles, count(DISTINCT barrio) AS total_barrios,
       round_even(sum(precio)::DOUBLE / nullif(count(precio), 0), 0) AS precio_media,
       round_even(median(precio)::DOUBLE, 0) AS precio_mediana,
       min(precio)::DOUBLE AS precio_min, max(precio)::DOUBLE AS precio_max,
       round_even(stddev_samp(precio::DOUBLE), 0) AS precio_std,
       round_even(median(area), 1) AS area_mediana
FROM listing_exports
"""


def _impact_sql(key: str, out: str) -> str:
    return f"""
WITH g AS (SELECT {key} AS {out}, sum(precio)::DOUBLE / nullif(count(precio), 0) AS precio_promedio,
                  count(precio) AS total_inmuebles
           FROM listing_exports WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {out}, precio_promedio, total_inmuebles,
       precio_promedio - lag(precio_promedio) OVER (ORDER BY {out}) AS variacion_vs_anterior
FROM g
"""


def impact_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.impact_by(load_exports(spark, tables_dir), "banos", "cant_banos")


IMPACT_BATHROOMS_SQL = _impact_sql("banos", "cant_banos")


def impact_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.impact_by(load_exports(spark, tables_dir), "habitaciones", "cant_habit")


IMPACT_BEDROOMS_SQL = _impact_sql("habitaciones", "cant_habit")


def impact_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.impact_by(load_exports(spark, tables_dir), "parqueaderos", "cant_parq")


IMPACT_PARKING_SQL = _impact_sql("parqueaderos", "cant_parq")


def impact_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.impact_area(load_exports(spark, tables_dir))


IMPACT_AREA_SQL = """
WITH a AS (SELECT area, precio FROM listing_exports WHERE area IS NOT NULL),
e AS (SELECT round(quantile_cont(area, 0.0), 6) e0, round(quantile_cont(area, 0.2), 6) e1,
             round(quantile_cont(area, 0.4), 6) e2, round(quantile_cont(area, 0.6), 6) e3,
             round(quantile_cont(area, 0.8), 6) e4, round(quantile_cont(area, 1.0), 6) e5 FROM a),
ok AS (SELECT * FROM e WHERE e0 IS NOT NULL AND e0 < e1 AND e1 < e2 AND e2 < e3 AND e3 < e4 AND e4 < e5),
b AS (SELECT (CASE WHEN e1 < round(area, 6) THEN 1 ELSE 0 END) + (CASE WHEN e2 < round(area, 6) THEN 1 ELSE 0 END)
           + (CASE WHEN e3 < round(area, 6) THEN 1 ELSE 0 END) + (CASE WHEN e4 < round(area, 6) THEN 1 ELSE 0 END)
           AS bin, precio FROM a, ok),
g AS (SELECT bin, sum(precio)::DOUBLE / nullif(count(precio), 0) AS precio_promedio, count(precio) AS n
      FROM b GROUP BY bin),
s AS (SELECT i AS bin, [e0, e1, e2, e3, e4, e5][i + 1] AS lo, [e0, e1, e2, e3, e4, e5][i + 2] AS hi
      FROM ok, range(5) r(i))
SELECT s.bin::INTEGER AS bin, lo, hi, precio_promedio, coalesce(n, 0) AS total_inmuebles,
       precio_promedio - lag(precio_promedio) OVER (ORDER BY s.bin) AS variacion_vs_anterior
FROM s LEFT JOIN g ON s.bin = g.bin
"""


def relative_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.relative_value(load_exports(spark, tables_dir), [ROW_ID, "barrio", "valor_m2"])


RELATIVE_VALUE_SQL = _with_fact("""
, m AS (SELECT barrio, median(valor_m2) AS med FROM fact WHERE barrio IS NOT NULL GROUP BY barrio)
SELECT export_row, f.barrio, valor_m2, CASE WHEN med = 0 THEN NULL ELSE valor_m2 / med END AS valor_relativo
FROM fact f LEFT JOIN m ON f.barrio = m.barrio""")


def top_by_offers(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return market.top_by_offers(load_exports(spark, tables_dir), k)


TOP_BY_OFFERS_SQL = """
WITH c AS (SELECT barrio, count(*) AS ofertas FROM listing_exports WHERE barrio IS NOT NULL GROUP BY barrio),
r AS (SELECT barrio, ofertas, row_number() OVER (ORDER BY ofertas DESC, barrio)::INTEGER AS rank FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def top_price_segments(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return market.top_price_segments(load_exports(spark, tables_dir), k)


TOP_PRICE_SEGMENTS_SQL = f"""
WITH m AS (SELECT barrio, median(precio)::DOUBLE AS mediana FROM listing_exports
           WHERE barrio IS NOT NULL AND precio IS NOT NULL GROUP BY barrio),
r AS (SELECT barrio, mediana, row_number() OVER (ORDER BY mediana DESC, barrio)::INTEGER AS rank FROM m),
t AS (SELECT * FROM r WHERE rank <= 15),
e AS (SELECT quantile_cont(mediana, 0.0) e0, quantile_cont(mediana, 1::DOUBLE / 3) e1,
             quantile_cont(mediana, 2::DOUBLE / 3) e2, quantile_cont(mediana, 1.0) e3 FROM t)
SELECT barrio, mediana, {_tertile_label_sql('mediana', market.TOP_SEGMENT_LABELS)} AS segmento, rank FROM t, e
"""


def top_by_m2(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return market.m2_ranking(load_exports(spark, tables_dir)).where(F.col("rank") <= k)


TOP_BY_M2_SQL = f"SELECT * FROM ({M2_RANKING_SQL}) WHERE rank <= 15"


def cheapest_per_m2(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return market.cheapest_per_m2(load_exports(spark, tables_dir), n, ROW_ID)


CHEAPEST_PER_M2_SQL = _with_fact("""
, r AS (SELECT export_row, id, barrio, precio, area, valor_m2,
               row_number() OVER (ORDER BY valor_m2, export_row)::INTEGER AS rank
        FROM fact WHERE valor_m2 IS NOT NULL)
SELECT * FROM r WHERE rank <= 3""")


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_drivers(market.correlation_matrix(load_exports(spark, tables_dir)))


PRICE_DRIVERS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
r AS (SELECT variable, round_even(precio, 3) + 0.0::DOUBLE AS r,
             CASE variable WHEN 'area' THEN 0 WHEN 'habitaciones' THEN 1 WHEN 'banos' THEN 2 ELSE 3 END AS pos
      FROM m WHERE variable <> 'precio')
SELECT variable, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, pos)::INTEGER AS rank FROM r
"""


# --- dashboard views ---------------------------------------------------------------

def market_kpis(spark: SparkSession, tables_dir: str, flt: dashboard.MarketFilter | None = None) -> DataFrame:
    return dashboard.market_kpis(load_exports(spark, tables_dir), flt)


MARKET_KPIS_SQL = _with_fact("""
SELECT count(*) AS inmuebles, count(DISTINCT barrio) AS barrios, median(precio)::DOUBLE AS mediana_precio,
       sum(precio)::DOUBLE / nullif(count(precio), 0) AS media_precio,
       median(valor_m2) AS mediana_valor_m2, median(area) AS mediana_area
FROM fact WHERE precio IS NOT NULL""")


def market_kpis_by_neighbourhood(spark: SparkSession, tables_dir: str,
                                 flt: dashboard.MarketFilter | None = None) -> DataFrame:
    return dashboard.market_kpis_by_neighbourhood(load_exports(spark, tables_dir), flt)


MARKET_KPIS_BY_NEIGHBOURHOOD_SQL = _with_fact("""
SELECT barrio, count(*) AS inmuebles, median(precio)::DOUBLE AS mediana_precio,
       sum(precio)::DOUBLE / nullif(count(precio), 0) AS media_precio,
       median(valor_m2) AS mediana_valor_m2, median(area) AS mediana_area
FROM fact WHERE precio IS NOT NULL AND barrio IS NOT NULL GROUP BY barrio""")


def offer_share(spark: SparkSession, tables_dir: str, flt: dashboard.MarketFilter | None = None) -> DataFrame:
    return dashboard.offer_share(load_exports(spark, tables_dir), flt)


OFFER_SHARE_SQL = _with_fact("""
, base AS (SELECT * FROM fact WHERE precio IS NOT NULL)
SELECT barrio, count(*) AS ofertas, count(*)::DOUBLE / (SELECT count(*) FROM base) AS participacion
FROM base WHERE barrio IS NOT NULL GROUP BY barrio""")


def premium_index(spark: SparkSession, tables_dir: str, flt: dashboard.MarketFilter | None = None) -> DataFrame:
    return dashboard.premium_index(load_exports(spark, tables_dir), flt)


PREMIUM_INDEX_SQL = _with_fact("""
, base AS (SELECT * FROM fact WHERE precio IS NOT NULL),
ref AS (SELECT median(valor_m2) AS ref FROM base),
m AS (SELECT barrio, median(valor_m2) AS mediana_valor_m2 FROM base WHERE barrio IS NOT NULL GROUP BY barrio)
SELECT barrio, mediana_valor_m2, CASE WHEN ref = 0 THEN NULL ELSE mediana_valor_m2 / ref END AS indice_premium
FROM m, ref""")


def market_cube(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Summarise every export and answer all slices by neighbourhood, type and bedrooms."""
    store_dir = store_dir or fresh_output_dir(spark, "market_summaries")
    cube.summarise_exports(load_exports(spark, tables_dir), store_dir)
    return cube.market_cube(cube.read_summaries(spark, store_dir))


def facet_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.facet_domains(load_exports(spark, tables_dir))


FACET_DOMAINS_SQL = _with_fact("""
SELECT DISTINCT 'barrio' AS facet, barrio AS text_value, NULL::DOUBLE AS num_value FROM fact WHERE barrio IS NOT NULL
UNION ALL SELECT DISTINCT 'tipo', tipo, NULL::DOUBLE FROM fact
UNION ALL SELECT DISTINCT 'habitaciones', NULL, habitaciones::DOUBLE FROM fact WHERE habitaciones IS NOT NULL
UNION ALL SELECT DISTINCT 'banos', NULL, banos FROM fact WHERE banos IS NOT NULL
UNION ALL SELECT DISTINCT 'parqueaderos', NULL, parqueaderos::DOUBLE FROM fact WHERE parqueaderos IS NOT NULL
UNION ALL SELECT 'precio_min', NULL, min(precio)::DOUBLE FROM fact HAVING min(precio) IS NOT NULL
UNION ALL SELECT 'precio_max', NULL, max(precio)::DOUBLE FROM fact HAVING max(precio) IS NOT NULL
UNION ALL SELECT 'area_min', NULL, min(area) FROM fact HAVING min(area) IS NOT NULL
UNION ALL SELECT 'area_max', NULL, max(area) FROM fact HAVING max(area) IS NOT NULL""")


def search_listings(spark: SparkSession, tables_dir: str, flt: dashboard.MarketFilter | None = None,
                    facets: dashboard.FacetFilter | None = None, sort: str = "valor_m2",
                    k: int = dashboard.SEARCH_K_DEFAULT) -> DataFrame:
    return dashboard.search_listings(load_exports(spark, tables_dir), flt, facets, sort, k, ROW_ID)


SEARCH_LISTINGS_SQL = _with_fact("""
, h AS (SELECT * FROM fact WHERE precio IS NOT NULL AND area IS NOT NULL),
r AS (SELECT row_number() OVER (ORDER BY valor_m2 ASC NULLS LAST, export_row)::INTEGER AS rank,
             export_row, id, barrio, servicio, precio, area, valor_m2, (SELECT count(*) FROM h) AS hits FROM h)
SELECT * FROM r WHERE rank <= 12""")


def enrich_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.enrich_listings(load_exports(spark, tables_dir), ROW_ID)


ENRICH_LISTINGS_SQL = f"""
WITH d AS ({OFFER_DISTRIBUTION_SQL}), s AS ({PRICE_SEGMENTS_SQL}), m AS ({M2_RANKING_SQL})
SELECT x.export_row, x.barrio, d.cantidad_ofertas, d.porcentaje_ofertas, s.mediana, s.segmento, m.mediana_valor_m2
FROM listing_exports x LEFT JOIN d ON x.barrio = d.barrio LEFT JOIN s ON x.barrio = s.barrio
LEFT JOIN m ON x.barrio = m.barrio
"""


# --- summary, valuations and recommendations ----------------------------------------

def summary_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    df = load_exports(spark, tables_dir)
    return df, summary.summary_parts(df)


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, parts = summary_inputs(spark, tables_dir)
    return summary.market_summary(df, parts)


def market_reference_m2(spark: SparkSession, tables_dir: str, top_k: int | None = summary.SUMMARY_TOP) -> DataFrame:
    df = load_exports(spark, tables_dir)
    return summary.market_reference_m2(market.m2_ranking(df), market.market_overview(df), top_k)


MARKET_REFERENCE_M2_SQL = f"""
WITH m AS ({M2_RANKING_SQL}), o AS ({MARKET_OVERVIEW_SQL}),
v AS (SELECT list_sort(list(round_even(mediana_valor_m2, 2))) AS vs FROM m
      WHERE rank <= 8 AND mediana_valor_m2 IS NOT NULL AND round_even(mediana_valor_m2, 2) <> 0)
SELECT coalesce(vs[len(vs) // 2 + 1], precio_mediana / greatest(area_mediana, 1.0)) AS ref_m2 FROM v, o
"""


def listing_verdicts(spark: SparkSession, tables_dir: str, top_k: int | None = summary.SUMMARY_TOP) -> DataFrame:
    df = load_exports(spark, tables_dir)
    ref = summary.market_reference_m2(market.m2_ranking(df), market.market_overview(df), top_k)
    return summary.listing_verdicts(df, ref, [ROW_ID, "valor_m2"])


def _verdict_sql(source: str, keep: str) -> str:
    return f"""
WITH r AS ({MARKET_REFERENCE_M2_SQL}), x AS ({source}),
d AS (SELECT {keep}, CASE WHEN valor_m2 IS NULL OR ref_m2 IS NULL OR valor_m2 = 0 OR ref_m2 = 0 THEN NULL
                         ELSE (valor_m2 - ref_m2) / ref_m2 * 100.0::DOUBLE END AS delta_pct,
             valor_m2 IS NULL OR ref_m2 IS NULL OR valor_m2 = 0 OR ref_m2 = 0 AS missing FROM x, r)
SELECT {keep}, delta_pct,
       CASE WHEN missing THEN 'sin_referencia' WHEN delta_pct < -10 THEN 'debajo'
            WHEN delta_pct > 10 THEN 'encima' ELSE 'en_linea' END AS posicion,
       CASE WHEN missing THEN 'Descartar' WHEN delta_pct < -10 THEN 'Comprar' ELSE 'Negociar' END AS veredicto
FROM d"""


LISTING_VERDICTS_SQL = _verdict_sql(EXPORTS_VIEW_SQL, "export_row, valor_m2")


def evaluate_cheapest(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    df = load_exports(spark, tables_dir)
    ref = summary.market_reference_m2(market.m2_ranking(df), market.market_overview(df), summary.SUMMARY_TOP)
    cheap = market.cheapest_per_m2(df, n, ROW_ID, [ROW_ID, "barrio", "precio", "area", "valor_m2"])
    return summary.listing_verdicts(cheap, ref, ["rank", ROW_ID, "barrio", "precio", "area", "valor_m2"])


EVALUATE_CHEAPEST_SQL = _verdict_sql(CHEAPEST_PER_M2_SQL, "rank, export_row, barrio, precio, area, valor_m2")


def market_highlights(spark: SparkSession, tables_dir: str, top_k: int | None = summary.SUMMARY_TOP) -> DataFrame:
    df, parts = summary_inputs(spark, tables_dir)
    return summary.market_highlights(parts, market.price_drivers(parts["corr"]), top_k)


def listing_context_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, parts = summary_inputs(spark, tables_dir)
    return summary.listing_context_json(df, summary.market_summary(df, parts), FACT_COLUMNS + ["valor_m2"], ROW_ID)


def recommend_by_budget(spark: SparkSession, tables_dir: str, budget: float = scoring.DEFAULT_BUDGET,
                        tolerance: float = scoring.DEFAULT_TOLERANCE, min_bedrooms: int | None = None,
                        barrios: list[str] | None = None, n: int = scoring.DEFAULT_N) -> DataFrame:
    return scoring.recommend_by_budget(load_exports(spark, tables_dir), budget, tolerance, min_bedrooms,
                                       barrios, n, ROW_ID)


RECOMMEND_BY_BUDGET_SQL = _with_fact("""
, c AS (SELECT export_row, barrio, precio, area, habitaciones, valor_m2 FROM fact
        WHERE precio BETWEEN 2500000::DOUBLE * 0.6::DOUBLE AND 2500000::DOUBLE * (1 + 0.1::DOUBLE)
          AND precio IS NOT NULL AND valor_m2 IS NOT NULL),
m AS (SELECT barrio, median(valor_m2) AS med FROM c WHERE barrio IS NOT NULL GROUP BY barrio),
s AS (SELECT c.*, CASE WHEN med = 0 THEN NULL ELSE valor_m2 / med END AS valor_relativo,
             least(precio / 2500000::DOUBLE, 1.0::DOUBLE) AS uso_presupuesto
      FROM c LEFT JOIN m ON c.barrio = m.barrio),
t AS (SELECT *, CASE WHEN valor_relativo = 0 THEN NULL ELSE 1.0::DOUBLE / valor_relativo END
                * (0.5::DOUBLE + 0.5::DOUBLE * uso_presupuesto) AS score FROM s),
r AS (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, export_row)::INTEGER AS rank, * FROM t)
SELECT rank, export_row, barrio, precio, area, habitaciones, valor_m2, valor_relativo, uso_presupuesto, score
FROM r WHERE rank <= 12""")


def explain_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.explain_recommendation(recommend_by_budget(spark, tables_dir))


# --- refreshed fact table and exports --------------------------------------------------

def refreshed_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows (already clean) deduplicated by id in export order, then both
    quality rules."""
    exports = read_table(spark, tables_dir, "listing_exports")
    return quality.prepare_listings(exports, [ROW_ID]).select(ROW_ID, *FACT_COLUMNS)


def refresh_fact_from_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the fact table from exports and overwrite it as Parquet."""
    target = f"{out_dir or fresh_output_dir(spark, 'refreshed_fact')}/fact.parquet"
    refreshed_fact(spark, tables_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


REFRESH_FACT_FROM_EXPORT_SQL = f"""
SELECT export_row, {', '.join(FACT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_row) AS _rn FROM listing_exports)
WHERE _rn = 1 AND NOT coalesce(contains(lower(servicio), 'venta'), false)
  AND coalesce(precio BETWEEN 400000 AND 100000000, true)
"""


def comparable_valuation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every listing against the most similar ones of its neighbourhood."""
    return comparables.comparable_valuation(with_price_per_m2(refreshed_fact(spark, tables_dir)), ROW_ID, k)


COMPARABLE_VALUATION_SQL = f"""
WITH u AS (SELECT *, precio::DOUBLE / area AS valor_m2 FROM ({REFRESH_FACT_FROM_EXPORT_SQL})
           WHERE barrio IS NOT NULL AND area > 0 AND habitaciones IS NOT NULL AND banos IS NOT NULL AND parqueaderos IS NOT NULL),
s AS (SELECT nullif(stddev_pop(area), 0) AS a, nullif(stddev_pop(habitaciones), 0) AS h, nullif(stddev_pop(banos), 0) AS b,
             nullif(stddev_pop(parqueaderos), 0) AS p FROM u),
d AS (SELECT x.export_row, y.export_row AS other, y.valor_m2,
             round(sqrt(coalesce(((x.area - y.area) / a) ** 2, 0) + coalesce(((x.habitaciones - y.habitaciones) / h) ** 2, 0)
                        + coalesce(((x.banos - y.banos) / b) ** 2, 0) + coalesce(((x.parqueaderos - y.parqueaderos) / p) ** 2, 0)), 6) AS far
      FROM u x JOIN u y ON x.barrio = y.barrio AND x.export_row <> y.export_row AND y.precio IS NOT NULL CROSS JOIN s),
n AS (SELECT export_row, list(other ORDER BY far, other) AS comparables, median(valor_m2) AS mediana_comparables
      FROM (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY export_row ORDER BY far, other) <= 5) GROUP BY export_row)
SELECT export_row, barrio, valor_m2, coalesce(comparables, []::BIGINT[]) AS comparables, mediana_comparables,
       valor_m2 / nullif(mediana_comparables, 0) AS razon
FROM u LEFT JOIN n USING (export_row)
"""


def export_fact_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact rows with rent per m² as headed CSV and read them back typed."""
    rows = price_per_m2(spark, tables_dir)
    path = f"{out_dir or fresh_output_dir(spark, 'fact_csv')}/{sinks.FACT_CSV_NAME}"
    sinks.write_csv(rows, path)
    return sinks.read_csv(spark, path, rows.schema)


EXPORT_FACT_CSV_SQL = _with_fact("SELECT export_row, " + ", ".join(
    f"CASE WHEN {c} IN ('', 'N/A') THEN NULL ELSE {c} END AS {c}"
    if c in ("href", "url_img", "alt_img", "barrio", "servicio", "precio_str", "id", "link") else c
    for c in FACT_COLUMNS) + ", valor_m2 FROM fact")


# --- breakdowns ------------------------------------------------------------------------

def rent_by_type_and_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, exact median and mean rent and median rent per m² per property
    type and bedroom count, to compare studio and apartment markets by size."""
    df = load_exports(spark, tables_dir).where(F.col("habitaciones").isNotNull())
    out = aggregate_with_quantiles(
        df, ["tipo", "habitaciones"],
        [F.count(F.lit(1)).alias("inmuebles"), market.exact_mean(F.col("precio")).alias("media_precio")],
        [Quantile("mediana_precio", "precio"), Quantile("mediana_valor_m2", "valor_m2")])
    return out.select("tipo", "habitaciones", "inmuebles", "mediana_precio", "media_precio", "mediana_valor_m2")


RENT_BY_TYPE_AND_BEDROOMS_SQL = _with_fact("""
SELECT tipo, habitaciones, count(*) AS inmuebles, median(precio)::DOUBLE AS mediana_precio,
       sum(precio)::DOUBLE / nullif(count(precio), 0) AS media_precio, median(valor_m2) AS mediana_valor_m2
FROM fact WHERE habitaciones IS NOT NULL GROUP BY tipo, habitaciones""")


EXPLAIN_RECOMMENDATION_SQL = f"""
WITH r AS ({RECOMMEND_BY_BUDGET_SQL}),
v AS (SELECT *, (1.0::DOUBLE - valor_relativo) * 100.0::DOUBLE AS v FROM r)
SELECT rank, export_row,
       coalesce(barrio, '?') || ': $' || coalesce(format('{{:,}}', precio), '?') || '/mes · '
       || coalesce(CAST(round_even(area, 0) AS BIGINT)::VARCHAR, '?') || ' m² · '
       || coalesce(habitaciones::VARCHAR, '?') || ' hab · '
       || coalesce(CAST(round_even(abs(v), 0) AS BIGINT)::VARCHAR, '?') || '% '
       || CASE WHEN v >= 0 THEN 'por debajo' ELSE 'por encima' END
       || ' del m² típico de ' || coalesce(barrio, '?') AS recomendacion
FROM v
"""

MARKET_HIGHLIGHTS_SQL = f"""
WITH o AS ({MARKET_OVERVIEW_SQL}), d AS ({PRICE_DRIVERS_SQL}), m AS ({M2_RANKING_SQL}),
t AS (SELECT * FROM m WHERE rank <= 8), od AS ({OFFER_DISTRIBUTION_SQL})
SELECT o.total_inmuebles, o.precio_mediana,
       coalesce((SELECT variable FROM d WHERE rank = 1), 'area') AS driver,
       (SELECT r FROM d WHERE rank = 1) AS driver_r,
       (SELECT barrio FROM t ORDER BY rank LIMIT 1) AS barrio_m2_max,
       (SELECT round_even(mediana_valor_m2, 2) FROM t ORDER BY rank LIMIT 1) AS m2_max,
       (SELECT barrio FROM t ORDER BY rank DESC LIMIT 1) AS barrio_m2_min,
       (SELECT round_even(mediana_valor_m2, 2) FROM t ORDER BY rank DESC LIMIT 1) AS m2_min,
       (SELECT barrio FROM od WHERE rank = 1) AS barrio_mas_ofertas,
       (SELECT cantidad_ofertas FROM od WHERE rank = 1) AS ofertas
FROM o
"""


def neighbourhood_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood and property type: listings, their share of the
    neighbourhood's listings and the exact median rent, to see where studios
    concentrate and what they cost next to apartments."""
    df = market.with_barrio(load_exports(spark, tables_dir))
    out = aggregate_with_quantiles(df, ["barrio", "tipo"], [F.count(F.lit(1)).alias("inmuebles")],
                                   [Quantile("mediana_precio", "precio")])
    share = F.col("inmuebles") / F.sum("inmuebles").over(Window.partitionBy("barrio"))
    return out.select("barrio", "tipo", "inmuebles", share.alias("participacion"), "mediana_precio")


NEIGHBOURHOOD_TYPE_MIX_SQL = _with_fact("""
, g AS (SELECT barrio, tipo, count(*) AS inmuebles, median(precio)::DOUBLE AS mediana_precio
        FROM fact WHERE barrio IS NOT NULL GROUP BY barrio, tipo)
SELECT barrio, tipo, inmuebles, inmuebles::DOUBLE / sum(inmuebles) OVER (PARTITION BY barrio) AS participacion,
       mediana_precio FROM g""")
