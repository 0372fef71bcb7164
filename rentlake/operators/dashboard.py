"""Filtered market views, facets and faceted search for a market dashboard.

The filters are plain predicates, so Catalyst pushes the range and list tests
into the Parquet scan. Every figure is an aggregate over the filtered rows; the
per-neighbourhood figures are joined back per neighbourhood, never computed with
a window over the listings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators import market

# Property types the title distinguishes.
PROPERTY_TYPES = ["Apartamento", "Apartaestudio"]
# Sort orders the search offers, as (column, descending).
SEARCH_SORTS = {
    "valor_m2": ("valor_m2", False),
    "precio_asc": ("precio", False),
    "precio_desc": ("precio", True),
    "area_desc": ("area", True),
}
SEARCH_K_MIN, SEARCH_K_MAX, SEARCH_K_DEFAULT = 3, 48, 12


@dataclass
class MarketFilter:
    """Sidebar filters. A missing rent bound means the least / greatest rent, so a
    null rent never passes; an empty ``tipos`` list passes nothing; an empty
    ``barrios`` list passes every neighbourhood."""
    precio_min: float | None = None
    precio_max: float | None = None
    tipos: list[str] = field(default_factory=lambda: list(PROPERTY_TYPES))
    barrios: list[str] = field(default_factory=list)

    def without_barrios(self) -> Column:
        p = F.col("precio")
        cond = p.isNotNull()
        if self.precio_min is not None:
            cond = cond & (p >= F.lit(self.precio_min))
        if self.precio_max is not None:
            cond = cond & (p <= F.lit(self.precio_max))
        tipos = list(self.tipos)
        return cond & (F.col("tipo").isin(*tipos) if tipos else F.lit(False))

    def condition(self) -> Column:
        cond = self.without_barrios()
        if self.barrios:
            cond = cond & F.col("barrio").isin(*self.barrios)
        return cond


@dataclass
class FacetFilter:
    """Search facets applied after the market filter. Missing area bounds mean the
    least / greatest area (a null area never passes); value lists apply when given.
    The keyword is a regular expression unless ``keyword_literal`` is set."""
    area_min: float | None = None
    area_max: float | None = None
    habitaciones: list[int] | None = None
    banos: list[float] | None = None
    parqueaderos: list[int] | None = None
    keyword: str = ""
    keyword_literal: bool = False

    def condition(self) -> Column:
        a = F.col("area")
        cond = a.isNotNull()
        if self.area_min is not None:
            cond = cond & (a >= F.lit(self.area_min))
        if self.area_max is not None:
            cond = cond & (a <= F.lit(self.area_max))
        for name in ("habitaciones", "banos", "parqueaderos"):
            values = getattr(self, name)
            if values is not None:
                cond = cond & F.col(name).isin(*values)
        pattern = (self.keyword or "").strip().lower()
        if pattern:
            if self.keyword_literal:
                hit = F.lower(F.col("barrio")).contains(pattern) | F.lower(F.col("servicio")).contains(pattern)
            else:
                hit = F.lower(F.col("barrio")).rlike(pattern) | F.lower(F.col("servicio")).rlike(pattern)
            cond = cond & F.coalesce(hit, F.lit(False))
        return cond


def kpi_aggregates() -> tuple[list[Column], list[Quantile]]:
    return ([F.count(F.lit(1)).alias("inmuebles"), market.exact_mean(F.col("precio")).alias("media_precio")],
            [Quantile("mediana_precio", "precio"), Quantile("mediana_valor_m2", "valor_m2"),
             Quantile("mediana_area", "area")])


def market_kpis(df: DataFrame, flt: MarketFilter | None = None) -> DataFrame:
    """Headline figures of the rows passing the filter (one row, even when empty)."""
    flt = flt or MarketFilter()
    aggs, qs = kpi_aggregates()
    out = aggregate_with_quantiles(df.where(flt.condition()), [],
                                   aggs + [F.count_distinct("barrio").alias("barrios")], qs)
    return out.select("inmuebles", "barrios", "mediana_precio", "media_precio", "mediana_valor_m2",
                      "mediana_area")


def market_kpis_by_neighbourhood(df: DataFrame, flt: MarketFilter | None = None) -> DataFrame:
    flt = flt or MarketFilter()
    aggs, qs = kpi_aggregates()
    out = aggregate_with_quantiles(market.with_barrio(df.where(flt.condition())), ["barrio"], aggs, qs)
    return out.select("barrio", "inmuebles", "mediana_precio", "media_precio", "mediana_valor_m2",
                      "mediana_area")


def offer_share(df: DataFrame, flt: MarketFilter | None = None) -> DataFrame:
    """Neighbourhood count over the count with only the neighbourhood filter lifted
    (null neighbourhoods included in that denominator)."""
    flt = flt or MarketFilter()
    base = df.where(flt.without_barrios())
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    counts = market.with_barrio(base)
    if flt.barrios:
        counts = counts.where(F.col("barrio").isin(*flt.barrios))
    counts = counts.groupBy("barrio").agg(F.count(F.lit(1)).alias("ofertas"))
    return (market.attach_one_row(counts, total)
            .select("barrio", "ofertas", F.try_divide(F.col("ofertas"), F.col("_total")).alias("participacion")))


def premium_index(df: DataFrame, flt: MarketFilter | None = None) -> DataFrame:
    """Neighbourhood median rent per m² over the median of all rows under the other
    filters (a median of listings, not of neighbourhood medians)."""
    flt = flt or MarketFilter()
    base = df.where(flt.without_barrios())
    reference = aggregate_with_quantiles(base, [], [], [Quantile("_ref", "valor_m2")])
    passing = market.with_barrio(df.where(flt.condition()))
    med = aggregate_with_quantiles(passing, ["barrio"], [], [Quantile("mediana_valor_m2", "valor_m2")])
    return (market.attach_one_row(med, reference)
            .select("barrio", "mediana_valor_m2",
                    F.try_divide(F.col("mediana_valor_m2"), F.col("_ref")).alias("indice_premium")))


def facet_domains(df: DataFrame) -> DataFrame:
    """Distinct neighbourhoods, types and room counts, plus rent and area ranges."""
    text_facets = ["barrio", "tipo"]
    num_facets = ["habitaciones", "banos", "parqueaderos"]
    entries = [F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("text_value"),
                        F.lit(None).cast("double").alias("num_value")) for f in text_facets]
    entries += [F.struct(F.lit(f).alias("facet"), F.lit(None).cast("string").alias("text_value"),
                         F.col(f).cast("double").alias("num_value")) for f in num_facets]
    values = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .where(F.col("text_value").isNotNull() | F.col("num_value").isNotNull())
              .distinct())
    ranges = df.agg(F.min("precio").cast("double").alias("precio_min"),
                    F.max("precio").cast("double").alias("precio_max"),
                    F.min("area").alias("area_min"), F.max("area").alias("area_max"))
    bounds = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.lit(None).cast("string").alias("text_value"),
                 F.col(c).alias("num_value")) for c in ["precio_min", "precio_max", "area_min", "area_max"]
    ])).alias("e")).select("e.*").where(F.col("num_value").isNotNull())
    return values.unionByName(bounds)


def search_listings(df: DataFrame, flt: MarketFilter | None = None, facets: FacetFilter | None = None,
                    sort: str = "valor_m2", k: int = SEARCH_K_DEFAULT, row_id: str = "export_row") -> DataFrame:
    """Filter, count the hits, and return the first k rows of the chosen order."""
    flt, facets = flt or MarketFilter(), facets or FacetFilter()
    if not SEARCH_K_MIN <= k <= SEARCH_K_MAX:
        raise ValueError(f"k must lie in [{SEARCH_K_MIN}, {SEARCH_K_MAX}], got {k}")
    if sort not in SEARCH_SORTS:
        raise ValueError(f"unknown sort {sort!r}; choose one of {sorted(SEARCH_SORTS)}")
    column, descending = SEARCH_SORTS[sort]
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    hits = df.where(flt.condition() & facets.condition())
    cols = [row_id, "id", "barrio", "servicio", "precio", "area", "valor_m2"]
    top = hits.select(*cols).orderBy(key, F.asc(row_id)).limit(k)
    count = hits.agg(F.count(F.lit(1)).alias("hits"))
    ranked = market.ranked(top, [key, F.asc(row_id)])
    return market.attach_one_row(ranked, count).select("rank", *cols, "hits")


def enrich_listings(df: DataFrame, row_id: str = "export_row") -> DataFrame:
    """Attach neighbourhood figures to every listing. Each side table holds one row
    per neighbourhood; the planner broadcasts it when its measured size allows."""
    stats = market.neighbourhood_stats(df)
    dist = market.distribution_from_stats(stats).select("barrio", "cantidad_ofertas", "porcentaje_ofertas")
    seg = market.segments_from_stats(stats).select("barrio", "segmento")
    dims = (stats.select("barrio", "mediana", "mediana_valor_m2")
            .join(dist, "barrio").join(seg, "barrio"))
    return (df.select(row_id, "barrio").join(dims, "barrio", "left")
            .select(row_id, "barrio", "cantidad_ofertas", "porcentaje_ofertas", "mediana", "segmento",
                    "mediana_valor_m2"))
