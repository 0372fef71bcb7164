"""Market tables over the listing fact table.

Every table aggregates first and works on the aggregated rows afterwards, so
windows and rankings run over one row per neighbourhood (or per room count),
never over the fact table itself. One-row results (edges, totals, benchmarks) are
attached as scalar subqueries, so no join is planned for them.
Medians and quantile edges are exact; see :mod:`rentlake.functions.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles, bin_by_edges, edges_distinct
from rentlake.schema import CORRELATION_VARIABLES

# Labels of the neighbourhood price tertiles, lowest first.
SEGMENT_LABELS = ["Segmento bajo", "Segmento medio", "Segmento alto"]
# Labels of the tertiles among the dearest neighbourhoods, lowest first.
TOP_SEGMENT_LABELS = ["Económico", "Medio", "Premium"]
# Label given to every row when quantile edges repeat.
NO_SEGMENT = "N/D"


def exact_mean(c: Column) -> Column:
    """Mean of an integral column as an exact sum over a count (no float drift)."""
    return F.try_divide(F.sum(c.cast("decimal(20,0)")).cast("double"), F.count(c).cast("double"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row, as a
    scalar subquery: it runs once and no join is planned. An empty frame gives nulls."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank aggregated rows 1.. by ``order``; only for small, already grouped frames."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_barrio(df: DataFrame) -> DataFrame:
    return df.where(F.col("barrio").isNotNull())


# --- extremes, distribution, central tendency -------------------------------------

def price_extremes(df: DataFrame, row_id: str = "export_row") -> DataFrame:
    """Every row at the lowest rent ('min') and every row at the highest ('max')."""
    bounds = df.agg(F.min("precio").alias("lo"), F.max("precio").alias("hi"))
    targets = bounds.select(F.explode(F.array(
        F.struct(F.lit("min").alias("extreme"), F.col("lo").alias("precio")),
        F.struct(F.lit("max").alias("extreme"), F.col("hi").alias("precio")))).alias("t")
    ).select("t.*").where(F.col("precio").isNotNull())
    return (df.select(row_id, "id", "barrio", "precio", "link")
            .join(F.broadcast(targets), "precio")
            .select("extreme", row_id, "id", "barrio", "precio", "link"))


def offer_counts(df: DataFrame) -> DataFrame:
    return with_barrio(df).groupBy("barrio").agg(F.count(F.lit(1)).alias("cantidad_ofertas"))


def offer_distribution(df: DataFrame) -> DataFrame:
    """Listings and percentage share per neighbourhood, largest first."""
    counts = offer_counts(df)
    total = F.sum("cantidad_ofertas").over(Window.partitionBy())
    return ranked(
        counts.withColumn("porcentaje_ofertas", F.lit(100.0) * F.col("cantidad_ofertas") / total),
        [F.desc("cantidad_ofertas"), F.asc("barrio")])


def neighbourhood_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("barrio").alias("barrios"))


def price_tendency(df: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum rent per neighbourhood."""
    stats = aggregate_with_quantiles(
        with_barrio(df), ["barrio"],
        [exact_mean(F.col("precio")).alias("media"), F.min("precio").alias("minimo"),
         F.max("precio").alias("maximo")],
        [Quantile("mediana", "precio")])
    return ranked(stats.select("barrio", "media", "mediana", "minimo", "maximo"),
                  [F.desc_nulls_last("mediana"), F.asc("barrio")])


def label_by_tertiles(df: DataFrame, value: str, labels: list[str], out: str) -> DataFrame:
    """Label rows by tertile of ``value`` over the rows given (one row per group),
    right-closed; repeated edges label every row ``N/D``; a null value stays null."""
    edges = aggregate_with_quantiles(
        df, [], [], [Quantile(f"_e{i}", value, p) for i, p in enumerate([0.0, 1 / 3, 2 / 3, 1.0])])
    e = [F.col(f"_e{i}") for i in range(4)]
    bin_ = bin_by_edges(F.col(value), e[1:3])
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), bin_ + 1)
    return (attach_one_row(df, edges)
            .withColumn(out, F.when(F.col(value).isNull(), None)
                        .when(edges_distinct(e), label).otherwise(F.lit(NO_SEGMENT)))
            .drop(*[f"_e{i}" for i in range(4)]))


def price_segments(df: DataFrame) -> DataFrame:
    """Neighbourhood tendency plus its tertile of the neighbourhood medians."""
    tendency = price_tendency(df).drop("rank")
    return label_by_tertiles(tendency, "mediana", SEGMENT_LABELS, "segmento")


def m2_ranking(df: DataFrame) -> DataFrame:
    """Neighbourhoods by exact median rent per m² (median of ratios), dearest first."""
    med = aggregate_with_quantiles(with_barrio(df), ["barrio"], [], [Quantile("mediana_valor_m2", "valor_m2")])
    return ranked(med, [F.desc_nulls_last("mediana_valor_m2"), F.asc("barrio")])


# --- shared per-neighbourhood statistics -------------------------------------------

def neighbourhood_stats(df: DataFrame) -> DataFrame:
    """One aggregate per neighbourhood feeding the distribution, the price
    segments and the rent-per-m² ranking, so a job needing several of them scans
    and shuffles the listings once."""
    return aggregate_with_quantiles(
        with_barrio(df), ["barrio"],
        [F.count(F.lit(1)).alias("cantidad_ofertas"), exact_mean(F.col("precio")).alias("media"),
         F.min("precio").alias("minimo"), F.max("precio").alias("maximo")],
        [Quantile("mediana", "precio"), Quantile("mediana_valor_m2", "valor_m2")])


def distribution_from_stats(stats: DataFrame) -> DataFrame:
    total = F.sum("cantidad_ofertas").over(Window.partitionBy())
    counts = stats.select("barrio", "cantidad_ofertas",
                          (F.lit(100.0) * F.col("cantidad_ofertas") / total).alias("porcentaje_ofertas"))
    return ranked(counts, [F.desc("cantidad_ofertas"), F.asc("barrio")])


def segments_from_stats(stats: DataFrame) -> DataFrame:
    tendency = stats.select("barrio", "media", "mediana", "minimo", "maximo")
    return label_by_tertiles(tendency, "mediana", SEGMENT_LABELS, "segmento")


def m2_ranking_from_stats(stats: DataFrame) -> DataFrame:
    return ranked(stats.select("barrio", "mediana_valor_m2"), [F.desc_nulls_last("mediana_valor_m2"), F.asc("barrio")])


# --- correlation -------------------------------------------------------------------

def pearson(x: str, y: str) -> Column:
    """Pairwise-complete Pearson r; null below two pairs or for a constant column."""
    sxx, syy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x))
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    # Merged partial sums of a constant column can leave a tiny variance, so compare its bounds.
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    r = F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.sqrt(sxx * syy))
    if x == y:
        r = F.when(sxx > 0, F.lit(1.0))
    return F.when(varies[0] & varies[1], r)


def correlation_matrix(df: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pearson matrix in one aggregate, reshaped to one row per variable."""
    variables = variables or CORRELATION_VARIABLES
    cells = {}
    for i, a in enumerate(variables):
        for b in variables[i:]:
            cells[(a, b)] = pearson(a, b).alias(f"{a}__{b}")
    one = df.select(*[F.col(v).cast("double").alias(v) for v in variables]).agg(*cells.values())

    def cell(a: str, b: str) -> Column:
        key = (a, b) if (a, b) in cells else (b, a)
        return F.col(f"{key[0]}__{key[1]}")

    rows = [F.struct(F.lit(a).alias("variable"), *[cell(a, b).alias(b) for b in variables])
            for a in variables]
    return one.select(F.inline(F.array(*rows)))


def price_drivers(corr: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Features ranked by |r| with rent (r rounded to 3 decimals, halves to even);
    ties and then nulls keep the feature order."""
    features = features or CORRELATION_VARIABLES[1:]
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    rows = (corr.where(F.col("variable").isin(*features))
            .select("variable", F.bround("precio", 3).alias("r"))
            .withColumn("_pos", order[F.col("variable")]))
    return ranked(rows, [F.abs("r").desc_nulls_last(), F.asc("_pos")]).drop("_pos")


# --- grouped means and impact tables ------------------------------------------------

def mean_price_by(df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(exact_mean(F.col("precio")).alias("precio_promedio")))


def impact_by(df: DataFrame, key: str, out_key: str) -> DataFrame:
    """Mean rent per observed value and the step from the next smaller value."""
    grouped = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(exact_mean(F.col("precio")).alias("precio_promedio"),
                    F.count("precio").alias("total_inmuebles")))
    step = F.col("precio_promedio") - F.lag("precio_promedio").over(Window.orderBy(key))
    return grouped.select(F.col(key).alias(out_key), "precio_promedio", "total_inmuebles",
                          step.alias("variacion_vs_anterior"))


AREA_QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def impact_area(df: DataFrame) -> DataFrame:
    """Mean rent per area quintile (right-closed bins, empty bins kept, 6-decimal
    rounded edges); no rows when edges repeat or no area exists."""
    with_area = df.where(F.col("area").isNotNull())
    edges = aggregate_with_quantiles(
        with_area, [], [], [Quantile(f"_e{i}", "area", p) for i, p in enumerate(AREA_QUINTILES)])
    e = [F.round(F.col(f"_e{i}"), 6) for i in range(6)]
    edges = edges.where(F.col("_e0").isNotNull() & edges_distinct([F.col(f"_e{i}") for i in range(6)]))
    binned = (attach_one_row(with_area.select("area", "precio"), edges)
              .where(F.col("_e0").isNotNull())
              .withColumn("bin", bin_by_edges(F.col("area"), [F.col(f"_e{i}") for i in range(1, 5)])))
    per_bin = binned.groupBy("bin").agg(exact_mean(F.col("precio")).alias("precio_promedio"),
                                        F.count("precio").alias("total_inmuebles"))
    spine = (edges.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("bin"), e[i].alias("lo"), e[i + 1].alias("hi")) for i in range(5)]))))
    out = spine.join(per_bin, "bin", "left").select(
        "bin", "lo", "hi", "precio_promedio",
        F.coalesce("total_inmuebles", F.lit(0).cast("bigint")).alias("total_inmuebles"))
    step = F.col("precio_promedio") - F.lag("precio_promedio").over(Window.orderBy("bin"))
    return out.withColumn("variacion_vs_anterior", step)


# --- comparable units and overview ---------------------------------------------------

def comparable_units(df: DataFrame, bedrooms: int = 1, bathrooms: float = 1.0, parking: int = 1,
                     k: int = 5) -> DataFrame:
    """The k neighbourhoods with the highest median rent among one unit profile."""
    same = with_barrio(df).where((F.col("habitaciones") == bedrooms) & (F.col("banos") == bathrooms)
                                 & (F.col("parqueaderos") == parking))
    med = aggregate_with_quantiles(same, ["barrio"], [], [Quantile("mediana", "precio")])
    return ranked(med, [F.desc_nulls_last("mediana"), F.asc("barrio")]).where(F.col("rank") <= k)


def market_overview(df: DataFrame) -> DataFrame:
    """Row count, neighbourhoods, rent mean / median / min / max / std (0 decimals,
    halves to even) and median area (1 decimal)."""
    stats = aggregate_with_quantiles(
        df, [],
        [F.count(F.lit(1)).alias("total_inmuebles"), F.count_distinct("barrio").alias("total_barrios"),
         exact_mean(F.col("precio")).alias("_mean"), F.min("precio").alias("_min"),
         F.max("precio").alias("_max"), F.stddev_samp(F.col("precio").cast("double")).alias("_std")],
        [Quantile("_med", "precio"), Quantile("_area", "area")])
    return stats.select(
        "total_inmuebles", "total_barrios",
        F.bround("_mean", 0).alias("precio_media"),
        F.bround("_med", 0).alias("precio_mediana"),
        F.col("_min").cast("double").alias("precio_min"),
        F.col("_max").cast("double").alias("precio_max"),
        F.bround("_std", 0).alias("precio_std"),
        F.bround("_area", 1).alias("area_mediana"))


# --- relative value and top lists ------------------------------------------------------

def relative_value(df: DataFrame, keep: list[str]) -> DataFrame:
    """``valor_relativo = valor_m2 /`` the exact median ``valor_m2`` of the row's
    neighbourhood among the rows given. The median is aggregated once per
    neighbourhood and joined back, so no window spans a neighbourhood."""
    med = aggregate_with_quantiles(with_barrio(df), ["barrio"], [], [Quantile("_med", "valor_m2")])
    joined = df.join(med, "barrio", "left")
    return joined.select(*keep, F.try_divide(F.col("valor_m2"), F.col("_med")).alias("valor_relativo"))


def top_by_offers(df: DataFrame, k: int = 15) -> DataFrame:
    counts = with_barrio(df).groupBy("barrio").agg(F.count(F.lit(1)).alias("ofertas"))
    return ranked(counts, [F.desc("ofertas"), F.asc("barrio")]).where(F.col("rank") <= k)


def top_price_segments(df: DataFrame, k: int = 15) -> DataFrame:
    """The k highest neighbourhood median rents, cut into tertiles among themselves."""
    med = aggregate_with_quantiles(with_barrio(df), ["barrio"], [], [Quantile("mediana", "precio")])
    top = ranked(med.where(F.col("mediana").isNotNull()), [F.desc("mediana"), F.asc("barrio")]) \
        .where(F.col("rank") <= k)
    return label_by_tertiles(top, "mediana", TOP_SEGMENT_LABELS, "segmento") \
        .select("barrio", "mediana", "segmento", "rank")


def cheapest_per_m2(df: DataFrame, n: int = 3, row_id: str = "export_row",
                    cols: list[str] | None = None) -> DataFrame:
    """The n lowest non-null rents per m²; the earlier row wins a tie. Planned as a
    distributed top-k (TakeOrderedAndProject); the rank is numbered on n rows."""
    cols = cols or [row_id, "id", "barrio", "precio", "area", "valor_m2"]
    top = df.where(F.col("valor_m2").isNotNull()).select(*cols).orderBy("valor_m2", row_id).limit(n)
    return ranked(top, [F.asc("valor_m2"), F.asc(row_id)])
