"""The end-to-end market run: refresh the fact table, compute the 13 market
tables, export them for BI tools and build the market summary.

The fact table is written once and read back, so the 13 tables fan out from a
materialised Parquet table instead of recomputing the deduplication each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import market, quality, summary
from rentlake.operators.clean import with_price_per_m2
from rentlake.plans import exports
from rentlake.schema import FACT_COLUMNS
from rentlake.session import checkpoint_root, fresh_output_dir
from rentlake.sources import sinks
from rentlake.sources.tables import read_table

# Tables whose size grows with the listings; they are written in parallel.
PER_LISTING_TABLES = ("extremos_precio", "fact_con_valor_m2")
# The BI table names, in export order, with the market table each holds.
MARKET_TABLE_NAMES = [
    "extremos_precio", "distribucion_geografica", "tendencia_central", "fact_con_valor_m2",
    "ranking_valor_m2", "matriz_correlacion", "precio_por_banos", "precio_por_habitacion",
    "control_barrio_similares", "impacto_banos", "impacto_habitaciones", "impacto_parqueaderos", "impacto_area",
]


def market_tables(fact: DataFrame, row_id: str = "export_row", stats: DataFrame | None = None) -> dict[str, DataFrame]:
    """The 13 market tables over a fact table (rent per m² is added here).
    ``stats`` may pass in an already computed :func:`market.neighbourhood_stats`."""
    df = with_price_per_m2(fact)
    stats = stats if stats is not None else market.neighbourhood_stats(df)
    return {
        "extremos_precio": market.price_extremes(df, row_id),
        "distribucion_geografica": market.distribution_from_stats(stats),
        "tendencia_central": market.segments_from_stats(stats),
        "fact_con_valor_m2": df,
        "ranking_valor_m2": market.m2_ranking_from_stats(stats),
        "matriz_correlacion": market.correlation_matrix(df),
        "precio_por_banos": market.mean_price_by(df, "banos").orderBy("banos"),
        "precio_por_habitacion": market.mean_price_by(df, "habitaciones").orderBy("habitaciones"),
        "control_barrio_similares": market.comparable_units(df),
        "impacto_banos": market.impact_by(df, "banos", "cant_banos"),
        "impacto_habitaciones": market.impact_by(df, "habitaciones", "cant_habit"),
        "impacto_parqueaderos": market.impact_by(df, "parqueaderos", "cant_parq"),
        "impacto_area": market.impact_area(df),
    }


@dataclass
class MarketRun:
    fact: DataFrame
    tables: dict[str, DataFrame]
    summary: DataFrame
    files: dict[str, str]
    row_counts: DataFrame


def run_market(spark: SparkSession, fact_source: DataFrame, out_dir: str, export: bool = True,
               exclude_sales: bool = True, price_bounds: bool = True, order: str = "export_row") -> MarketRun:
    """Prepare the fact table from a source of clean rows, compute the market
    tables and, if ``export``, write the fact table and every table as CSV."""
    checkpoint_root(spark)
    fact = quality.prepare_listings(fact_source, [order], True, exclude_sales, price_bounds)
    fact = fact.select(order, *FACT_COLUMNS)
    fact_paths = sinks.write_fact(fact, out_dir)
    stored = spark.read.parquet(fact_paths["parquet"])
    # The aggregated tables are small and feed both the BI files and the summary,
    # so they are computed once and kept; the fact table itself is not cached.
    stats = market.neighbourhood_stats(with_price_per_m2(stored)).persist()
    tables = {name: (t if name == "fact_con_valor_m2" else t.persist())
              for name, t in market_tables(stored, order, stats).items()}
    files = dict(fact_paths)
    for name in MARKET_TABLE_NAMES:
        if export:
            path = f"{out_dir}/bi/{name}.csv"
            sinks.write_csv(tables[name], path, single_file=name not in PER_LISTING_TABLES)
            files[name] = path
    # One pass over the (cached) tables counts them all; every name appears, with 0 if empty.
    tagged = [tables[name].select(F.lit(name).alias("table_name")) for name in MARKET_TABLE_NAMES]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    names = spark.createDataFrame([(n,) for n in MARKET_TABLE_NAMES], "table_name string")
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    row_counts = names.join(F.broadcast(counted), "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"))
    parts = {"overview": market.market_overview(stored.transform(with_price_per_m2)),
             "distribution": tables["distribucion_geografica"], "segments": tables["tendencia_central"],
             "m2": tables["ranking_valor_m2"], "banos": tables["impacto_banos"],
             "habitaciones": tables["impacto_habitaciones"], "corr": tables["matriz_correlacion"]}
    market_summary = summary.market_summary(stored, parts)
    if export:
        files["resumen_mercado"] = f"{out_dir}/resumen_mercado.json"
        market_summary.coalesce(1).write.mode("overwrite").json(files["resumen_mercado"])
    # Keep the two small results in the shared checkpoint folder and release the caches.
    row_counts = row_counts.checkpoint()
    market_summary = market_summary.checkpoint()
    for name, table in tables.items():
        if name != "fact_con_valor_m2":
            table.unpersist()
    stats.unpersist()
    return MarketRun(stored, tables, market_summary, files, row_counts)


def market_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, export: bool = True,
                      exclude_sales: bool = True, price_bounds: bool = True) -> DataFrame:
    """Run the market job over the fact exports; one row per table with its size."""
    source = read_table(spark, tables_dir, "listing_exports")
    run = run_market(spark, source, out_dir or fresh_output_dir(spark, "market_run"), export,
                     exclude_sales, price_bounds)
    return run.row_counts


def _tables_job_sql() -> str:
    refreshed = exports.REFRESH_FACT_FROM_EXPORT_SQL
    per_table = {
        "extremos_precio": exports.PRICE_EXTREMES_SQL,
        "distribucion_geografica": exports.OFFER_DISTRIBUTION_SQL,
        "tendencia_central": exports.PRICE_SEGMENTS_SQL,
        "fact_con_valor_m2": exports.PRICE_PER_M2_SQL,
        "ranking_valor_m2": exports.M2_RANKING_SQL,
        "matriz_correlacion": exports.CORRELATION_MATRIX_SQL,
        "precio_por_banos": exports.PRICE_BY_BATHROOMS_SQL,
        "precio_por_habitacion": exports.PRICE_BY_BEDROOMS_SQL,
        "control_barrio_similares": exports.COMPARABLE_UNITS_SQL,
        "impacto_banos": exports.IMPACT_BATHROOMS_SQL,
        "impacto_habitaciones": exports.IMPACT_BEDROOMS_SQL,
        "impacto_parqueaderos": exports.IMPACT_PARKING_SQL,
        "impacto_area": exports.IMPACT_AREA_SQL,
    }
    parts = [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql.replace('listing_exports', 'refreshed')})"
             for name, sql in per_table.items()]
    return f"WITH refreshed AS ({refreshed})\n" + "\nUNION ALL\n".join(parts)


MARKET_TABLES_JOB_SQL = _tables_job_sql()
