"""Facts of every landed day, rebuilt from the landed pages day by day.

Each portal and snapshot date is a day of its own. A run replaces the days it was asked for and
leaves the files of all others alone, so a day can be repaired or added at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators import extract, quality
from rentlake.operators.clean import clean_listings, with_price_per_m2
from rentlake.schema import FACT_COLUMNS, FACT_FIELDS
from rentlake.session import checkpoint_root, fresh_output_dir
from rentlake.sources import landing, sinks
from rentlake.sources.tables import read_table

DAY = ["portal", "snapshot"]
CARD = ["path", "page_id", "pos"]
#: A day's fact rows, and one row without a card that says how many pages and cards the day had.
#: That row replaces the day's earlier facts even when no card survives.
STORED_FIELDS = [T.StructField("path", T.StringType()), T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                 *FACT_FIELDS, T.StructField("pages", T.LongType()), T.StructField("cards", T.LongType())]


def backfill_days(spark: SparkSession, landed_dir: str, fact_dir: str, days: list[tuple[str, str]] | None = None) -> None:
    """Rebuild the facts of the given (portal, snapshot) days, or of all landed ones: extract the
    cards, keep the first per id in order of path, page and position, apply the quality rules."""
    pages = landing.read_landed_pages(spark, landed_dir, days)
    cards = clean_listings(extract.extract_listings(pages, keys=[*DAY, "path", "page_id"]), carry=[*DAY, *CARD], csv_nulls=False)
    first = F.min_by(F.struct(*CARD, *FACT_COLUMNS), F.struct(*CARD)).alias("card")
    checkpoint_root(spark)
    # Read twice below; pages are parsed once.
    firsts = cards.groupBy(*DAY, "id").agg(first, F.count(F.lit(1)).alias("copies")).select(*DAY, "copies", "card.*").checkpoint()
    facts = quality.price_bounds(quality.exclude_sales(firsts.drop("copies")))
    counts = firsts.groupBy(*DAY).agg(F.sum("copies").alias("cards"))
    run = (pages.groupBy(*DAY).agg(F.count(F.lit(1)).alias("pages")).join(counts, DAY, "left")
           .withColumn("cards", F.coalesce("cards", F.lit(0))))
    sinks.replace_days(facts.unionByName(run, allowMissingColumns=True).select(*[f.name for f in STORED_FIELDS], *DAY), fact_dir)


def read_fact_days(spark: SparkSession, fact_dir: str, days: list[tuple[str, str]] | None = None) -> DataFrame:
    """The stored facts, with the portal and snapshot they belong to."""
    return landing.read_days(spark, fact_dir, STORED_FIELDS, days).where("pos IS NOT NULL").drop("pages", "cards")


def day_figures(spark: SparkSession, fact_dir: str) -> DataFrame:
    """One row per day that was run: pages, cards and the market figures of its facts."""
    run = landing.read_days(spark, fact_dir, STORED_FIELDS).where("pos IS NULL").select(*DAY, "pages", "cards")
    figures = aggregate_with_quantiles(
        with_price_per_m2(read_fact_days(spark, fact_dir)), DAY,
        [F.count(F.lit(1)).alias("inmuebles"), F.count_distinct("barrio").alias("barrios")],
        [Quantile("mediana_precio", "precio"), Quantile("mediana_valor_m2", "valor_m2")])
    return run.join(figures, DAY, "left").select(
        *DAY, "pages", "cards", F.coalesce("inmuebles", F.lit(0)).alias("inmuebles"), F.coalesce("barrios", F.lit(0)).alias("barrios"),
        "mediana_precio", "mediana_valor_m2")


def snapshot_fact_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all saved pages, rebuild the facts of every landed day and report each day's figures."""
    out = out_dir or fresh_output_dir(spark, "fact_days")
    landing.land_pages(read_table(spark, tables_dir, "listing_pages"), f"{out}/pages")
    backfill_days(spark, f"{out}/pages", f"{out}/facts")
    return day_figures(spark, f"{out}/facts")
