"""Saved pages against the CSV extracts of the same day.

Both sources hold what the portal showed, so a listing that only one of them has, or a value that
differs, points to a fault of the extraction or a page that was not saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import extract, quality
from rentlake.operators.clean import clean_listings
from rentlake.operators.history import dated_portal_rows
from rentlake.operators.layout import spread_small_input
from rentlake.session import checkpoint_root, fresh_output_dir
from rentlake.sources.tables import read_table

COMPARED = ["barrio", "precio", "area", "habitaciones", "banos", "parqueaderos"]
LISTING = ["snapshot", "id"]


def first_listings(rows: DataFrame, order: list[str]) -> DataFrame:
    """The first row of each listing and snapshot, from raw fields with a ``snapshot``."""
    cleaned = clean_listings(rows, carry=["snapshot", *order]).where("id IS NOT NULL").select(*LISTING, *order, *COMPARED)
    return quality.first_row_per_id(cleaned, order, within=["snapshot"]).select(*LISTING, *COMPARED)


def compare_listings(pages: DataFrame, extracts: DataFrame) -> DataFrame:
    """``snapshot, id``, the values of each source (``html``, ``csv``; null where it lacks the
    listing) and ``differs``, the fields whose values differ."""
    sides = [rows.select(*LISTING, F.struct(*COMPARED).alias(name)) for name, rows in (("html", pages), ("csv", extracts))]
    differs = F.array_compact(F.array(*[F.when(~F.col(f"html.{c}").eqNullSafe(F.col(f"csv.{c}")), c) for c in COMPARED]))
    both = F.col("html").isNotNull() & F.col("csv").isNotNull()
    return sides[0].join(sides[1], LISTING, "full").withColumn("differs", F.when(both, differs).otherwise(F.array().cast("array<string>")))


def reconciliation(compared: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row of counts per snapshot of ``snapshots`` (one column)."""
    html, csv = F.col("html").isNotNull(), F.col("csv").isNotNull()
    counts = {"ambos": html & csv, "solo_html": html & ~csv, "solo_csv": ~html & csv,
              **{f"dif_{c}": F.array_contains("differs", c) for c in COMPARED}}
    per = compared.groupBy("snapshot").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    return snapshots.distinct().join(per, "snapshot", "left").fillna(0, list(counts)).select("snapshot", *counts)


def source_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare both sources, write every listing that is missing on one side or differs to
    ``out_dir``, and count them per snapshot."""
    checkpoint_root(spark)
    pages = dated_portal_rows(read_table(spark, tables_dir, "listing_pages"))
    extracts = dated_portal_rows(read_table(spark, tables_dir, "raw_listings"))
    cards = extract.extract_listings(pages, keys=["snapshot", "path", "page_id"])
    compared = compare_listings(first_listings(cards, ["path", "page_id", "pos"]), first_listings(spread_small_input(extracts), ["seq"])).checkpoint()
    compared.where("html IS NULL OR csv IS NULL OR size(differs) > 0").write.parquet(out_dir or fresh_output_dir(spark, "reconciliation"))
    return reconciliation(compared, pages.select("snapshot").union(extracts.select("snapshot")))
