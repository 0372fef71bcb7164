"""Market figures of any slice from stored summaries that can be merged.

A summary covers the listings of one export that share neighbourhood, type and bedrooms: their
number, exact rent total, and quantile sketches of rent, rent per m² and area. Slices merge the
summaries of their cells and never read listings. With ``SKETCH_SIZE`` values kept, a median's
position is off by about 0.1 % of the count; cells with fewer values are exact.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FACETS = {"barrio": "string", "tipo": "string", "habitaciones": "int"}
MEASURES = {"mediana_precio": "precio", "mediana_valor_m2": "valor_m2", "mediana_area": "area"}
SKETCH_SIZE = 4_096
SUMMARIES = (", ".join(f"{c} {kind}" for c, kind in FACETS.items()) + ", inmuebles bigint, con_precio bigint, total_precio decimal(38,0), "
             + ", ".join(f"{m} binary" for m in MEASURES) + ", export_date string")


def summarise_exports(listings: DataFrame, store_dir: str) -> None:
    """Write the summaries of one or several exports (``export_date``); only theirs are replaced."""
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(name) for name, c in MEASURES.items()]
    (listings.groupBy("export_date", *FACETS).agg(
        F.count(F.lit(1)).alias("inmuebles"), F.count("precio").alias("con_precio"),
        F.sum(F.col("precio").cast("decimal(28,0)")).alias("total_precio"), *sketches)
     .hint("rebalance", "export_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_date").parquet(store_dir))


def read_summaries(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(store_dir)


def _figures() -> tuple[list[Column], list[Column]]:
    """Aggregates that merge summaries, and the figures computed from them."""
    merged = [F.sum("inmuebles").alias("inmuebles"), F.sum("con_precio").alias("con_precio"), F.sum("total_precio").alias("total_precio"),
              *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    medians = [F.when(F.kll_sketch_get_n_double(m) > 0, F.kll_sketch_get_quantile_double(m, F.lit(0.5))).alias(m) for m in MEASURES]
    mean = F.try_divide(F.col("total_precio").cast("double"), F.col("con_precio")).alias("media_precio")
    return merged, [F.col("inmuebles"), mean, *medians]


def slice_figures(summaries: DataFrame, **values: list) -> DataFrame:
    """One row for the listings whose facets have one of the given values, for example
    ``barrio=["A", "B"], habitaciones=[2]``."""
    unknown = values.keys() - FACETS
    if unknown:
        raise ValueError(f"unknown facets {sorted(unknown)}; choose from {list(FACETS)}")
    for facet, wanted in values.items():
        summaries = summaries.where(F.col(facet).isin(*wanted))
    merged, figures = _figures()
    return summaries.agg(*merged).select(F.coalesce("inmuebles", F.lit(0)).alias("inmuebles"), *figures[1:])


def market_cube(summaries: DataFrame) -> DataFrame:
    """Every slice that fixes none, some or all facets to one value each and has listings."""
    slices = [fixed for size in range(len(FACETS) + 1) for fixed in combinations(FACETS, size)]
    rows = F.array(*[F.struct(F.lit(",".join(fixed)).alias("fija"), *[
        (F.col(c) if c in fixed else F.lit(None).cast(kind)).alias(c) for c, kind in FACETS.items()]) for fixed in slices])
    # A cell without a value in a fixed facet belongs to no such slice.
    whole = F.filter(rows, lambda r: F.size(F.filter(F.split(r["fija"], ","), lambda c: c != "")) == sum(
        (r[c].isNotNull().cast("int") for c in FACETS), F.lit(0)))
    merged, figures = _figures()
    return (summaries.withColumn("slice", F.explode(whole)).groupBy("slice").agg(*merged)
            .select("slice.*", *figures).select("fija", *FACETS, "inmuebles", "media_precio", *MEASURES))
