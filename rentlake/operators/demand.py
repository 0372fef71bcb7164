"""What recommender users ask for against what neighbourhoods have on offer.

Whether a request is served is an existence question: is there one listing in its price band
with enough bedrooms? Listings are first reduced to their distinct prices, split by price bucket.
In each bucket a request only looks at the nearest price at or above the lower end of its band,
in one ordered pass, so no request ever meets a list of candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles
from rentlake.operators.scoring import BAND_FLOOR, band_buckets, budget_from_income, price_bucket


def asked_neighbourhoods(requests: DataFrame) -> DataFrame:
    """One row per request and neighbourhood it names: ``barrio``, budget ``b``, ``tol`` and
    ``min_bed`` (0 for no minimum)."""
    named = F.array_distinct(F.array_compact("barrios"))
    bedrooms = F.greatest(F.coalesce("min_bedrooms", F.lit(0)), F.lit(0))
    return requests.select(F.explode(named).alias("barrio"), budget_from_income(F.col("mode"), F.col("amount")).alias("b"),
                           F.col("tolerance").alias("tol"), bedrooms.alias("min_bed"))


def unserved(asked: DataFrame, listings: DataFrame) -> DataFrame:
    """``barrio, solicitudes, sin_oferta``: requests per neighbourhood, and those of them that no
    listing there answers. Listings need ``precio, valor_m2, habitaciones``."""
    # Requests with equal parameters are looked up once.
    sets = asked.groupBy("barrio", "b", "tol", "min_bed").agg(F.count(F.lit(1)).alias("n"))
    low, high = F.col("b") * F.lit(BAND_FLOOR), F.col("b") * (F.lit(1.0) + F.col("tol"))
    looks = (sets.withColumns({"low": low, "high": high})
             .withColumn("bucket", F.explode_outer(band_buckets(F.col("low"), F.col("high")))))
    minimums = sets.agg(F.sort_array(F.collect_set("min_bed"))).scalar()
    offers = (listings.where("barrio IS NOT NULL AND precio IS NOT NULL AND valor_m2 IS NOT NULL")
              .groupBy("barrio", "precio").agg(F.coalesce(F.max("habitaciones"), F.lit(0)).alias("beds"))
              .withColumn("asked", minimums)
              .select("barrio", F.explode(F.filter("asked", lambda m: m <= F.greatest("beds", F.lit(0)))).alias("min_bed"),
                      price_bucket(F.col("precio")).alias("bucket"), F.col("precio").cast("double").alias("price")))
    events = looks.withColumn("at", F.col("low")).unionByName(
        offers.select("barrio", "min_bed", "bucket", "price", F.col("price").alias("at")), allowMissingColumns=True)
    # Highest price first; at equal prices the listing comes before the request.
    upward = Window.partitionBy("barrio", "min_bed", "bucket").orderBy(F.desc("at"), F.desc_nulls_last("price"))
    nearest = F.last("price", ignorenulls=True).over(upward.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn("served", F.coalesce(nearest <= F.col("high"), F.lit(False))).where("n IS NOT NULL")
    answers = found.groupBy("barrio", "b", "tol", "min_bed").agg(F.first("n").alias("n"), F.max("served").alias("served"))
    return answers.groupBy("barrio").agg(F.sum("n").alias("solicitudes"),
                                         F.sum(F.when(F.col("served"), 0).otherwise(F.col("n"))).alias("sin_oferta"))


def neighbourhood_demand(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Per neighbourhood asked for or on offer: listings, requests, requests without an offer and
    the exact median budget asked with."""
    asked = asked_neighbourhoods(requests)
    supply = listings.where("barrio IS NOT NULL").groupBy("barrio").agg(F.count(F.lit(1)).alias("ofertas"))
    budgets = aggregate_with_quantiles(asked, ["barrio"], [], [Quantile("presupuesto_mediano", "b")])
    return (supply.join(unserved(asked, listings), "barrio", "full").join(budgets, "barrio", "left")
            .select("barrio", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ofertas", "solicitudes", "sin_oferta")], "presupuesto_mediano"))
