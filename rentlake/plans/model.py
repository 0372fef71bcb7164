"""Rent models over the clean fact table: a linear one fitted with Spark ML, and the usual
rent of each listing given its neighbourhood.

Ordinary least squares without regularisation: Spark's weighted least squares
solver aggregates the normal equations in one distributed pass and solves the
small system on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import exports
from rentlake.session import checkpoint_root

MODEL_FEATURES = ["area", "habitaciones", "banos", "parqueaderos"]


def training_rows(fact: DataFrame) -> DataFrame:
    cols = ["precio"] + MODEL_FEATURES
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return fact.where(cond).select(*[F.col(c).cast("double").alias(c) for c in cols])


def fit_rent_model(fact: DataFrame) -> DataFrame:
    """Coefficients per term (intercept first) and the training R² as term 'r2'."""
    spark = fact.sparkSession
    rows = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(training_rows(fact))
    model = LinearRegression(featuresCol="features", labelCol="precio", regParam=0.0, elasticNetParam=0.0,
                             fitIntercept=True, standardization=False, solver="normal").fit(rows)
    terms = [("intercept", float(model.intercept))]
    terms += [(name, float(v)) for name, v in zip(MODEL_FEATURES, model.coefficients.toArray())]
    terms.append(("r2", float(model.summary.r2)))
    return spark.createDataFrame(terms, "term string, coefficient double")


def rent_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_rent_model(exports.refreshed_fact(spark, tables_dir))


def estimate_rents(fact: DataFrame) -> DataFrame:
    """``fact`` with ``precio_estimado`` and ``razon`` (rent over estimate).

    The logarithm of the rent is a level per neighbourhood plus common effects of log area,
    bedrooms, bathrooms and parking, by least squares. One pass sums means and covariances per
    neighbourhood; what varies inside neighbourhoods gives the four effects. Rows without all
    features, or in a neighbourhood without any rent, get no estimate.
    """
    checkpoint_root(fact.sparkSession)
    finite = F.lit(float("inf"))  # NaN sorts above infinity
    usable = (F.col("barrio").isNotNull() & F.col("habitaciones").isNotNull() & F.col("parqueaderos").isNotNull()
              & (F.col("area") > 0) & (F.col("area") < finite) & (F.abs("banos") < finite))
    values = {"_area": F.ln("area"), **{f"_{c}": F.col(c).cast("double") for c in MODEL_FEATURES[1:]}}
    names = list(values)
    rows = fact.where(usable & F.col("precio").isNotNull()).select("barrio", F.ln("precio").alias("_rent"), *[v.alias(k) for k, v in values.items()])
    together = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "_rent"]]
    means = rows.groupBy(F.col("barrio").alias("_barrio")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_mean{c}") for c in [*names, "_rent"]],
        *[F.covar_pop(a, b).alias(f"_with{a}{b}") for a, b in together]).checkpoint()
    sums = means.agg(*[F.sum(F.col("_n") * F.col(f"_with{a}{b}")).alias(f"{a}{b}") for a, b in together]).first()
    spread = np.array([[sums[f"{a}{b}"] if (a, b) in together else sums[f"{b}{a}"] for b in names] for a in names], dtype=float)
    with_rent = np.array([sums[f"{a}_rent"] for a in names], dtype=float)
    effects = np.linalg.pinv(np.nan_to_num(spread), rcond=1e-12, hermitian=True) @ np.nan_to_num(with_rent)
    estimate = F.col("_mean_rent")
    for name, effect in zip(names, effects, strict=True):
        estimate = estimate + F.lit(float(effect)) * (values[name] - F.col(f"_mean{name}"))
    joined = fact.join(means, F.col("barrio") == F.col("_barrio"), "left")
    found = joined.withColumn("precio_estimado", F.when(usable, F.exp(estimate)))
    return found.select(*fact.columns, "precio_estimado", (F.col("precio") / F.col("precio_estimado")).alias("razon"))


def fair_rent_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual rent of every listing, to find those priced above or below it."""
    fact = exports.refresh_fact_from_export(spark, tables_dir)
    return estimate_rents(fact).select("export_row", "id", "barrio", "precio", "precio_estimado", "razon")
