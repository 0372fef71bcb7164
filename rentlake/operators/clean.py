"""Cleaning: raw listing fields to the 13-column fact layout.

The steps follow one another as narrow projections, so the whole cleaning runs in
one stage with no shuffle:

1. name positional CSV columns (``0`` .. ``10``) after the raw fields,
2. cut the zone suffix off the neighbourhood,
3. strip and title-case neighbourhood, title and photo caption,
4. derive the listing id from the link path and the absolute link,
5. read the five numeric fields (bad text becomes null, counts are truncated),
6. turn the ``-1`` "not shown" marker into null except in the price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions import text as tx
from rentlake.schema import FACT_COLUMNS, NUMERIC_TYPES, RAW_FIELDS

SENTINEL_COLUMNS = ["area", "habitaciones", "banos", "parqueaderos"]
TEXT_FIELDS = ["url", "url_img", "alt_img", "barrio", "titulo", "precio_str"]


def read_csv_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Treat ``''`` and ``'N/A'`` as missing in the given text columns."""
    return df.withColumns({c: tx.csv_null(F.col(c)) for c in columns})


def _numeric(c: Column, source_type: T.DataType, target: T.DataType) -> Column:
    as_double = tx.parse_decimal(c) if isinstance(source_type, T.StringType) else c.cast("double")
    if isinstance(target, T.DoubleType):
        return as_double
    return tx.truncate_to(as_double, target.simpleString())


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Cast the numeric fields; text that is not a plain decimal number becomes null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({
        name: _numeric(F.col(name), types[name], target) for name, target in NUMERIC_TYPES.items()})


def sentinel_to_null(df: DataFrame) -> DataFrame:
    """``-1`` means "not shown" for area, bedrooms, bathrooms and parking."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(-1).cast(df.schema[c].dataType))
                           for c in SENTINEL_COLUMNS})


def clean_listings(df: DataFrame, carry: list[str] | None = None, csv_nulls: bool = True,
                   base_url: str = tx.DEFAULT_BASE_URL) -> DataFrame:
    """Raw fields (text from CSV, or typed from page extraction) to ``carry`` + the
    13 fact columns. With ``csv_nulls`` the texts ``''`` and ``'N/A'`` are missing
    values in every raw field, as a CSV reader reads them."""
    carry = carry or []
    out = df.select(*carry, *RAW_FIELDS)
    if csv_nulls:
        string_fields = [f.name for f in out.schema.fields
                         if f.name in RAW_FIELDS and isinstance(f.dataType, T.StringType)]
        out = read_csv_nulls(out, string_fields)
    out = coerce_numeric(out)
    out = sentinel_to_null(out)
    href = F.col("url")
    return out.select(
        *carry,
        href.alias("href"),
        F.col("url_img"),
        tx.normalise_text(F.col("alt_img")).alias("alt_img"),
        tx.normalise_text(tx.cut_zone_suffix(F.col("barrio"))).alias("barrio"),
        tx.normalise_text(F.col("titulo")).alias("servicio"),
        F.col("precio_str"),
        F.col("precio"),
        F.col("area"),
        F.col("habitaciones"),
        F.col("banos"),
        F.col("parqueaderos"),
        tx.listing_id(href).alias("id"),
        tx.absolute_link(href, base_url).alias("link"),
    )


def derive_price(df: DataFrame, text_col: str = "precio_str", out: str = "precio") -> DataFrame:
    """Monthly rent from its printed text: all ASCII digits joined, else 0."""
    return df.withColumn(out, tx.digits_price(F.col(text_col)))


def with_price_per_m2(df: DataFrame) -> DataFrame:
    """``valor_m2 = precio / area``; null when either is null or the area is 0."""
    return df.withColumn("valor_m2", F.try_divide(F.col("precio").cast("double"), F.col("area")))


def with_property_type(df: DataFrame) -> DataFrame:
    """``Apartaestudio`` when the title mentions it, else ``Apartamento``."""
    is_studio = F.coalesce(F.lower(F.col("servicio")).contains("apartaestudio"), F.lit(False))
    return df.withColumn("tipo", F.when(is_studio, "Apartaestudio").otherwise("Apartamento"))


def fact_columns(carry: list[str] | None = None) -> list[str]:
    return list(carry or []) + FACT_COLUMNS
