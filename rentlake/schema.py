"""Declared schemas and column layouts shared by every job."""

from pyspark.sql import types as T

# The 13 columns of the listing fact table, in their stored order.
FACT_COLUMNS = [
    "href", "url_img", "alt_img", "barrio", "servicio", "precio_str", "precio",
    "area", "habitaciones", "banos", "parqueaderos", "id", "link",
]

# The 11 raw fields one listing card yields, in the positional order CSV pages use.
RAW_FIELDS = [
    "url", "url_img", "alt_img", "barrio", "titulo", "precio_str", "precio",
    "area", "habitaciones", "banos", "parqueaderos",
]

# Numeric fact columns and their Spark types.
NUMERIC_TYPES = {
    "precio": T.LongType(),
    "area": T.DoubleType(),
    "habitaciones": T.IntegerType(),
    "banos": T.DoubleType(),
    "parqueaderos": T.IntegerType(),
}

# Columns compared by the correlation matrix, in output order.
CORRELATION_VARIABLES = ["precio", "area", "habitaciones", "banos", "parqueaderos"]

RAW_LISTINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_in_file", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
] + [T.StructField(name, T.StringType()) for name in RAW_FIELDS])

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

FACT_FIELDS = [
    T.StructField("href", T.StringType()),
    T.StructField("url_img", T.StringType()),
    T.StructField("alt_img", T.StringType()),
    T.StructField("barrio", T.StringType()),
    T.StructField("servicio", T.StringType()),
    T.StructField("precio_str", T.StringType()),
    T.StructField("precio", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("habitaciones", T.IntegerType()),
    T.StructField("banos", T.DoubleType()),
    T.StructField("parqueaderos", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("link", T.StringType()),
]

LISTING_EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_row", T.LongType()),
    T.StructField("export_date", T.StringType()),
] + FACT_FIELDS)

BUDGET_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("min_bedrooms", T.IntegerType()),
    T.StructField("barrios", T.ArrayType(T.StringType())),
    T.StructField("n", T.IntegerType()),
])

CHAT_TURNS_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "raw_listings": RAW_LISTINGS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "listing_exports": LISTING_EXPORTS_SCHEMA,
    "budget_requests": BUDGET_REQUESTS_SCHEMA,
    "chat_turns": CHAT_TURNS_SCHEMA,
}
