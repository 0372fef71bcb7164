"""Jobs over the lake: CSV-lake rows (``raw_listings``) and saved pages
(``listing_pages``), from raw cards to the deduplicated fact table.

``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions import text as tx
from rentlake.operators import extract, history, quality, word_index
from rentlake.operators.clean import clean_listings as clean_rows
from rentlake.operators.clean import coerce_numeric, read_csv_nulls, with_price_per_m2, with_property_type
from rentlake.operators.layout import spread_small_input
from rentlake.schema import FACT_COLUMNS, FACT_FIELDS, RAW_FIELDS
from rentlake.session import checkpoint_root, fresh_output_dir
from rentlake.sources import lake, landing, sinks
from rentlake.sources.tables import read_table, table_path


def cleaned_raw(spark: SparkSession, tables_dir: str, carry: list[str] | None = None) -> DataFrame:
    raw = spread_small_input(read_table(spark, tables_dir, "raw_listings"))
    return clean_rows(raw, carry=carry or ["seq"], csv_nulls=True)


# --- DuckDB statement of the cleaning rules, shared by the DuckDB statements -------

_WS = tx.WHITESPACE_CLASS


def _title_sql(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({s}, '{tx.TITLE_PIECE_PATTERN}'), lambda x: upper(x[1]) || lower(x[2:])), '') END")


def _strip_sql(s: str) -> str:
    return f"regexp_replace({s}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num_sql(s: str, kind: str) -> str:
    v = f"CASE WHEN regexp_full_match({s}, '{tx.DECIMAL_PATTERN}') THEN {s}::DOUBLE END"
    if kind == "double":
        return v
    return f"CAST(trunc({v}) AS {kind})"


def clean_sql(source: str = "raw_listings", carry: str = "seq") -> str:
    nulls = ", ".join(f"CASE WHEN {f} IN ('', 'N/A') THEN NULL ELSE {f} END AS {f}" for f in RAW_FIELDS)
    return f"""
SELECT {carry},
       url AS href, url_img, {_title_sql(_strip_sql('alt_img'))} AS alt_img,
       {_title_sql(_strip_sql(f"string_split_regex(barrio, '{_WS}{{2,}}')[1]"))} AS barrio,
       {_title_sql(_strip_sql('titulo'))} AS servicio, precio_str,
       {_num_sql('precio', 'BIGINT')} AS precio,
       nullif({_num_sql('area', 'double')}, -1) AS area,
       nullif({_num_sql('habitaciones', 'INTEGER')}, -1) AS habitaciones,
       nullif({_num_sql('banos', 'double')}, -1) AS banos,
       nullif({_num_sql('parqueaderos', 'INTEGER')}, -1) AS parqueaderos,
       nullif(regexp_extract(url, '{tx.LISTING_ID_PATTERN}'), '') AS id,
       '{tx.DEFAULT_BASE_URL}' || url AS link
FROM (SELECT {carry}, {nulls} FROM {source})"""


def _quality_sql(source: str, order: str, within: str = "") -> str:
    part = f"PARTITION BY {within + ', ' if within else ''}id"
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER ({part} ORDER BY {order}) AS _rn FROM ({source}))
WHERE _rn = 1 AND NOT coalesce(contains(lower(servicio), 'venta'), false)
  AND coalesce(precio BETWEEN 400000 AND 100000000, true)"""


# --- cleaning, dedup and quality ---------------------------------------------------

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV-lake row cleaned to the 13-column fact layout, with its ``seq``."""
    return cleaned_raw(spark, tables_dir)


CLEAN_LISTINGS_SQL = clean_sql()


def derive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    return raw.select("seq", tx.digits_price(F.col("precio_str")).alias("precio"))


DERIVE_PRICE_SQL = """
SELECT seq, coalesce(TRY_CAST(nullif(regexp_replace(precio_str, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS precio
FROM raw_listings
"""


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    ids = raw.select("seq", tx.listing_id(tx.csv_null(F.col("url"))).alias("id"))
    return quality.first_per_id(ids, ["seq"]).select("id", "seq")


DEDUP_LISTINGS_SQL = f"""
SELECT id, min(seq) AS seq FROM (
  SELECT seq, nullif(regexp_extract(CASE WHEN url IN ('', 'N/A') THEN NULL ELSE url END,
                                    '{tx.LISTING_ID_PATTERN}'), '') AS id FROM raw_listings)
GROUP BY id
"""


def prepare_listings(spark: SparkSession, tables_dir: str, exclude_sales: bool = True,
                     price_bounds: bool = True, lo: int = quality.DEFAULT_PRICE_MIN,
                     hi: int = quality.DEFAULT_PRICE_MAX) -> DataFrame:
    """The whole CSV-lake history as fact rows: clean, first row per id, then the
    switchable sale and price rules."""
    firsts = quality.first_keys(cleaned_raw(spark, tables_dir), "seq", None, exclude_sales, price_bounds, lo, hi)
    rows = quality.rows_of(read_table(spark, tables_dir, "raw_listings"), firsts, "seq")
    return clean_rows(rows, carry=["seq"], csv_nulls=True).select("seq", *FACT_COLUMNS)


PREPARE_LISTINGS_SQL = _quality_sql(CLEAN_LISTINGS_SQL, "seq")


def quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_audit(cleaned_raw(spark, tables_dir), ["seq"])


QUALITY_AUDIT_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) = 1 AS first FROM c),
g AS (SELECT first, first AND coalesce(contains(lower(servicio), 'venta'), false) AS sale, precio FROM f),
h AS (SELECT first, sale, first AND NOT sale AND coalesce(NOT (precio BETWEEN 400000 AND 100000000), false) AS oor
      FROM g)
SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT first) AS duplicates, count(*) FILTER (WHERE sale) AS sales,
       count(*) FILTER (WHERE oor) AS out_of_range, count(*) FILTER (WHERE first AND NOT sale AND NOT oor) AS rows_out
FROM h
"""


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    ids = raw.select("seq", tx.listing_id(tx.csv_null(F.col("url"))).alias("id"))
    return quality.duplicate_report(ids)


DUPLICATE_REPORT_SQL = f"""
SELECT id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq FROM (
  SELECT seq, nullif(regexp_extract(CASE WHEN url IN ('', 'N/A') THEN NULL ELSE url END,
                                    '{tx.LISTING_ID_PATTERN}'), '') AS id FROM raw_listings)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


# --- folders and freshness ------------------------------------------------------------

def lake_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.lake_freshness(read_table(spark, tables_dir, "raw_listings"))


def _date_segment_sql(path: str) -> str:
    return (f"list_filter(string_split({path}, '/'), lambda s: regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))"
            f"[-1]")


LAKE_FRESHNESS_SQL = f"""
WITH r AS (SELECT path, saved_at, regexp_extract(path, '^(.*)/', 1) AS folder, {_date_segment_sql('path')} AS snapshot
           FROM raw_listings)
SELECT folder, snapshot, count(DISTINCT path) AS files, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(CAST(timezone('UTC', saved_at) AS DATE) < TRY_CAST(snapshot AS DATE), false))
         AS late_rows,
       min(saved_at) AS first_saved, max(saved_at) AS last_saved
FROM r GROUP BY folder, snapshot
"""


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the newest dated folder, separately for pages and CSV files."""
    html = lake.newest_folder_files(read_table(spark, tables_dir, "listing_pages"))
    csv = lake.newest_folder_files(read_table(spark, tables_dir, "raw_listings"))
    return (html.select(F.lit("html").alias("kind"), "*")
            .unionByName(csv.select(F.lit("csv").alias("kind"), "*")))


def _newest_sql(table: str, kind: str) -> str:
    return f"""
SELECT '{kind}' AS kind, path, folder, snapshot, row_number() OVER (ORDER BY path)::INTEGER AS rank FROM (
  WITH f AS (SELECT DISTINCT path, regexp_extract(path, '^(.*)/', 1) AS folder, {_date_segment_sql('path')} AS snapshot
             FROM {table}),
  b AS (SELECT * FROM f WHERE NOT (SELECT coalesce(bool_or(starts_with(path, 'alquileres/')), false) FROM f)
                           OR starts_with(path, 'alquileres/')),
  w AS (SELECT folder FROM b ORDER BY coalesce(snapshot, '') DESC, folder DESC LIMIT 1)
  SELECT b.* FROM b JOIN w USING (folder))"""


LATEST_PARTITION_SQL = _newest_sql("listing_pages", "html") + "\nUNION ALL\n" + _newest_sql("raw_listings", "csv")


def latest_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last page by name of the newest page folder (smallest id on a tie)."""
    pages = read_table(spark, tables_dir, "listing_pages")
    kept = lake.rows_in_folder(pages.select("path", "page_id"), lake.newest_folder(pages.select("path")))
    best = kept.agg(F.max(F.struct(F.col("path"), (-F.col("page_id")).alias("neg"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col("b.path").alias("path"),
                                                     (-F.col("b.neg")).alias("page_id"))


LATEST_PAGE_SQL = f"""
WITH k AS ({_newest_sql('listing_pages', 'html')})
SELECT p.path, min(p.page_id) AS page_id FROM listing_pages p
WHERE p.path = (SELECT max(path) FROM k) GROUP BY p.path
"""


# --- snapshots and history -------------------------------------------------------------

def dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV-lake rows of dated portal folders, spread over the cores before cleaning."""
    return spread_small_input(history.dated_portal_rows(read_table(spark, tables_dir, "raw_listings")))


def snapshot_survivors(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Per snapshot, the first row per id with the quality rules applied: ``seq``, ``snapshot``,
    ``id``, ``precio`` and ``columns`` (all fact columns by default). Whole rows are read again
    only for further columns."""
    firsts = quality.first_keys(clean_rows(dated_rows(spark, tables_dir), carry=["seq", "snapshot"], csv_nulls=True), "seq", ["snapshot"])
    keep = ["seq", "snapshot", "id", "precio"]
    more = [c for c in (FACT_COLUMNS if columns is None else columns) if c not in keep]
    if not more:
        return firsts.select(*keep)
    rows = quality.rows_of(history.dated_portal_rows(read_table(spark, tables_dir, "raw_listings")), firsts, "seq")
    return clean_rows(rows, carry=["seq", "snapshot"], csv_nulls=True).select(*keep, *more)


def snapshot_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_price_trend(snapshot_survivors(spark, tables_dir, ["barrio", "area"]))


_SNAPSHOT_ROWS_SQL = f"""
SELECT * FROM (SELECT *, TRY_CAST({_date_segment_sql('path')} AS DATE) AS snapshot FROM raw_listings)
WHERE starts_with(path, 'alquileres/') AND snapshot IS NOT NULL"""


def snapshot_dates_sql() -> str:
    return f"SELECT DISTINCT snapshot FROM ({_SNAPSHOT_ROWS_SQL})"


SNAPSHOT_SURVIVORS_SQL = _quality_sql(clean_sql(f"({_SNAPSHOT_ROWS_SQL})", "seq, snapshot"), "seq", "snapshot")

SNAPSHOT_PRICE_TREND_SQL = f"""
WITH s AS ({SNAPSHOT_SURVIVORS_SQL}),
g AS (SELECT snapshot, barrio, count(*) AS ofertas, median(precio)::DOUBLE AS mediana_precio,
             median(CASE WHEN area = 0 THEN NULL ELSE precio::DOUBLE / area END) AS mediana_valor_m2
      FROM s WHERE barrio IS NOT NULL GROUP BY snapshot, barrio)
SELECT snapshot, barrio, ofertas, mediana_precio, mediana_valor_m2,
       100.0::DOUBLE * (mediana_precio / last_value(mediana_precio IGNORE NULLS) OVER (
           PARTITION BY barrio ORDER BY snapshot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1)
         AS variacion_pct
FROM g
"""


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.listing_price_changes(snapshot_survivors(spark, tables_dir, []))


LISTING_PRICE_CHANGES_SQL = f"""
WITH s AS (SELECT id, snapshot, precio FROM ({SNAPSHOT_SURVIVORS_SQL}) WHERE id IS NOT NULL AND precio IS NOT NULL),
l AS (SELECT *, lag(precio) OVER (PARTITION BY id ORDER BY snapshot) AS precio_anterior FROM s)
SELECT id, snapshot, precio_anterior, precio, 100.0::DOUBLE * (precio::DOUBLE / precio_anterior - 1) AS cambio_pct
FROM l WHERE precio_anterior IS NOT NULL AND precio <> precio_anterior
"""


def neighbourhood_supply_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per neighbourhood at every snapshot of the lake, with the change from the one before."""
    dates = history.dated_portal_rows(read_table(spark, tables_dir, "raw_listings").select("path")).select("snapshot")
    return history.supply_trend(snapshot_survivors(spark, tables_dir, ["barrio"]), dates)


NEIGHBOURHOOD_SUPPLY_TREND_SQL = f"""
WITH s AS ({SNAPSHOT_SURVIVORS_SQL}),
d AS ({snapshot_dates_sql()}),
b AS (SELECT DISTINCT barrio FROM s WHERE barrio IS NOT NULL),
g AS (SELECT d.snapshot, b.barrio, count(s.snapshot) AS ofertas FROM d CROSS JOIN b
      LEFT JOIN s ON s.snapshot = d.snapshot AND s.barrio = b.barrio GROUP BY ALL),
l AS (SELECT *, lag(ofertas) OVER (PARTITION BY barrio ORDER BY snapshot) AS antes FROM g)
SELECT snapshot, barrio, ofertas, ofertas - antes AS cambio, 100.0::DOUBLE * (ofertas - antes) / nullif(antes, 0) AS cambio_pct
FROM l
"""


def rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rent index over the snapshots, from listings seen more than once."""
    return history.rent_index(snapshot_survivors(spark, tables_dir, []))


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated portal rows, cleaned, with an id, no sales and rents in range."""
    raw = dated_rows(spark, tables_dir)
    rows = clean_rows(raw, carry=["seq", "snapshot"], csv_nulls=True).where(F.col("id").isNotNull())
    return quality.price_bounds(quality.exclude_sales(rows))


def merge_snapshots(rows: DataFrame, store_dir: str) -> None:
    """Upsert snapshots into the history store: per-(snapshot, id) partials,
    partitioned by snapshot, with only the merged snapshots' partitions replaced.
    Merging a snapshot again rewrites the same partition, so it changes nothing."""
    partials = history.history_partials(rows).withColumn("snapshot_key", F.col("snapshot").cast("string"))
    # Rebalancing by snapshot keeps few files per partition, and adaptive execution
    # splits a snapshot that holds an outsized share of the rows.
    (partials.hint("rebalance", "snapshot_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_key").parquet(store_dir))


def read_history(spark: SparkSession, store_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The per-listing history table folded from the store; ``schema`` lets the store be empty."""
    reader = spark.read.schema(schema) if schema else spark.read
    return history.history_from_partials(reader.parquet(store_dir).drop("snapshot_key"))


def merge_listing_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every dated CSV snapshot into the history store and return the
    per-listing history table."""
    store_dir = store_dir or fresh_output_dir(spark, "listing_history")
    rows = history_rows(spark, tables_dir)
    merge_snapshots(rows, store_dir)
    return read_history(spark, store_dir, history.history_partials(rows).schema)


MERGE_LISTING_HISTORY_SQL = f"""
WITH c AS ({clean_sql(f"({_SNAPSHOT_ROWS_SQL})", "seq, snapshot")}),
r AS (SELECT * FROM c WHERE id IS NOT NULL AND NOT coalesce(contains(lower(servicio), 'venta'), false)
        AND coalesce(precio BETWEEN 400000 AND 100000000, true))
SELECT id, min(snapshot) AS first_seen, max(snapshot) AS last_seen, count(DISTINCT snapshot)::INTEGER AS snapshots_seen,
       count(*) AS rows_seen,
       arg_max_null(barrio, (snapshot, seq)) AS barrio, arg_max_null(servicio, (snapshot, seq)) AS servicio,
       arg_max_null(precio, (snapshot, seq)) AS precio, arg_max_null(area, (snapshot, seq)) AS area,
       arg_max_null(habitaciones, (snapshot, seq)) AS habitaciones, arg_max_null(banos, (snapshot, seq)) AS banos,
       arg_max_null(parqueaderos, (snapshot, seq)) AS parqueaderos, arg_max_null(link, (snapshot, seq)) AS link
FROM r GROUP BY id
"""


def keyword_index(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Index the words of every listing in the history; per word, listings and median rent."""
    store_dir = store_dir or fresh_output_dir(spark, "word_index")
    word_index.add_to_index(history_rows(spark, tables_dir), store_dir)
    return word_index.word_figures(spark, store_dir)


KEYWORD_INDEX_SQL = f"""
WITH w AS (SELECT DISTINCT id, precio, unnest(
               regexp_extract_all(lower(coalesce(barrio, '') || ' ' || coalesce(servicio, '')), '[\\p{{L}}\\p{{Nd}}]+')) AS palabra
           FROM ({MERGE_LISTING_HISTORY_SQL}))
SELECT palabra, count(*) AS anuncios, median(precio)::DOUBLE AS mediana_precio FROM w GROUP BY palabra
"""


def listing_time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each listing stayed and how its rent changed, next to its neighbourhood's medians."""
    checkpoint_root(spark)
    listings = history.time_on_market(history_rows(spark, tables_dir)).checkpoint()
    found = history.with_neighbourhood_medians(listings)
    return found.select("id", "barrio", "first_seen", "last_seen", "dias", "precio_inicial", "precio_final", "cambio_pct",
                        "barrio_anuncios", "barrio_mediana_dias", "barrio_mediana_cambio_pct")


LISTING_TIME_ON_MARKET_SQL = f"""
WITH c AS ({clean_sql(f"({_SNAPSHOT_ROWS_SQL})", "seq, snapshot")}),
r AS (SELECT * FROM c WHERE id IS NOT NULL AND NOT coalesce(contains(lower(servicio), 'venta'), false)
        AND coalesce(precio BETWEEN 400000 AND 100000000, true)),
h AS (SELECT id, arg_max_null(barrio, (snapshot, seq)) AS barrio, min(snapshot) AS first_seen, max(snapshot) AS last_seen,
             arg_min(precio, (snapshot, -seq)) FILTER (precio IS NOT NULL) AS precio_inicial,
             arg_max(precio, (snapshot, seq)) FILTER (precio IS NOT NULL) AS precio_final FROM r GROUP BY id),
p AS (SELECT id, barrio, first_seen, last_seen, date_diff('day', first_seen, last_seen)::INTEGER AS dias, precio_inicial,
             precio_final, 100.0::DOUBLE * (precio_final::DOUBLE / precio_inicial - 1) AS cambio_pct FROM h),
m AS (SELECT barrio, count(*) AS n, median(dias)::DOUBLE AS dias, median(cambio_pct) AS cambio FROM p GROUP BY barrio)
SELECT p.*, m.n AS barrio_anuncios, m.dias AS barrio_mediana_dias, m.cambio AS barrio_mediana_cambio_pct
FROM p LEFT JOIN m ON p.barrio = m.barrio
"""


# --- building the fact table from the newest folder ---------------------------------

def newest_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    return lake.rows_in_folder(raw, lake.newest_folder(raw.select("path")))


def build_fact_from_csv_lake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest CSV folder -> clean -> first row per id -> quality rules, written as
    Parquet and CSV; returns the written fact table."""
    missing = set(RAW_FIELDS) - set(spark.read.parquet(table_path(tables_dir, "raw_listings")).columns)
    if missing:
        raise ValueError(f"the stored CSV rows lack the raw columns {sorted(missing)}")
    rows = clean_rows(newest_csv_rows(spark, tables_dir), carry=["seq"], csv_nulls=True)
    fact = quality.prepare_listings(rows, ["seq"]).select("seq", *FACT_COLUMNS)
    paths = sinks.write_fact(fact, out_dir or fresh_output_dir(spark, "fact_from_csv_lake"))
    return spark.read.parquet(paths["parquet"])


BUILD_FACT_FROM_CSV_LAKE_SQL = _quality_sql(clean_sql(
    f"(SELECT * FROM raw_listings WHERE path IN (SELECT path FROM ({_newest_sql('raw_listings', 'csv')})))"), "seq")


def newest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of the newest folder; only the path column is read to choose it."""
    pages = read_table(spark, tables_dir, "listing_pages")
    return lake.rows_in_folder(pages, lake.newest_folder(pages.select("path")))


def html_fact_rows(pages: DataFrame) -> DataFrame:
    """Cards of the given pages, cleaned (a missing neighbourhood stays 'N/A')."""
    cards = extract.extract_listings(pages, keys=["path"])
    return clean_rows(cards, carry=["path", "pos"], csv_nulls=False)


def build_fact_from_html_lake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest page folder -> cards -> clean -> first card per id (page path, then
    position) -> quality rules, written as Parquet and CSV."""
    rows = html_fact_rows(newest_pages(spark, tables_dir))
    fact = quality.prepare_listings(rows, ["path", "pos"]).select("path", "pos", *FACT_COLUMNS)
    paths = sinks.write_fact(fact, out_dir or fresh_output_dir(spark, "fact_from_html_lake"))
    return spark.read.parquet(paths["parquet"])


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest page folder's cards if the lake has pages, else the newest CSV
    folder's rows; cleaned, not deduplicated or filtered."""
    pages = read_table(spark, tables_dir, "listing_pages")
    if pages.limit(1).count() > 0:
        rows = html_fact_rows(newest_pages(spark, tables_dir))
        return rows.select(F.lit("html").alias("source"), "path", "pos", *FACT_COLUMNS)
    raw = read_table(spark, tables_dir, "raw_listings")
    if raw.limit(1).count() == 0:
        raise ValueError(f"the lake at {tables_dir} holds neither saved pages nor CSV rows")
    rows = clean_rows(newest_csv_rows(spark, tables_dir), carry=["path", "row_in_file"], csv_nulls=True)
    return rows.select(F.lit("csv").alias("source"), "path", F.col("row_in_file").alias("pos"), *FACT_COLUMNS)


# --- pages: extraction, validation, landing ----------------------------------------------

def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_listings(read_table(spark, tables_dir, "listing_pages"))


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.derive_features(read_table(spark, tables_dir, "listing_pages"))


def extraction_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every page; pages that are not 'ok' are written to a quarantine table.

    Pages are parsed once; the statuses are written first, and the quarantine joins
    pages to the non-'ok' statuses by page id: a broadcast join when they are few,
    otherwise Spark's runtime bloom filter prunes the page side before its shuffle."""
    pages = read_table(spark, tables_dir, "listing_pages")
    status = extract.page_quality(pages, extract.extract_listings(pages))
    target = quarantine_dir or fresh_output_dir(spark, "page_quarantine")
    status.write.mode("overwrite").parquet(f"{target}/status")
    stored = spark.read.parquet(f"{target}/status")
    (pages.join(stored.where(F.col("status") != "ok").select("page_id", "cards", "bad_cards", "status"), "page_id")
     .write.mode("overwrite").parquet(f"{target}/quarantine"))
    return stored


def land_page_snapshot(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land pages under (portal, snapshot) partitions and report pages per partition."""
    target = table_dir or fresh_output_dir(spark, "landed_pages")
    landing.land_pages(read_table(spark, tables_dir, "listing_pages"), target)
    return landing.read_landed_pages(spark, target).groupBy("portal", "snapshot").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("html") == "").alias("empty_pages"))


LAND_PAGE_SNAPSHOT_SQL = f"""
SELECT split_part(path, '/', 1) AS portal, {_date_segment_sql('path')} AS snapshot, count(*) AS pages,
       count(*) FILTER (WHERE html = '') AS empty_pages
FROM listing_pages WHERE {_date_segment_sql('path')} IS NOT NULL GROUP BY ALL
"""


# --- CSV exports with read-back checks ------------------------------------------------------

def export_raw_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw rows in the positional CSV layout and read them back as text."""
    path = sinks.write_raw_csv(read_table(spark, tables_dir, "raw_listings"),
                               out_dir or fresh_output_dir(spark, "raw_csv"))
    schema = T.StructType([T.StructField("_c0", T.StringType())]
                          + [T.StructField(str(i), T.StringType()) for i in range(len(RAW_FIELDS))])
    back = spark.read.schema(schema).options(**sinks.CSV_READ_OPTIONS).csv(path)
    return back.select(F.col("_c0").cast("bigint").alias("seq"),
                       *[F.nullif(F.col(f"`{i}`"), F.lit("")).alias(str(i)) for i in range(len(RAW_FIELDS))])


EXPORT_RAW_CSV_SQL = "SELECT seq, " + ", ".join(
    f"nullif({f}, '') AS \"{i}\"" for i, f in enumerate(RAW_FIELDS)) + " FROM raw_listings"


def stale_listings(spark: SparkSession, tables_dir: str, max_gap_days: int = 9) -> DataFrame:
    """Listings whose last dated snapshot lies more than ``max_gap_days`` before the
    lake's newest snapshot: probably let or withdrawn. Built from the per-listing
    history (same rows as ``merge_listing_history``)."""
    rows = history_rows(spark, tables_dir)
    # The history (one row per listing) is read twice below: keep it once in the
    # shared checkpoint folder instead of cleaning the lake twice.
    checkpoint_root(spark)
    hist = history.history_from_partials(history.history_partials(rows)).checkpoint()
    # The lake's newest snapshot is the greatest last_seen of any listing.
    newest = hist.agg(F.max("last_seen")).scalar()
    gap = F.datediff(newest, F.col("last_seen"))
    return (hist.where(gap > max_gap_days)
            .select("id", "last_seen", gap.alias("days_since"), "snapshots_seen", "barrio", "precio"))


STALE_LISTINGS_SQL = f"""
WITH h AS ({MERGE_LISTING_HISTORY_SQL}),
n AS (SELECT max(snapshot) AS newest FROM ({clean_sql(f"({_SNAPSHOT_ROWS_SQL})", "seq, snapshot")})
      WHERE id IS NOT NULL AND NOT coalesce(contains(lower(servicio), 'venta'), false)
        AND coalesce(precio BETWEEN 400000 AND 100000000, true))
SELECT id, last_seen, date_diff('day', last_seen, newest)::INTEGER AS days_since, snapshots_seen, barrio, precio
FROM h, n WHERE date_diff('day', last_seen, newest) > 9
"""


# --- a lake of files --------------------------------------------------------------------

def listing_csv_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``uri, pos`` and the 13 fact columns of a CSV file, several, or a folder of them. Raw files are
    cleaned, files with the fact columns are taken as clean; '' and 'N/A' are missing."""
    raw, clean = lake.read_listing_csv(spark, path)
    typed = coerce_numeric(read_csv_nulls(clean, FACT_COLUMNS)).select("uri", "pos", *FACT_COLUMNS)
    return clean_rows(raw, carry=["uri", "pos"], csv_nulls=True).select("uri", "pos", *FACT_COLUMNS).unionByName(typed)


def load_lake(spark: SparkSession, lake_root: str, portal: str = lake.PORTAL_FOLDER) -> DataFrame:
    """Load a lake of files: the cards of the newest folder of ``*.html`` pages if
    the lake has any page, else the rows of the newest folder of ``*.csv`` files;
    cleaned, not deduplicated. Only the winning folder's files are opened."""
    paths = lake.lake_file_paths(spark, lake_root, "*.{html,csv}")  # each listing brings all names to the driver
    for source in ("html", "csv"):
        folder = lake.newest_folder(paths.where(F.col("path").endswith(f".{source}")), portal)
        if folder is None:
            continue
        place = f"{lake_root.rstrip('/')}/{folder}".rstrip("/")
        if source == "html":
            cards = extract.extract_listings(lake.read_html_pages(spark, place), keys=["uri"])
            rows = clean_rows(cards, carry=["uri", "pos"], csv_nulls=False)
        else:
            rows = listing_csv_rows(spark, place)
        name = F.element_at(F.split("uri", "/"), -1)
        path = F.concat(F.lit(f"{folder}/" if folder else ""), name)
        return rows.select(F.lit(source).alias("source"), path.alias("path"), "pos", *FACT_COLUMNS)
    raise ValueError(f"the lake at {lake_root} holds neither saved pages nor CSV files")


def build_fact_from_files(spark: SparkSession, lake_root: str, out_dir: str | None = None) -> DataFrame:
    """A lake of files to the fact table: load its newest folder, keep the first row per id
    (by path, then position), apply the quality rules, write Parquet and CSV."""
    fact = quality.prepare_listings(load_lake(spark, lake_root), ["path", "pos"]).select("path", "pos", *FACT_COLUMNS)
    paths = sinks.write_fact(fact, out_dir or fresh_output_dir(spark, "fact_from_files"))
    return spark.read.parquet(paths["parquet"])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Reload an exported fact table (Parquet, or headed CSV read with the fact
    types), adding rent per m² when missing and the property type."""
    if path.rstrip("/").endswith(".csv"):
        header = spark.read.options(**sinks.CSV_READ_OPTIONS).csv(path).columns
        typed = {f.name: f for f in FACT_FIELDS}
        typed["valor_m2"] = T.StructField("valor_m2", T.DoubleType())
        schema = T.StructType([typed.get(c, T.StructField(c, T.StringType())) for c in header])
        fact = sinks.read_csv(spark, path, schema)
    else:
        fact = spark.read.parquet(path)
    if "valor_m2" not in fact.columns:
        fact = with_price_per_m2(fact)
    return with_property_type(fact)


def prepare_fact_csv(spark: SparkSession, path: str, exclude_sales: bool = True, price_bounds: bool = True) -> DataFrame:
    """A headed listing CSV, one file or a folder of part files, to fact rows with rent per
    m²: the first row per id in order of file name and position, then the quality rules."""
    rows = quality.prepare_listings(listing_csv_rows(spark, path), ["uri", "pos"], True, exclude_sales, price_bounds)
    return with_price_per_m2(rows.select(*FACT_COLUMNS))
