"""An index of the words in listings' neighbourhoods and titles, kept up to date by snapshot.

The index is two tables of changes. ``listings`` holds what was indexed of a listing (texts,
words, rent) and as of which row; ``postings`` holds one row per word that a listing gained,
lost or shows at a new rent. The newest row of a listing, or of a word and listing, counts. A new
snapshot adds rows for changed listings only. Postings are written before listings, and equal
changes collapse on reading, so a run that failed half-way is simply repeated.

Snapshots are to be added in date order; adding one again changes nothing.
"""

from __future__ import annotations

from itertools import groupby
from unicodedata import category

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.quantiles import Quantile, aggregate_with_quantiles

WORD = r"[\p{L}\p{Nd}]+"
TEXTS = ["barrio", "servicio"]
LISTINGS = "id string, version struct<snapshot:date,seq:bigint>, barrio string, servicio string, words array<string>, precio bigint"
POSTINGS = "palabra string, id string, version struct<snapshot:date,seq:bigint>, precio bigint, gone boolean"


def words_of(*texts: Column) -> Column:
    """Distinct runs of letters and digits of lower-cased texts; null texts hold none."""
    found = [F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(WORD), F.lit(0)), F.array().cast("array<string>")) for t in texts]
    return F.array_sort(F.array_distinct(F.concat(*found)))


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in changes.columns if c not in (*keys, "version")]
    newest = changes.groupBy(*keys).agg(F.max("version").alias("version"), F.max_by(F.struct(*rest), "version").alias("_row"))
    return newest.select(*keys, "version", "_row.*")


def indexed_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """What the index holds of every listing."""
    return _newest(spark.read.schema(LISTINGS).parquet(f"{store_dir}/listings"), ["id"])


def postings(spark: SparkSession, store_dir: str, word: Column | None = None) -> DataFrame:
    """``palabra, id, precio`` of all words, or of those that pass a test on ``palabra``. The test
    reaches the files, which are sorted by word."""
    changes = spark.read.schema(POSTINGS).parquet(f"{store_dir}/postings")
    changes = changes if word is None else changes.where(word)
    return _newest(changes, ["palabra", "id"]).where("NOT gone").select("palabra", "id", "precio")


def add_to_index(rows: DataFrame, store_dir: str) -> None:
    """Index cleaned listing rows (``id, snapshot, seq, barrio, servicio, precio``) of one snapshot or several."""
    spark = rows.sparkSession
    for name, schema in (("listings", LISTINGS), ("postings", POSTINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{store_dir}/{name}")
    latest = _newest(rows.select("id", F.struct("snapshot", "seq").alias("version"), *TEXTS, "precio"), ["id"])
    latest = latest.withColumn("words", words_of(*map(F.col, TEXTS)))
    known = indexed_listings(spark, store_dir).select("id", *[F.col(c).alias(f"old_{c}") for c in ("version", *TEXTS, "words", "precio")])
    differs = F.col("old_version").isNull()
    for c in (*TEXTS, "precio"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    newer = F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
    # Read for both tables; the second must not see what the first wrote.
    changed = latest.join(known, "id", "left").where(newer & differs).checkpoint()
    none = F.array().cast("array<string>")
    lost = F.array_except(F.coalesce("old_words", none), "words")
    kept_rent = F.col("precio").eqNullSafe(F.col("old_precio"))
    fresh = F.when(kept_rent, F.array_except("words", F.coalesce("old_words", none))).otherwise(F.col("words"))
    entries = F.concat(F.transform(fresh, lambda w: F.struct(w.alias("palabra"), F.lit(False).alias("gone"))),
                       F.transform(lost, lambda w: F.struct(w.alias("palabra"), F.lit(True).alias("gone"))))
    (changed.select(F.explode(entries).alias("e"), "id", "version", "precio").select("e.palabra", "id", "version", "precio", "e.gone")
     .repartitionByRange("palabra", "id").sortWithinPartitions("palabra", "id").write.mode("append").parquet(f"{store_dir}/postings"))
    changed.select("id", "version", *TEXTS, "words", "precio").write.mode("append").parquet(f"{store_dir}/listings")


def find_listings(spark: SparkSession, store_dir: str, keyword: str) -> DataFrame:
    """Listings whose neighbourhood or title contains the keyword literally, in any case.

    Its inner words must occur as they stand; the first may end, and the last may begin, a word
    of the listing. Postings of such words give the candidates, whose texts are then compared."""
    text = keyword.strip().lower()
    listings = indexed_listings(spark, store_dir)
    if not text:
        return listings.select("id", *TEXTS, "precio")
    at = 0
    for in_word, run in groupby(text, lambda c: category(c)[0] == "L" or category(c) == "Nd"):
        word = "".join(run)
        starts, ends, at = at > 0, at + len(word) < len(text), at + len(word)
        if not in_word:
            continue
        test = F.col("palabra") == word if starts and ends else (
            F.col("palabra").startswith(word) if starts else F.col("palabra").endswith(word) if ends else F.col("palabra").contains(word))
        listings = listings.join(postings(spark, store_dir, test).select("id").distinct(), "id", "left_semi")
    hit = F.lit(False)
    for c in TEXTS:
        hit = hit | F.coalesce(F.lower(F.col(c)).contains(text), F.lit(False))
    return listings.where(hit).select("id", *TEXTS, "precio")


def word_figures(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per word: how many listings hold it and their exact median rent."""
    return aggregate_with_quantiles(postings(spark, store_dir), ["palabra"], [F.count(F.lit(1)).alias("anuncios")],
                                    [Quantile("mediana_precio", "precio")])
