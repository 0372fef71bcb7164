"""Finding names in texts: which neighbourhoods a question speaks of.

Texts and names are cut into words. Each name is looked up by the one of its words that the fewest
names share, so a common word such as "los" matches little, and texts are never paired with all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import text as tx

WORD = r"[\pL\p{Nd}]"
PIECES = rf"{WORD}+|[^\pL\p{{Nd}}]+"


def plain(c: Column) -> Column:
    """Lower case, stripped, white space as single spaces."""
    return F.regexp_replace(F.lower(tx.strip_ws(c)), f"{tx.WHITESPACE_CLASS}+", " ")


def _words(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """The words of each text with their 0-based place, in characters."""
    pieces = texts.select(*keys, F.posexplode(F.regexp_extract_all(text, F.lit(PIECES), 0)).alias("at", "word"))
    end = F.sum(F.length("word")).over(Window.partitionBy(*keys).orderBy("at"))
    return pieces.withColumn("start", end - F.length("word")).where(F.col("word").rlike(f"^{WORD}"))


def names_in_texts(texts: DataFrame, keys: list[str], names: DataFrame) -> DataFrame:
    """``keys`` of each text and every ``name`` in it, once.

    ``texts`` has unique ``keys`` and a ``text``; ``names`` one column. Letter case and white space
    don't matter. A name must stand apart from other letters and digits; inside a longer name that
    was found it doesn't count. Names without a letter or digit are never found.
    """
    spelled = names.select(F.col(names.columns[0]).alias("name")).distinct().withColumn("plain", plain(F.col("name")))
    forms = spelled.select("plain").distinct()
    words = _words(forms, ["plain"], "plain")
    shared = words.groupBy("word").agg(F.count_distinct("plain").alias("names"))
    rarest = F.min_by(F.struct("word", F.col("start").alias("offset")), F.struct("names", -F.length("word"), "at"))
    lookup = words.join(shared, "word").groupBy("plain").agg(rarest.alias("key")).select("plain", "key.*")

    texts = texts.select(*keys, plain(F.col("text")).alias("text"))
    size, begin = F.length("plain"), F.col("begin")
    places = _words(texts, keys, "text").join(lookup, "word").select(*keys, "plain", (F.col("start") - F.col("offset")).alias("begin")).where("begin >= 0")

    def is_word(at: Column) -> Column:
        return F.substring("text", at.cast("int"), F.lit(1)).rlike(WORD)

    found = texts.join(places, keys).where(
        (F.substring("text", (begin + 1).cast("int"), size) == F.col("plain"))
        & ((begin == 0) | ~is_word(begin)) & ~is_word(begin + size + 1))
    earlier = Window.partitionBy(*keys).orderBy("begin", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    outer = (found.select(*keys, "plain", "begin", (begin + size).alias("end")).withColumn("reach", F.max("end").over(earlier))
             .where("reach IS NULL OR reach < end"))
    return outer.select(*keys, "plain").distinct().join(spelled, "plain").select(*keys, "name")
