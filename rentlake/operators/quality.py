"""Deduplication and quality rules between cleaned rows and the fact table.

Deduplication keeps, per listing id, the row that comes first in lake order.
Both forms combine map-side, so a listing reposted millions of times (or the one
group of rows without an id) never lands whole in one task:

* :func:`first_row_per_id` aggregates the whole row with ``min_by`` in one pass
  over the input; the default for fact preparation, where the input (cleaned or
  parsed rows) is costly to produce twice;
* :func:`first_per_id` aggregates only the order key and semi-joins on it (a
  unique key, so never skewed); used for narrow inputs such as (id, seq).

For stored tables, which are cheap to read twice, :func:`first_keys` also settles the
quality rules on a few numbers per listing, and :func:`rows_of` then fetches the whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Monthly rents outside this range are outliers or sale prices.
DEFAULT_PRICE_MIN = 400_000
DEFAULT_PRICE_MAX = 100_000_000
# Titles containing this word (any case) are sale offers, not rentals.
SALE_WORD = "venta"


def _order_key(order: list[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def _id_keys(order: list[str], id_col: str, within: list[str] | None, keep_null_ids: bool) -> list[str | Column]:
    """Grouping keys of a listing; with ``keep_null_ids`` every row without an id is its own."""
    own = [F.when(F.col(id_col).isNull(), _order_key(order)).alias("_own")] if keep_null_ids else []
    return [*(within or []), id_col, *own]


def first_per_id(df: DataFrame, order: list[str], id_col: str = "id", within: list[str] | None = None,
                 keep_null_ids: bool = False) -> DataFrame:
    """Keep the first row per id by the unique ``order`` columns; rows with a null id
    count as one id, so only the first of them survives, unless ``keep_null_ids`` keeps
    them all. ``within`` names columns (such as a snapshot date) that scope the id."""
    firsts = df.groupBy(*_id_keys(order, id_col, within, keep_null_ids)).agg(F.min(_order_key(order)).alias("_first"))
    if len(order) == 1:
        keys = firsts.select(F.col("_first").alias(order[0]))
    else:
        keys = firsts.select(*(F.col("_first")[c].alias(c) for c in order))
    return df.join(keys, order, "left_semi")


def first_row_per_id(df: DataFrame, order: list[str], id_col: str = "id",
                     within: list[str] | None = None, keep_null_ids: bool = False) -> DataFrame:
    """Same rows as :func:`first_per_id`, in one pass over the input: per id, the
    row with the smallest order key, combined map-side. Use it when the input is
    costly to produce twice (for example cards parsed from pages)."""
    row = F.min_by(F.struct(*df.columns), _order_key(order)).alias("_row")
    return df.groupBy(*_id_keys(order, id_col, within, keep_null_ids)).agg(row).select("_row.*")


def is_sale(servicio: Column) -> Column:
    return F.coalesce(F.lower(servicio).contains(SALE_WORD), F.lit(False))


def out_of_range(precio: Column, lo: int, hi: int) -> Column:
    return F.coalesce(~precio.between(lo, hi), F.lit(False))


def exclude_sales(df: DataFrame) -> DataFrame:
    """Drop sale offers; rows without a title stay."""
    return df.where(~is_sale(F.col("servicio")))


def price_bounds(df: DataFrame, lo: int = DEFAULT_PRICE_MIN, hi: int = DEFAULT_PRICE_MAX) -> DataFrame:
    """Drop rents outside ``[lo, hi]``; a bound itself passes and a null rent stays."""
    return df.where(~out_of_range(F.col("precio"), lo, hi))


def prepare_listings(df: DataFrame, order: list[str], dedup: bool = True, exclude_sale: bool = True,
                     bounds: bool = True, lo: int = DEFAULT_PRICE_MIN, hi: int = DEFAULT_PRICE_MAX,
                     single_pass: bool = True, keep_null_ids: bool = False) -> DataFrame:
    """Dedup first, then the sale rule, then the price rule, each switchable.
    ``single_pass`` deduplicates without reading the input twice; ``keep_null_ids``
    keeps all rows without an id instead of the first."""
    dedupe = first_row_per_id if single_pass else first_per_id
    out = dedupe(df, order, keep_null_ids=keep_null_ids) if dedup and "id" in df.columns else df
    if exclude_sale:
        out = exclude_sales(out)
    if bounds:
        out = price_bounds(out, lo, hi)
    return out


def first_keys(df: DataFrame, order: str, within: list[str] | None = None, exclude_sale: bool = True,
               bounds: bool = True, lo: int = DEFAULT_PRICE_MIN, hi: int = DEFAULT_PRICE_MAX) -> DataFrame:
    """``within``, ``id``, ``order`` and ``precio`` of each listing's first row, if that row passes
    the switchable rules. ``order`` is unique. All that is aggregated has a fixed width, so Spark
    keeps it in a hash table; texts would make it sort every task's whole rows in memory."""
    firsts = df.groupBy(*(within or []), "id").agg(
        F.min(order).alias(order), F.min_by("precio", order).alias("precio"),
        F.min_by(is_sale(F.col("servicio")), order).alias("_sale"))
    if exclude_sale:
        firsts = firsts.where(~F.col("_sale"))
    return (price_bounds(firsts, lo, hi) if bounds else firsts).drop("_sale")


def rows_of(df: DataFrame, keys: DataFrame, order: str) -> DataFrame:
    """The rows of ``df`` whose ``order`` is in ``keys``. The keys are hashed; the rows stream past them unsorted."""
    return df.join(keys.select(order).hint("shuffle_hash"), order, "left_semi")


def quality_audit(df: DataFrame, order: list[str], lo: int = DEFAULT_PRICE_MIN,
                  hi: int = DEFAULT_PRICE_MAX) -> DataFrame:
    """One row of counts: input rows, duplicates, sales among the survivors,
    out-of-range rents among the rest, and rows out. The counts add up.

    One pass: per id, its row count and the first row's title and rent (combined
    map-side), then one global aggregate over the ids."""
    first = F.min_by(F.struct("servicio", "precio"), _order_key(order))
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"), first.alias("f"))
    sale = is_sale(F.col("f.servicio"))
    outlier = ~sale & out_of_range(F.col("f.precio"), lo, hi)
    return per_id.agg(
        F.sum("n").cast("bigint").alias("rows_in"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.count_if(sale).alias("sales"),
        F.count_if(outlier).alias("out_of_range"),
        F.count_if(~sale & ~outlier).alias("rows_out"),
    ).select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
               for c in ("rows_in", "duplicates", "sales", "out_of_range", "rows_out")])


def duplicate_report(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Ids that occur on two or more rows, with their copy count and order range."""
    return (df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(order_col).alias("first_seq"),
                 F.max(order_col).alias("last_seq"))
            .where(F.col("copies") >= 2))
