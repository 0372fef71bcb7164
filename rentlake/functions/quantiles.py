"""Exact grouped quantiles that stay safe when one group is huge.

Spark's exact ``percentile`` keeps a value-to-count map per group and merges all
partial maps of a group in one task, so memory grows with the number of distinct
values in the largest group. Prices repeat a lot, rents per square metre barely.

Inputs that the optimizer knows to be small use ``percentile``. All others use a plan
that never holds a whole group in one task:

1. equal values of a group are counted (with partial aggregation before the shuffle);
2. the counts are summed per narrow value range, of which a group has a bounded number,
   and running sums over the ranges tell which of them hold the wanted ranks;
3. only the values of those ranges are put in order, each range by itself.

Quantiles interpolate linearly at position ``p * (n - 1)``, exactly as ``percentile``
does, so both give the same doubles. Nulls are left out; NaN counts as the largest value.
Either way the result is an ordinary lazy DataFrame: no job runs until it is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Inputs estimated below this cannot hold a group too large for one aggregation buffer.
SMALL_INPUT_BYTES = 16 * 1024 * 1024
# Value ranges per factor e: neighbouring ranges differ by about 0.1 %.
RANGES_PER_E = 1_024


@dataclass(frozen=True)
class Quantile:
    """Output column ``name`` = exact quantile ``prob`` of the non-null ``value``."""
    name: str
    value: Column | str
    prob: float = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_range(v: Column) -> Column:
    """Number of the logarithmic range a value lies in; never falls as the value rises."""
    # The smallest positive double has a logarithm above -746, so the shift keeps signs apart.
    size = F.rint(F.ln(F.abs(v)) * F.lit(float(RANGES_PER_E))) + F.lit(746.0 * RANGES_PER_E)
    return F.when(v == 0, F.lit(0.0)).otherwise(F.signum(v) * size)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan; no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def aggregate_with_quantiles(df: DataFrame, keys: list[str], aggs: list[Column], quantiles: list[Quantile],
                             small_input: int = SMALL_INPUT_BYTES) -> DataFrame:
    """``df.groupBy(keys).agg(*aggs, *quantiles)`` with exact quantiles at any size."""
    if not quantiles or estimated_bytes(df) <= small_input:
        return df.groupBy(*keys).agg(*aggs, *(
            F.percentile(_col(q.value).cast("double"), F.lit(q.prob)).alias(q.name) for q in quantiles))
    base = df.groupBy(*keys).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    joined = _join_on_keys(base, exact_quantiles(df, keys, quantiles), keys)
    return joined if aggs else joined.drop("_rows")


def exact_quantiles(df: DataFrame, keys: list[str], quantiles: list[Quantile]) -> DataFrame:
    """``_group`` (a struct of the keys) and one column per quantile."""
    values: dict[str, Column] = {}
    for q in quantiles:
        values.setdefault(str(_col(q.value)), _col(q.value).cast("double"))
    number = {text: i for i, text in enumerate(values)}
    # One struct key compares nulls as equal, so a null group joins like any other.
    group = F.struct(*keys) if keys else F.lit(0)
    entries = F.array(*(F.struct(F.lit(i).alias("of"), v.alias("v")) for i, v in enumerate(values.values())))
    counts = (df.select(group.alias("_group"), F.explode(entries).alias("_e"))
              .select("_group", F.col("_e.of").alias("_of"), F.col("_e.v").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy("_group", "_of", "_v").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_range", value_range(F.col("_v"))))

    series = Window.partitionBy("_group", "_of")
    ranges = (counts.groupBy("_group", "_of", "_range").agg(F.sum("_c").alias("_in_range"))
              .withColumn("_n", F.sum("_in_range").over(series))
              .withColumn("_before", F.sum("_in_range").over(series.orderBy("_range")) - F.col("_in_range")))

    def position(prob: float) -> Column:
        return (F.col("_n") - 1) * F.lit(float(prob))

    def holds(rank: Column, first: Column, size: Column) -> Column:
        return (first <= rank) & (rank < first + size)

    wanted = F.lit(False)
    for text, i in number.items():
        for prob in sorted({q.prob for q in quantiles if str(_col(q.value)) == text}):
            for rank in (F.floor(position(prob)), F.ceil(position(prob))):
                wanted = wanted | ((F.col("_of") == i) & holds(rank, F.col("_before"), F.col("_in_range")))
    inside = counts.join(ranges.where(wanted).drop("_in_range"), ["_group", "_of", "_range"])
    in_order = Window.partitionBy("_group", "_of", "_range").orderBy("_v")
    ranked = inside.withColumn("_first", F.col("_before") + F.sum("_c").over(in_order) - F.col("_c"))

    ends = []
    for k, q in enumerate(quantiles):
        mine = F.col("_of") == number[str(_col(q.value))]
        for side, rank in (("lower", F.floor(position(q.prob))), ("upper", F.ceil(position(q.prob)))):
            ends.append(F.max(F.when(mine & holds(rank, F.col("_first"), F.col("_c")), F.col("_v"))).alias(f"_{side}{k}"))
        ends.append(F.max(F.when(mine, position(q.prob))).alias(f"_position{k}"))
    found = (ranked.groupBy("_group") if keys else ranked.groupBy()).agg(*ends)
    return found.select(*(["_group"] if keys else []), *(
        _between(F.col(f"_lower{k}"), F.col(f"_upper{k}"), F.col(f"_position{k}")).alias(q.name)
        for k, q in enumerate(quantiles)))


def _between(lower: Column, upper: Column, position: Column) -> Column:
    mixed = (F.ceil(position) - position) * lower + (position - F.floor(position)) * upper
    return F.when(lower == upper, lower).otherwise(mixed)


def _join_on_keys(left: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        # Both sides are one-row global aggregates: attach as a scalar subquery.
        packed = found.select(F.struct(*found.columns).alias("_s")).scalar()
        return left.select("*", *[packed.getField(c).alias(c) for c in found.columns])
    return left.withColumn("_group", F.struct(*keys)).join(found, "_group", "left").drop("_group")


def bin_by_edges(value: Column, inner_edges: list[Column], decimals: int = 6) -> Column:
    """Right-closed bin index: the number of inner edges strictly below the value,
    both rounded to ``decimals`` so interpolation noise cannot split equal values."""
    v = F.round(value, decimals)
    count = F.lit(0)
    for e in inner_edges:
        count = count + F.when(F.round(e, decimals) < v, 1).otherwise(0)
    return F.when(value.isNotNull(), count)


def edges_distinct(edges: list[Column], decimals: int = 6) -> Column:
    """True when no two rounded edges are equal."""
    rounded = [F.round(e, decimals) for e in edges]
    checks = [rounded[i] != rounded[j] for i in range(len(rounded)) for j in range(i + 1, len(rounded))]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out
