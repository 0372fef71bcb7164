"""Every state a listing went through, with the dates it held.

A version lasts from the first snapshot that shows it to the snapshot where the listing has changed
or is gone. The stored table has the versions open at the newest snapshot, and per run those that
it closed; a new snapshot is compared with the open versions only, whatever the history's length.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.operators import history
from rentlake.plans import lake
from rentlake.session import checkpoint_root, fresh_output_dir
from rentlake.sources import commits
from rentlake.sources.tables import read_table

STATE = ["barrio", "servicio", "precio", "area", "habitaciones", "banos", "parqueaderos"]
VERSION = ["id", "valid_from", "valid_to", "snapshots", *STATE]
SNAPSHOT = "snapshot date"


def versions_of(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The versions of a whole history. ``rows``: at most one per ``id`` and ``snapshot``;
    ``dates``: every snapshot of the lake (one column), also those without rows."""
    known = dates.agg(F.sort_array(F.collect_set(dates.columns[0]))).scalar()
    own = Window.partitionBy("id").orderBy("snapshot")
    state = F.struct(*STATE)
    placed = rows.select("id", "snapshot", *STATE).withColumn("_dates", known).withColumn("_at", F.array_position("_dates", F.col("snapshot")))
    follows = (F.lag("_at").over(own) == F.col("_at") - 1) & F.lag(state).over(own).eqNullSafe(state)
    runs = placed.withColumn("_next", F.get("_dates", F.col("_at").cast("int"))).withColumn("_starts", F.when(follows, 0).otherwise(1))
    runs = runs.withColumn("_version", F.sum("_starts").over(own))
    return runs.groupBy("id", "_version").agg(
        F.min("snapshot").alias("valid_from"), F.max_by("_next", "snapshot").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("snapshots"), F.first(state).alias("s")).select(
        "id", "valid_from", "valid_to", "snapshots", "s.*")


def _store(spark: SparkSession, versions: DataFrame, day: datetime.date, store_dir: str) -> None:
    """Write versions with their ``valid_to`` as of ``day`` as a run of their own."""
    run = commits.new_run()
    versions.select(*VERSION).where("valid_to IS NULL").write.parquet(f"{store_dir}/open/{run}")
    versions.select(*VERSION).where("valid_to IS NOT NULL").write.parquet(f"{store_dir}/closed/{run}")
    commits.commit(spark, store_dir, SNAPSHOT, run, day)


def load_history(rows: DataFrame, dates: DataFrame, store_dir: str) -> None:
    """Fill a new store with a whole history at once."""
    if commits.last_commit(rows.sparkSession, store_dir, SNAPSHOT):
        raise ValueError(f"{store_dir} already holds versions; add snapshots to it one by one")
    newest = dates.agg(F.max(dates.columns[0])).first()[0]
    if newest is not None:
        checkpoint_root(rows.sparkSession)
        _store(rows.sparkSession, versions_of(rows, dates).checkpoint(), newest, store_dir)


def add_snapshot(rows: DataFrame, day: datetime.date, store_dir: str) -> None:
    """Add the rows of one snapshot (at most one per ``id``), newer than all before it. The
    newest snapshot added again changes nothing; an older one is an error."""
    spark = rows.sparkSession
    last = commits.last_commit(spark, store_dir, SNAPSHOT)
    if last and day <= last["snapshot"]:
        if day == last["snapshot"]:
            return
        raise ValueError(f"snapshot {day} is older than {last['snapshot']}, the newest one stored")
    state: Column = F.struct(*STATE)
    now = rows.select("id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(1).alias("snapshots"), *STATE)
    if last is None:
        _store(spark, now, day, store_dir)
        return
    checkpoint_root(spark)
    before = spark.read.parquet(f"{store_dir}/open/{last['run']}").select("id", F.struct(*VERSION).alias("old"), state.alias("was"))
    both = before.join(now.select("id", F.struct(*VERSION).alias("new"), state.alias("is")), "id", "full")
    stays = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("was").eqNullSafe(F.col("is"))
    longer = F.col("old").withField("snapshots", F.col("old.snapshots") + 1)
    ended = F.col("old").withField("valid_to", F.lit(day))
    found = F.when(stays, F.array(longer)).otherwise(F.filter(F.array(ended, F.col("new")), lambda v: v.isNotNull()))
    _store(spark, both.select(F.inline(found)).checkpoint(), day, store_dir)


def read_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """All versions as of the newest stored snapshot."""
    runs = [r["run"] for r in commits.read_commits(spark, store_dir, SNAPSHOT).orderBy("number").collect()]
    if not runs:
        raise ValueError(f"{store_dir} holds no snapshot yet")
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{store_dir}/open/{runs[-1]}"),
                                          spark.read.parquet(*[f"{store_dir}/closed/{r}" for r in runs])])


def market_of(versions: DataFrame, day: Column) -> DataFrame:
    """The listings on offer at a snapshot of the lake."""
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def listing_versions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the versions of the CSV lake's listings: the history up to the newest snapshot at
    once, then that snapshot as a daily run adds it."""
    store = store_dir or fresh_output_dir(spark, "listing_versions")
    checkpoint_root(spark)
    dates = history.dated_portal_rows(read_table(spark, tables_dir, "raw_listings")).select("snapshot").distinct().checkpoint()
    rows = lake.snapshot_survivors(spark, tables_dir, ["id", *STATE]).where("id IS NOT NULL").select("id", "snapshot", *STATE).checkpoint()
    newest = dates.agg(F.max("snapshot")).first()[0]
    if newest is None:
        return versions_of(rows, dates)
    load_history(rows.where(F.col("snapshot") < F.lit(newest)), dates.where(F.col("snapshot") < F.lit(newest)), store)
    add_snapshot(rows.where(F.col("snapshot") == F.lit(newest)), newest, store)
    return read_versions(spark, store)


_STATE = ", ".join(STATE)
LISTING_VERSIONS_SQL = f"""
WITH d AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS k FROM ({lake.snapshot_dates_sql()})),
r AS (SELECT id, k, snapshot, {_STATE}, row({_STATE})::VARCHAR AS state
      FROM ({lake.SNAPSHOT_SURVIVORS_SQL}) JOIN d USING (snapshot) WHERE id IS NOT NULL),
g AS (SELECT *, k - row_number() OVER (PARTITION BY id, state ORDER BY k) AS island FROM r)
SELECT id, min(g.snapshot) AS valid_from, (SELECT snapshot FROM d WHERE d.k = max(g.k) + 1) AS valid_to,
       count(*)::INT AS snapshots, {_STATE}
FROM g GROUP BY id, state, island, {_STATE}
"""
