"""The cleaned listings of a growing lake, kept in step with its files.

A run compares the lake's files with those of the last run and reads only new and changed ones.
The table lies in parts, one per run that wrote rows, next to a list of the lake's files that
names the part with each file's rows; rows that the list no longer names do not count. A run also
joins older parts that are no larger than what it writes anyway, or mostly out of date. Parts thus
grow by doubling: there are few of them, and a row is seldom written again.

Folders that the newest run no longer names stay on storage, as readers may still use them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentlake.operators.clean import clean_listings
from rentlake.plans.lake import listing_csv_rows
from rentlake.session import checkpoint_root
from rentlake.sources import commits

PARTS = "parts array<struct<part: string, written: bigint, live: bigint>>"
FILES = "path string, version string, part string, filas bigint, anuncios bigint"
FILTER_BITS = 1 << 23


def _files(spark: SparkSession, table_dir: str, last: Row | None) -> DataFrame:
    return spark.read.schema(FILES).parquet(f"{table_dir}/files/{last['run']}") if last else spark.createDataFrame([], FILES)


def read_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lake's files at the last complete run: version, part, rows and distinct listing ids."""
    return _files(spark, table_dir, commits.last_commit(spark, table_dir, PARTS))


def _part_rows(spark: SparkSession, table_dir: str, parts: list[Row], files: DataFrame) -> DataFrame:
    """The valid rows of some parts. Only parts with outdated rows are compared with the file list."""
    def read(chosen):
        return reduce(DataFrame.unionByName, [
            spark.read.parquet(f"{table_dir}/rows/{p['part']}").withColumn("part", F.lit(p["part"])) for p in chosen])

    whole, mixed = [p for p in parts if p["live"] == p["written"]], [p for p in parts if p["live"] != p["written"]]
    found = [read(whole)] if whole else []
    if mixed:
        found.append(read(mixed).join(files.select("path", "part"), ["path", "part"], "left_semi"))
    return reduce(DataFrame.unionByName, found).drop("part")


def read_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned rows of all files, as the last complete run left them."""
    last = commits.last_commit(spark, table_dir, PARTS)
    if last is None:
        raise ValueError(f"{table_dir} has no complete run yet")
    return _part_rows(spark, table_dir, last["parts"], _files(spark, table_dir, last))


def parts_to_merge(parts: list[Row], rows: int) -> list[Row]:
    """The older parts to join into one in a run that writes ``rows`` new rows, smallest first."""
    chosen = []
    for part in sorted(parts, key=lambda p: p["live"]):
        if part["live"] <= rows or part["written"] > 2 * part["live"]:
            chosen.append(part)
            rows += part["live"]
    return chosen if len(chosen) > 1 or any(p["written"] > p["live"] for p in chosen) else []


def sync_table(files: DataFrame, read: Callable[[DataFrame], DataFrame], table_dir: str) -> DataFrame:
    """Bring the table in step with ``files`` (``path, version``; each path once).

    ``read`` gets the new and changed paths and returns their cleaned rows, with ``path`` and
    ``id``. Returns every file of the last run or this one: ``path, cambio`` (nuevo, cambiado,
    borrado, igual), ``filas, anuncios`` (its rows and distinct ids now). Without changes
    nothing is written.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    last = commits.last_commit(spark, table_dir, PARTS)
    before = _files(spark, table_dir, last).withColumnRenamed("version", "_known")
    change = (F.when(F.col("_known").isNull(), "nuevo").when(F.col("version").isNull(), "borrado")
              .when(F.col("version") != F.col("_known"), "cambiado").otherwise("igual"))
    compared = files.select("path", "version").join(before, "path", "full").withColumn("cambio", change).drop("_known").checkpoint()
    fresh = compared.where("cambio IN ('nuevo', 'cambiado')")
    seen = {r["cambio"] for r in compared.select("cambio").distinct().collect()}
    if seen - {"igual"}:
        _write_run(spark, compared, read(fresh.select("path")) if seen & {"nuevo", "cambiado"} else None, table_dir, last)
    now = read_files(spark, table_dir).select("path", "filas", "anuncios")
    return compared.select("path", "cambio").join(now, "path", "left").fillna(0, ["filas", "anuncios"])


def _write_run(spark: SparkSession, compared: DataFrame, new_rows: DataFrame | None, table_dir: str, last: Row | None) -> None:
    run = commits.new_run()
    same = compared.where("cambio = 'igual'")
    live = {r["part"]: r["n"] for r in same.groupBy("part").agg(F.sum("filas").alias("n")).collect()}
    parts = [Row(part=p["part"], written=p["written"], live=live.get(p["part"], 0)) for p in (last["parts"] if last else [])]
    added, counts = [], spark.createDataFrame([], "path string, filas bigint, anuncios bigint")

    def write(rows: DataFrame, part: str) -> DataFrame:
        # Rebalancing joins small files and splits large ones.
        rows.hint("rebalance", "path").write.parquet(f"{table_dir}/rows/{part}")
        return spark.read.parquet(f"{table_dir}/rows/{part}")

    if new_rows is not None:
        counts = write(new_rows, run).groupBy("path").agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("id").alias("anuncios")).checkpoint()
        n = counts.agg(F.coalesce(F.sum("filas"), F.lit(0))).first()[0]
        added.append(Row(part=run, written=n, live=n))
    merged = parts_to_merge(parts, sum(p["live"] for p in added))
    if merged:
        joined, old = f"{run}-merged", [p["part"] for p in merged]
        write(_part_rows(spark, table_dir, merged, same), joined)
        n = sum(p["live"] for p in merged)
        added.append(Row(part=joined, written=n, live=n))
        parts = [p for p in parts if p["part"] not in old]
        same = same.withColumn("part", F.when(F.col("part").isin(old), joined).otherwise(F.col("part")))
    fresh = (compared.where("cambio IN ('nuevo', 'cambiado')").select("path", "version").join(counts, "path", "left")
             .withColumn("part", F.lit(run)).fillna(0, ["filas", "anuncios"]))
    names = ["path", "version", "part", "filas", "anuncios"]
    same.select(*names).unionByName(fresh.select(*names)).write.parquet(f"{table_dir}/files/{run}")
    commits.commit(spark, table_dir, PARTS, run, [tuple(p) for p in parts + added])


def _likely_listed(wanted: DataFrame) -> Column:
    """A test on ``path`` that every path of ``wanted`` passes and most others fail. Its size is
    fixed (1 MB), so rows are sorted out where they are read; with very many paths more rows pass."""
    bit = F.pmod(F.xxhash64("path"), F.lit(FILTER_BITS))
    words = (wanted.select(F.shiftright(bit, 6).alias("id"), (bit % 64).cast("int").alias("at"))
             .groupBy("id").agg(F.expr("bit_or(shiftleft(1L, at))").alias("bits")))
    every = wanted.sparkSession.range(FILTER_BITS // 64).join(words, "id", "left")
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).getField("bits"))
    return F.getbit(F.get(table.scalar(), F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1


def sync_listing_rows(raw: DataFrame, table_dir: str, paths: DataFrame | None = None) -> DataFrame:
    """:func:`sync_table` for a lake whose files were loaded into one table of raw rows. ``paths``
    names further files, which may have no rows. A file's version is a hash of its rows."""
    digest = F.sum(F.xxhash64(*[c for c in sorted(raw.columns) if c != "path"]).cast("decimal(38,0)"))
    versions = raw.groupBy("path").agg(F.concat_ws(":", F.count(F.lit(1)), digest).alias("version"))
    if paths is not None:
        named = paths.select("path").distinct().withColumn("version", F.lit(None).cast("string"))
        versions = versions.union(named).groupBy("path").agg(F.max("version").alias("version")).fillna("empty", ["version"])
    is_new = commits.last_commit(raw.sparkSession, table_dir, PARTS) is None

    def read(wanted: DataFrame) -> DataFrame:
        # A new table takes every file; later, only rows that may be wanted are brought to the list of paths.
        rows = raw.where("path IS NOT NULL") if is_new else raw.where(_likely_listed(wanted)).join(wanted, "path", "left_semi")
        return clean_listings(rows, carry=["path", "seq"])

    return sync_table(versions, read, table_dir)


def sync_lake_files(spark: SparkSession, lake_root: str, table_dir: str) -> DataFrame:
    """:func:`sync_table` for the ``*.csv`` files below a folder, told apart by size and time of
    change. Files of no bytes count as absent. Names of new and changed files pass through the driver."""
    root = lake_root.rstrip("/")
    tail = re.sub("^[a-z0-9]+:/*[^/]*(?=/)", "", root).strip("/") + "/"

    def relative(column: str):
        return F.element_at(F.split(column, re.escape(tail), 2), -1)

    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    files = found.where("length > 0").select(relative("path").alias("path"), F.concat_ws(":", "length", F.unix_micros("modificationTime")).alias("version"))

    def read(wanted: DataFrame) -> DataFrame:
        rows = listing_csv_rows(spark, [f"{root}/{r['path']}" for r in wanted.collect()])
        return rows.withColumn("path", relative("uri")).drop("uri")

    return sync_table(files, read, table_dir)
