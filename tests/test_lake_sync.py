"""A table that follows a changing lake holds exactly the lake's rows after every run."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rentlake.plans import lake_sync
from rentlake.schema import RAW_FIELDS

FIELDS = "path string, seq bigint, id string"


def contents(spark, table):
    return sorted(tuple(r) for r in lake_sync.read_rows(spark, table).select("path", "seq", "id").collect())


def test_random_changes(spark, tmp_path):
    """A made-up lake where files appear, change, run empty and vanish. Only changed files are read."""
    rng, table = random.Random(5), str(tmp_path / "table")
    lake, seq = {}, 0
    for step in range(7):
        old = dict(lake)
        for name in rng.sample(range(12), 5 if step else 9):
            if name in lake and rng.random() < 0.3:
                del lake[name]
                continue
            seq += 1
            lake[name] = tuple((seq * 100 + i, rng.choice(["M1", "M2", None])) for i in range(rng.choice([0, 1, 4, 30])))
        if step == 5:
            lake = {}
        files = spark.createDataFrame([(f"f{n}", str(hash(rows))) for n, rows in lake.items()], "path string, version string")
        rows = spark.createDataFrame([(f"f{n}", *row) for n, rows in lake.items() for row in rows], FIELDS)
        asked = []

        def read(wanted, rows=rows, asked=asked):
            asked += [r.path for r in wanted.collect()]
            return rows.join(wanted, "path", "left_semi")

        found = {r.path: r for r in lake_sync.sync_table(files, read, table).collect()}
        assert contents(spark, table) == sorted((f"f{n}", *row) for n, rows in lake.items() for row in rows)
        assert set(found) == {f"f{n}" for n in lake.keys() | old.keys()}
        for n in lake.keys() | old.keys():
            change = ("borrado" if n not in lake else "nuevo" if n not in old else "igual" if lake[n] == old[n] else "cambiado")
            ids = {i for _, i in lake.get(n, ()) if i}
            assert tuple(found[f"f{n}"])[1:] == (change, len(lake.get(n, ())), len(ids))
        assert sorted(asked) == sorted(r.path for r in found.values() if r.cambio in ("nuevo", "cambiado"))


def test_unchanged_lake_and_failed_run(spark, tmp_path):
    table = str(tmp_path / "table")
    files = spark.createDataFrame([("a", "1"), ("b", "1")], "path string, version string")
    rows = spark.createDataFrame([("a", 1, "M1"), ("b", 2, "M2")], FIELDS)
    with pytest.raises(ValueError):
        lake_sync.read_rows(spark, table)
    lake_sync.sync_table(files, lambda wanted: rows, table)
    before = sorted(p for p in Path(table).rglob("*") if p.is_file())
    again = lake_sync.sync_table(files, lambda wanted: rows, table)
    assert {r.cambio for r in again.collect()} == {"igual"}
    assert sorted(p for p in Path(table).rglob("*") if p.is_file()) == before

    changed = spark.createDataFrame([("a", "2")], "path string, version string")
    with pytest.raises(Exception, match="lost"):
        lake_sync.sync_table(changed, lambda wanted: rows.withColumn("id", F.raise_error(F.lit("lost")).cast("string")), table)
    assert contents(spark, table) == [("a", 1, "M1"), ("b", 2, "M2")]
    lake_sync.sync_table(changed, lambda wanted: rows.where("path = 'a'"), table)
    assert contents(spark, table) == [("a", 1, "M1")]


def test_parts_stay_few():
    """A thousand equal runs leave few parts and write a row few times."""
    parts, written = [], 0
    for i in range(1_000):
        merged = lake_sync.parts_to_merge(parts, 10)
        parts = [p for p in parts if p not in merged]
        if merged:
            parts.append(Row(part=f"m{i}", written=sum(p.live for p in merged), live=sum(p.live for p in merged)))
            written += parts[-1].live
        parts.append(Row(part=str(i), written=10, live=10))
    assert sum(p.live for p in parts) == 10_000
    assert len(parts) < 20 and written < 20 * 10_000


def test_csv_files(spark, tmp_path):
    """Raw CSV files with made-up cards; one is changed, one deleted, one added."""
    lake, table = tmp_path / "my lake", str(tmp_path / "table")

    def save(name, *codes):
        place = lake / "alquileres" / "2026-01-05" / name
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_text("," + ",".join(map(str, range(11))) + "\n" + "".join(
            f"{i},/flat/{c},img,alt,Centro,Flat,$ 900.000,900000,40,1,1,0\n" for i, c in enumerate(codes)))
        return place

    gone, _, _ = save("a.csv", "M1", "M2"), save("b 1.csv", "M3"), save("c.csv", "M4")
    lake_sync.sync_lake_files(spark, str(lake), table)
    gone.unlink()
    save("b 1.csv", "M3", "M5")
    save("d.csv", "M6")
    found = {r.path.rsplit("/", 1)[1]: (r.cambio, r.filas) for r in lake_sync.sync_lake_files(spark, str(lake), table).collect()}
    assert found == {"a.csv": ("borrado", 0), "b 1.csv": ("cambiado", 2), "c.csv": ("igual", 1), "d.csv": ("nuevo", 1)}
    assert sorted(r.id for r in lake_sync.read_rows(spark, table).collect()) == ["M3", "M4", "M5", "M6"]


def test_rows_stay_in_place(spark, tmp_path):
    """Whole rows of unchanged files are not sorted or shuffled to find the few changed ones. The cards are made up."""
    table = str(tmp_path / "table")
    fields = dict.fromkeys(RAW_FIELDS, "1")

    def lake_rows(changed):
        return spark.range(4_000).select(
            F.concat(F.lit("f"), F.col("id") % 400).alias("path"), F.col("id").alias("seq"),
            *[F.lit(v).alias(c) for c, v in fields.items() if c != "url"],
            F.concat(F.lit("/flat/M"), F.col("id") + F.when(F.col("id") % 400 < changed, 10_000).otherwise(0)).alias("url"))

    empty = spark.createDataFrame([("empty",)], "path string")
    first = lake_sync.sync_listing_rows(lake_rows(0), table, empty)
    assert {(r.cambio, r.filas) for r in first.collect()} == {("nuevo", 10), ("nuevo", 0)}
    wanted = spark.createDataFrame([("f1",), ("f2",)], "path string")
    assert 20 <= lake_rows(0).where(lake_sync._likely_listed(wanted)).count() < 100
    second = {r.path: r.cambio for r in lake_sync.sync_listing_rows(lake_rows(3), table).collect()}
    assert {p for p, c in second.items() if c == "cambiado"} == {"f0", "f1", "f2"} and second["empty"] == "borrado"
    assert contents(spark, table) == sorted((r.path, r.seq, r.url[6:]) for r in lake_rows(3).collect())
