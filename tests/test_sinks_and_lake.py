"""Round trips through CSV and Parquet, landing and history merges, and the
file-lake readers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentlake.plans import lake
from rentlake.schema import FACT_COLUMNS, RAW_FIELDS
from rentlake.sources import lake as lake_src
from rentlake.sources import sinks
from rentlake.sources.tables import read_table


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_csv_round_trip_keeps_values(spark):
    rows = [(1, " padded ", "a,b", 'say "hi"', "line\nbreak", "\ttab", 2.5), (2, None, "", "N/A", "x", "y", None)]
    df = spark.createDataFrame(rows, "k bigint, a string, b string, c string, d string, e string, v double")
    path = f"{fresh('csv')}/out.csv"
    sinks.write_csv(df, path)
    back = {r.k: tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()}
    assert back[1] == rows[0]
    assert back[2] == (2, None, None, None, "x", "y", None)


def test_raw_csv_layout_reads_back(spark, sf0001):
    out = fresh("raw")
    got = lake.export_raw_csv(spark, sf0001, out).orderBy("seq").collect()
    raw = read_table(spark, sf0001, "raw_listings").orderBy("seq").collect()
    assert len(got) == len(raw)
    for g, r in zip(got, raw):
        assert g.seq == r.seq
        for i, name in enumerate(RAW_FIELDS):
            assert g[str(i)] == (r[name] if r[name] != "" else None)


def test_land_pages_is_idempotent(spark, sf001):
    table = fresh("land")
    first = sorted(map(tuple, lake.land_page_snapshot(spark, sf001, table).collect()))
    again = sorted(map(tuple, lake.land_page_snapshot(spark, sf001, table).collect()))
    assert first == again and first
    landed = spark.read.parquet(table)
    assert landed.count() == sum(r[2] for r in first)


def test_history_merge_any_grouping_and_twice(spark, sf001):
    rows = lake.history_rows(spark, sf001).persist()
    dates = sorted(r.snapshot for r in rows.select("snapshot").distinct().collect())
    one_go = fresh("hist")
    lake.merge_snapshots(rows, one_go)
    expect = sorted(map(tuple, lake.read_history(spark, one_go).collect()), key=repr)
    piecewise = fresh("hist")
    half = dates[len(dates) // 2]
    lake.merge_snapshots(rows.where(F.col("snapshot") >= half), piecewise)
    lake.merge_snapshots(rows.where(F.col("snapshot") < half), piecewise)
    lake.merge_snapshots(rows.where(F.col("snapshot") == dates[0]), piecewise)
    got = sorted(map(tuple, lake.read_history(spark, piecewise).collect()), key=repr)
    rows.unpersist()
    assert got == expect


def write_file(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_file_lake_newest_folder_and_readers(spark):
    root = fresh("lake")
    card = "<div class='property-card__container'><a href='/x/M1'></a></div>"
    write_file(root, "alquileres/01/2026-04-28/pagina_1.html", card)
    write_file(root, "alquileres/02/2026-04-28/pagina_10.html", card)
    write_file(root, "alquileres/02/2026-04-28/pagina_2.html", card + card)
    write_file(root, "alquileres/03/2026-04-27/pagina_1.html", card)
    write_file(root, "respaldo/2026-05-01/pagina_1.html", card)
    paths = lake_src.lake_file_paths(spark, root, "*.html")
    newest = lake_src.newest_folder_files(paths).orderBy("rank").collect()
    assert [r.path for r in newest] == ["alquileres/02/2026-04-28/pagina_10.html",
                                        "alquileres/02/2026-04-28/pagina_2.html"]
    pages = lake_src.read_html_pages(spark, os.path.join(root, "alquileres/02/2026-04-28"))
    assert sorted(len(r.html) for r in pages.collect()) == [len(card), 2 * len(card)]


def test_lake_csv_files(spark):
    root = fresh("csv")
    header = "," + ",".join(str(i) for i in range(11)) + "\n"
    write_file(root, "good/pagina_1.csv", header + '0,/x/M1,i,"a, b", LOS CEREZOS ,T,$ 1,1,45.0,2,1.0,0\n1,,,,N/A,,,,,,,\n')
    write_file(root, "bad/pagina_1.csv", "a,b\n1,2\n")
    raw, clean = lake_src.read_listing_csv(spark, f"{root}/good")
    good = raw.orderBy("pos").collect()
    assert good[0].alt_img == "a, b" and good[0].barrio == " LOS CEREZOS " and good[1].barrio == "N/A"
    assert [r.pos for r in good] == [0, 1] and clean.count() == 0
    with pytest.raises(Exception, match="neither a raw nor a clean"):
        lake_src.read_listing_csv(spark, f"{root}/bad")[0].collect()


def test_lake_csv_files_are_streamed(spark):
    """Files above the size limit of whole-file reads, with odd but valid records (made up for the test)."""
    root = fresh("csv")
    header = "," + ",".join(str(i) for i in range(11)) + "\n"
    write_file(root, "página 1+%20.csv", "\ufeff" + header + '0,/x/M1,i,"a\n\n""b"", c",5" x,T\n\n1\n,,,,,,,,,,,\n')
    write_file(root, "página 2.csv", "")
    write_file(root, "página 3.csv", ",".join(["more", *reversed(FACT_COLUMNS)]) + "\n" + ",".join(["x", *reversed(FACT_COLUMNS)]) + "\n")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 10)
    try:
        raw, clean = (part.orderBy("pos").collect() for part in lake_src.read_listing_csv(spark, root))
    finally:
        spark.conf.unset(limit)
    assert [(r.pos, r.alt_img, r.barrio) for r in raw] == [(0, 'a\n\n"b", c', '5" x'), (1, None, None), (2, "", "")]
    assert {r.uri.rsplit("/", 1)[1] for r in raw} == {"página 1+%20.csv"}
    assert [[r[c] for c in FACT_COLUMNS] for r in clean] == [list(FACT_COLUMNS)]


def test_load_listings_prefers_pages(spark, sf001):
    rows = lake.load_listings(spark, sf001)
    assert {r.source for r in rows.select("source").distinct().collect()} == {"html"}


def test_written_fact_tables(spark, sf001):
    out = fresh("fact")
    fact = lake.build_fact_from_csv_lake(spark, sf001, out)
    assert os.path.isdir(f"{out}/{sinks.FACT_CSV_NAME}")
    csv_back = spark.read.options(**sinks.CSV_READ_OPTIONS).csv(f"{out}/{sinks.FACT_CSV_NAME}")
    assert csv_back.count() == fact.count() and "valor_m2" in csv_back.columns
    ids = [r.id for r in fact.collect()]
    assert len(ids) == len(set(ids))


def test_a_lake_is_listed_once(spark, monkeypatch):
    root, listed = fresh("files"), []
    write_file(root, "alquileres/2026-04-28/pagina_1.csv", "," + ",".join(map(str, range(11))) + "\n0,/x/M1,i,a,Sur,T,$ 1,1,45.0,2,1.0,0\n")
    names = lake_src.lake_file_paths
    monkeypatch.setattr(lake_src, "lake_file_paths", lambda *a: listed.append(a) or names(*a))
    assert [r.id for r in lake.load_lake(spark, root).collect()] == ["M1"] and len(listed) == 1


def test_load_lake_of_files(spark):
    root = fresh("files")
    card = ("<div class='property-card__container'><a href='/inmueble/x/M77'></a>"
            "<div class='property-card__detail-top__left'><div>los cerezos | Altamira</div></div>"
            "<div class='property-card__detail-price'>$ 2.000.000</div></div>")
    write_file(root, "alquileres/2026-04-27/pagina_1.html", card)
    write_file(root, "alquileres/2026-04-28/pagina_1.html", card + card)
    rows = lake.load_lake(spark, root).collect()
    assert len(rows) == 2 and {r.source for r in rows} == {"html"}
    assert rows[0].barrio == "Los Cerezos" and rows[0].id == "M77" and rows[0].precio == 2000000
    csv_root = fresh("files")
    header = "," + ",".join(str(i) for i in range(11)) + "\n"
    write_file(csv_root, "alquileres/2026-04-28/pagina_1.csv", header + "0,/x/M1,i,a,N/A,T,$ 1,1,45.0,2,1.0,0\n")
    write_file(csv_root, "alquileres/2026-04-28/pagina_2.csv", header + "0,/x/M2,i,a,Sur,T,$ 1,1,nan,-1,1.0,0\n")
    write_file(csv_root, "alquileres/2026-04-20/pagina_1.csv", header + "0,/x/M3,i,a,Sur,T,$ 1,1,1,1,1,0\n")
    got = {r.id: r for r in lake.load_lake(spark, csv_root).collect()}
    assert set(got) == {"M1", "M2"} and got["M1"].barrio is None and got["M2"].area is None
    try:
        lake.load_lake(spark, fresh("empty"))
        raise AssertionError("an empty lake must be an error")
    except ValueError:
        pass


def test_read_fact_csv_and_parquet(spark, sf001):
    out = fresh("fact")
    fact = lake.build_fact_from_csv_lake(spark, sf001, out)
    from_csv = lake.read_fact(spark, f"{out}/{sinks.FACT_CSV_NAME}")
    from_parquet = lake.read_fact(spark, f"{out}/{sinks.FACT_PARQUET_NAME}")
    assert from_csv.count() == from_parquet.count() == fact.count()
    assert {"valor_m2", "tipo"} <= set(from_csv.columns) and dict(from_csv.dtypes)["precio"] == "bigint"


def test_literal_keyword(spark, sf001):
    from rentlake.operators import dashboard
    from rentlake.plans import exports
    df = exports.load_exports(spark, sf001)
    regex = dashboard.search_listings(df, facets=dashboard.FacetFilter(keyword="l.s cerezos"), k=48).first()
    literal = dashboard.search_listings(df, facets=dashboard.FacetFilter(keyword="l.s cerezos", keyword_literal=True),
                                        k=48).first()
    assert regex is not None and regex.hits > 0 and literal is None


def test_fact_csv_of_any_number_of_files(spark, sf0001):
    """The first copy of a listing survives whether the CSV has one part file or several."""
    from rentlake.plans import exports
    rows = spark.read.parquet(f"{sf0001}/listing_exports.parquet").orderBy("export_row")
    expected = sorted(map(tuple, exports.refreshed_fact(spark, sf0001).drop("export_row").collect()), key=repr)
    for parts in (1, 3):
        path = f"{fresh('factcsv')}/fact.csv"
        spread = rows.repartitionByRange(parts, "export_row").sortWithinPartitions("export_row")
        sinks.write_csv(spread.select(*FACT_COLUMNS), path)
        got = lake.prepare_fact_csv(spark, path)
        assert sorted(map(tuple, got.drop("valor_m2").collect()), key=repr) == expected


def test_every_page_of_a_lake_with_odd_file_names(spark):
    """Spaces, accents, percent signs and empty files in the lake's names, made up for this test."""
    root = fresh("odd lake")
    for i, name in enumerate(("pagina 2.html", "página%201.html", "a+b.html")):
        write_file(root, f"alquileres/2026-04-28/{name}", f"<div class='property-card__container'><a href='/x/M{i}'></a></div>")
    write_file(root, "alquileres/2026-04-28/vacia.html", "")
    got = {r.path: r.id for r in lake.load_lake(spark, root).collect()}
    assert got == {"alquileres/2026-04-28/pagina 2.html": "M0", "alquileres/2026-04-28/página%201.html": "M1",
                   "alquileres/2026-04-28/a+b.html": "M2"}
    assert lake.build_fact_from_files(spark, root, fresh("fact")).count() == 0  # a price of 0 is out of range


def test_undated_rows_and_numeric_portals(spark):
    """Made-up tables: nothing dated gives empty results; a portal named 007 keeps its name."""
    for path, landed in (("sin_fecha/p.html", []), ("007/2026-04-28/p.html", [("007", "2026-04-28", 1, 0)])):
        tables = fresh("tables")
        spark.createDataFrame([(1, path, None, "<p>")], "page_id long, path string, saved_at timestamp, html string").write.parquet(f"{tables}/listing_pages.parquet")
        assert [tuple(r) for r in lake.land_page_snapshot(spark, tables).collect()] == landed
        raw = spark.createDataFrame([(1, path, 0)], "seq long, path string, row_in_file int")
        raw.select("*", F.lit(None).cast("timestamp").alias("saved_at"), *[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS]).write.parquet(f"{tables}/raw_listings.parquet")
        assert lake.merge_listing_history(spark, tables).count() == 0
    raw.write.parquet(f"{tables}/narrow/raw_listings.parquet")
    with pytest.raises(ValueError, match="lack the raw columns"):
        lake.build_fact_from_csv_lake(spark, f"{tables}/narrow")
