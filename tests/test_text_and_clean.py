"""Text normalisation matches Python's string methods; cleaning follows the
fact layout on hand-built rows."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlake.functions import text as tx
from rentlake.operators.clean import clean_listings
from rentlake.schema import RAW_FIELDS

ALPHABET = "abcñáéÍÓZ -.'/|2\t\xa0　ĳ"


def python_barrio(s):
    return None if s is None else re.split(r"\s{2,}", s)[0].title().strip()


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=40))
def test_title_strip_and_zone_cut_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(tx.title_case(F.col("s")).alias("t"), tx.strip_ws(F.col("s")).alias("w"),
                    tx.normalise_text(tx.cut_zone_suffix(F.col("s"))).alias("b")).collect()
    for v, row in zip(values, got):
        assert row.t == (None if v is None else v.title())
        assert row.w == (None if v is None else v.strip())
        assert row.b == python_barrio(v)


def test_title_case_examples(spark):
    cases = {"chicó-norte ii": "Chicó-Norte Ii", "bogotá d.c.": "Bogotá D.C.", "N/A": "N/A",
             "LA CASTELLANA": "La Castellana", "o'neil 2do": "O'Neil 2Do"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", tx.title_case(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_numeric_text_and_price_digits(spark):
    texts = ["2.0", "-1", "nan", "2d", "abc", ".5", "+3.9", "", None, "1443240000", "2\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(tx.parse_decimal(F.col("s")).alias("d"),
                     tx.truncate_to(tx.parse_decimal(F.col("s")), "int").alias("i")).collect()
    assert [r.d for r in rows] == [2.0, -1.0, None, None, None, 0.5, 3.9, None, None, 1443240000.0, None]
    assert [r.i for r in rows] == [2, -1, None, None, None, 0, 3, None, None, 1443240000, None]
    prices = ["$ 1.450.000", "$1.500.000,50", "Consultar", None, "9" * 25, "$ ²3"]
    df = spark.createDataFrame([(p,) for p in prices], "s string")
    got = [r.p for r in df.select(tx.digits_price(F.col("s")).alias("p")).collect()]
    assert got == [1450000, 150000050, 0, 0, 0, 3]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS))


RAW = {"url": "/ver/M1", "url_img": None, "alt_img": None, "barrio": None, "titulo": None, "precio_str": None, "precio": None,
       "area": None, "habitaciones": None, "banos": None, "parqueaderos": None}
# One rule per line: raw field, its text, column and value after cleaning.
RULES = [
    ("barrio", "SAN JOSÉ-sur\u00a0\u00a0Sector 3", "barrio", "San José-Sur"), ("barrio", "\tpie de monte", "barrio", "Pie De Monte"),
    ("titulo", "  dúplex 2do PISO", "servicio", "Dúplex 2Do Piso"), ("alt_img", "o'higgins 5b", "alt_img", "O'Higgins 5B"),
    ("precio", "820000.99", "precio", 820000), ("precio", "-1", "precio", -1), ("area", "33.75", "area", 33.75), ("area", "-1", "area", None),
    ("habitaciones", "4.7", "habitaciones", 4), ("banos", "-1.0", "banos", None), ("parqueaderos", "0", "parqueaderos", 0),
    ("url", "/ver/mM0Z-M9", "id", "M0Z"), ("url", "/ver/m0", "id", None), ("url", "/ver/m0", "link", tx.DEFAULT_BASE_URL + "/ver/m0"),
]


def test_clean_listings_rule_by_rule(spark):
    rows = [(i, *{**RAW, field: text}.values()) for i, (field, text, _, _) in enumerate(RULES)]
    out = {r.seq: r for r in clean_listings(raw_frame(spark, rows), carry=["seq"]).collect()}
    assert [out[i][name] for i, (_, _, name, _) in enumerate(RULES)] == [value for *_, value in RULES]


def test_clean_listings_odd_rows(spark):
    rows = [
        (1, "", None, "N/A", "N/A", None, "Consultar", "", "nan", "2.0", "1.5", "-1"),
        (2, "/x/m123", "i", "a", "  two leading", "venta", "$ 1", "12.7", "2d", "-1", "abc", "2"),
        (3, "https://alquileres.example/inmueble/M99?x=1", "i", "a", "\tEl  Recreo", "T", "$ 1", "5", "0.0",
         "3.9", "-1.0", "0"),
    ]
    out = {r.seq: r for r in clean_listings(raw_frame(spark, rows), carry=["seq"]).collect()}
    assert out[1].href is None and out[1].id is None and out[1].link is None
    assert out[1].barrio is None and out[1].alt_img is None and out[1].precio is None
    assert out[1].area is None and out[1].habitaciones == 2 and out[1].banos == 1.5 and out[1].parqueaderos is None
    assert out[2].barrio == "" and out[2].id is None and out[2].precio == 12 and out[2].area is None
    assert out[2].habitaciones is None and out[2].banos is None
    assert out[3].barrio == "El" and out[3].id == "M99" and out[3].area == 0.0 and out[3].habitaciones == 3
    assert out[3].link == tx.DEFAULT_BASE_URL + "https://alquileres.example/inmueble/M99?x=1"
