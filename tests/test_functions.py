"""The shared column expressions, one by one."""

from pyspark.sql import functions as F

from panelkit import functions as fx
from panelkit.functions.expressions import quote_regex


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_even_scales_then_rounds(spark):
    got = _one(spark, fx.round_half_even(F.col("x"), 4), [(0.00125,), (2.5e-5,), (0.12344,), (None,)], "x double")
    assert got == [0.0012, 0.0, 0.1234, None]
    assert _one(spark, fx.round_half_even(F.col("x"), 0), [(2.5,), (3.5,), (-2.5,)], "x double") == [2.0, 4.0, -2.0]


def test_edition_year_takes_four_final_digits(spark):
    rows = [("Сборник 2021",), ("A12020",), ("Сборник 2021 ",), ("без года",), (None,)]
    assert _one(spark, fx.edition_year("s"), rows, "s string") == [2021, 2020, None, None, None]


def test_number_formats(spark):
    assert _one(spark, fx.thousands(F.col("n")), [(1969010,), (0,)], "n bigint") == ["1,969,010", "0"]
    assert _one(spark, fx.percent_text(F.col("r")), [(0.0625,), (0.929,)], "r double") == ["6.2%", "92.9%"]
    assert _one(spark, fx.year_span(F.col("a"), F.col("b")), [(2001, 2024)], "a int, b int") == ["2001–2024"]


def test_status_and_nan_helpers(spark):
    rows = [(float("nan"),), (None,), (-77777777.0,), (5.0,)]
    assert _one(spark, fx.status_of("v"), rows, "v double") == ["ok", None, "hidden", "ok"]
    assert _one(spark, fx.is_nan("v"), rows, "v double") == [True, False, False, False]
    assert _one(spark, fx.nan_to_null("v"), rows, "v double") == [None, None, -77777777.0, 5.0]


def test_key_hash_tells_null_from_value(spark):
    rows = [("a", None), (None, "a"), ("a", None)]
    got = _one(spark, fx.key_hash("x", "y"), rows, "x string, y string")
    assert got[0] == got[2] and got[0] != got[1]


def test_known_unit_and_contains_all(spark):
    rows = [("ND",), ("CD",), (None,), ("рубль",)]
    assert _one(spark, fx.known_unit("u"), rows, "u string") == [None, None, None, "рубль"]
    names = [("Среднемесячная номинальная заработная плата",), ("заработная плата",), (None,)]
    both = fx.contains_all("n", ["Среднемесячная", "заработная плата"])
    assert _one(spark, both, names, "n string") == [True, False, False]


def test_quote_regex_matches_text_literally(spark):
    for text in ["a.b", "(x)", "a\\Eb", "[0-9]+"]:
        pattern = quote_regex(text)
        got = _one(spark, F.col("t").rlike(pattern), [(text,), ("zz",)], "t string")
        assert got == [True, False], text
