"""Golden cases of the scalar column functions."""

from pyspark.sql import functions as F

from panelscore.functions import columns as C


def one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_truncated_number(spark):
    got = one(spark, ["2024", "2024.7", "x", None, " 123456.0 ", "\t7\n", "n/a", "", "20 24", "NaN", "-3.9", "1e5"], "s string",
              C.truncated_number("s", "int"))
    assert got == [2024, 2024, None, None, 123456, 7, None, None, None, None, -3, None]


def test_finite_or_null(spark):
    got = one(spark, [1.5, float("nan"), float("inf"), float("-inf"), None], "x double", C.finite_or_null("x"))
    assert got == [1.5, None, None, None, None]


def test_sample_weight(spark):
    assert one(spark, [-4, 0, 9, None], "x long", C.sample_weight("x")) == [0.0, 0.0, 3.0, None]


def test_names(spark):
    # Made-up names, padded and with suffixes, for the three name forms.
    df = spark.createDataFrame([("Doe, Jo, Jr.",), ("  Ann   Lee\t",), (None,), ("Roe,  Al ",)], "n string")
    rows = df.select(C.match_name("n"), C.display_name("n"), C.reverse_name("n")).collect()
    assert tuple(rows[0]) == ("Jo, Jr. Doe", "Jo, Jr. Doe", "Jr. Jo Doe")
    assert tuple(rows[1]) == ("Ann   Lee", "Ann Lee", "  Ann   Lee\t")
    assert tuple(rows[2]) == (None, None, None)
    assert tuple(rows[3]) == ("Al Roe", "Al Roe", " Al  Roe")


def test_half_even_rounding(spark):
    assert one(spark, [0.125, 2.675, 1.005], "x double", C.round_half_even("x", 2)) == [0.12, 2.68, 1.0]


def test_clamp_keeps_null(spark):
    assert one(spark, [-1.0, 0.5, 3.0, None], "x double", C.null_safe_clamp("x", 0.0, 1.0)) == [0.0, 0.5, 1.0, None]


def test_long_fractions_are_cut_off(spark):
    from panelscore.functions.columns import truncated_number

    df = spark.createDataFrame([("2024.9999999999",), (".5",), ("-0.7",), ("-3.99999999999",), ("99999999999999999999",)], "s string")
    assert [r[0] for r in df.select(truncated_number("s")).collect()] == [2024, 0, 0, -3, None]
