"""Column expressions on hand-written values, including malformed ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from huddle.functions import columns as C


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_height_feet_and_inches(spark):
    raw = ["6-2", "74", "6-6", "78", "5-11", "71", "6-10", "75", "69", " 6-1 ", "NA", None]
    assert _eval(spark, raw, C.height_feet) == [6.2, 6.2, 6.6, 6.5, 5.1, 5.9, 6.1, 6.2, 5.8, 6.1, None, None]
    assert _eval(spark, raw, C.height_inches) == [74, 74, 78, 78, 71, 71, 82, 75, 69, 73, None, None]


def test_unreadable_heights_are_null(spark):
    raw = ["\t6-2\n", "NaN", "Infinity", "6.2d", "-6", "6-", "1e1", ""]
    assert _eval(spark, raw, C.height_feet) == [6.2] + [None] * 7
    assert _eval(spark, raw, C.height_inches)[:4] == [74, None, None, None]


def test_id_parts(spark):
    raw = ["samlee/101", "a/b/c", "samlee", None, "x//y", "slug/12.5", "odd/ 7"]
    assert _eval(spark, raw, C.id_token) == ["101", "b", None, None, "", "12.5", " 7"]
    assert _eval(spark, raw, C.extract_id) == [101, None, None, None, None, None, 7]
    assert _eval(spark, raw, C.extract_slug) == ["samlee", "a", "samlee", None, "x", "slug", "odd"]


def test_name_key_keeps_punctuation_and_accents(spark):
    raw = ["Sam Lee", "A.J. O'Neil", "Søren  Wick-Ton", "Jr. Smith\tII", None]
    assert _eval(spark, raw, C.name_key) == ["samlee", "a.j.o'neil", "sørenwick-ton", "jr.smith\tii", None]


def test_resolve_team(spark):
    df = spark.createDataFrame(
        [("home",), ("away",), ("football",), (None,), ("Home",)], "side string"
    ).withColumn("h", F.lit("HOM")).withColumn("v", F.lit("VIS"))
    got = [r[0] for r in df.select(C.resolve_team("side", "h", "v")).collect()]
    assert got == ["HOM", "VIS", "VIS", "VIS", "VIS"]


def test_parse_date_first_format_wins_and_bad_text_is_null(spark):
    raw = ["02/08/1989", "1989-02-08", "2/8/1989", "02/30/1989", "NA", None, "1989-2-8", "12/31/2000"]
    got = _eval(spark, raw, C.parse_date)
    d = datetime.date
    assert got == [d(1989, 2, 8), d(1989, 2, 8), None, None, None, None, None, d(2000, 12, 31)]


def test_distance_band(spark):
    raw = [None, 0, 1, 3, 4, 6, 7, 10, 11, 25]
    got = _eval(spark, raw, C.distance_band, "int")
    assert got == [None, None, "1-3", "1-3", "4-6", "4-6", "7-10", "7-10", "11+", "11+"]


def test_age_on(spark):
    df = spark.createDataFrame(
        [(datetime.date(1990, 9, 6),), (datetime.date(1990, 9, 7),), (datetime.date(1992, 2, 29),)], "b date"
    )
    got = [r[0] for r in df.select(C.age_on(F.col("b"), F.lit(datetime.date(2018, 9, 6)))).collect()]
    assert got == [28, 27, 26]


def test_nulls_last_orders_values_before_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, "b"), (1, "a"), (2, None)], "k int, v string")
    got = {r["k"]: r["m"]["v"] for r in df.groupBy("k").agg(F.min(C.nulls_last(v=F.col("v"))).alias("m")).collect()}
    assert got == {1: "a", 2: None}


def test_texts_of_no_known_shape_give_null(spark):
    row = spark.sql("SELECT '6-2-1' AS height, ' 02/08/1991' AS birth").select(
        C.height_inches("height").alias("inches"), C.height_feet("height").alias("height"), C.parse_date("birth").alias("birth")
    ).first()
    assert tuple(row) == (None, None, None)
