"""Normal forms, phone and host extraction."""

import unicodedata

from pyspark.sql import functions as F

from strata.functions.text import normal_key, normal_text, phone_digits, website_host, with_normal_lookup


def test_normal_text(spark):
    composed = "São Teodoro"
    decomposed = unicodedata.normalize("NFD", composed)
    vals = [composed, decomposed, "  SÃO   teodoro ", "", "   ", None, "Brew\tPub"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.n for r in df.select(normal_text(F.col("v")).alias("n")).collect()]
    assert got == ["são teodoro", "são teodoro", "são teodoro", None, None, None, "brew pub"]
    keys = [r.n for r in df.select(normal_key(F.col("v")).alias("n")).collect()]
    assert keys[2] == "são   teodoro"


def test_lookup_matches_direct_normalisation(spark):
    vals = ["Calvessa", " calvessa", None, "Île-Verte", unicodedata.normalize("NFD", "Île-Verte"), ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, state string")
    direct = {r.i: r.n for r in df.select("i", normal_text(F.col("state")).alias("n")).collect()}
    looked = {r.i: r.n_state for r in with_normal_lookup(df, ["state"]).collect()}
    assert direct == looked


def test_phone_and_host(spark):
    # Made-up contact data for the test.
    rows = [("(555) 123-4567", "http://www.Brew.example/x"), ("+1 555 123 4567", "HTTPS://brew.example"),
            ("5551234", "brew.example"), (None, None), ("15551234567", "ftp://www.a.b/c/d")]
    df = spark.createDataFrame(rows, "phone string, url string")
    got = [(r.p, r.h) for r in df.select(phone_digits(F.col("phone")).alias("p"),
                                         website_host(F.col("url")).alias("h")).collect()]
    assert got == [("5551234567", "brew.example"), ("5551234567", "brew.example"), (None, None),
                   (None, None), ("5551234567", "a.b")]
