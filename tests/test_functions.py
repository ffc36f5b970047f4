from pyspark.sql import functions as F

from fraudmart.functions.bands import (
    authentication_class,
    balance_band,
    card_age_band,
    merchant_type,
    population_band,
)
from fraudmart.functions.text import canonical_value, title_case
from fraudmart.functions.timestamps import parse_timestamp, text_date_parts
from fraudmart.sources.pages import clean_number


def _column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_card_age_band_edges(spark):
    got = _column(spark, [59, 60, 119, 120, None], "int", card_age_band)
    assert got == ["New", "Stable", "Stable", "Long term", "Long term"]


def test_balance_band_edges(spark):
    got = _column(spark, ["-1", "999.99", "1000", "4999.99", "5000", None], "string", lambda c: balance_band(c.cast("decimal(20,2)")))
    assert got == ["Low", "Low", "Average", "Average", "Above Average", "Above Average"]


def test_population_band_edges(spark):
    got = _column(spark, [None, 0, -5, 1, 100000, 1000000, 10000000], "bigint", population_band)
    assert got == ["Unknown", "Unknown", "Unknown", "Small City", "Medium City", "Large City", "Mega City"]


def test_title_case_and_classes(spark):
    methods = _column(spark, [" OTP ", "pin", "token", " Biometric\t"], "string", title_case)
    assert methods == ["Otp", "Pin", "Token", "Biometric"]
    classes = _column(spark, methods, "string", authentication_class)
    assert classes == ["Secure", "Insecure", "Unknown", "Secure"]
    merchants = _column(spark, ["Groceries", "Travel", "Restaurants", "Electronics", "Clothing", "Fuel"], "string", merchant_type)
    assert merchants == ["Everyday", "Luxury", "Luxury", "Consumable", "Consumable", "Unknown"]


def test_canonical_value_matches_ignoring_case(spark):
    expr = lambda c: canonical_value(c, ["Tokio", "New York"], {"Tokyo": "Tokio"})
    got = _column(spark, ["tokyo ", "NEW YORK", "\tAtlantis", None], "string", expr)
    assert got == ["Tokio", "New York", "Atlantis", None]


def test_parse_timestamp_is_strict(spark):
    texts = ["2024-02-29 10:11:12", "2024-05-01T01:02:03", "2024-06-07", "2024-02-30 10:00:00", "31/12/2024 25:61", "n/a", "", None]
    got = _column(spark, texts, "string", parse_timestamp)
    assert [None if g is None else g.isoformat(sep=" ") for g in got] == [
        "2024-02-29 10:11:12",
        "2024-05-01 01:02:03",
        "2024-06-07 00:00:00",
        None,
        None,
        None,
        None,
        None,
    ]


def test_text_date_parts_slices_positions(spark):
    df = spark.createDataFrame([("2024-03-05 07:00:00",), ("2024-12-15",), ("31/12/2024 25:61",), ("",), (None,)], "t string")
    parts = text_date_parts(F.col("t"))
    rows = [tuple(r) for r in df.select(*[parts[p] for p in ("year", "month", "day", "hour")]).collect()]
    assert rows == [(2024, 3, 5, 7), (2024, 12, 15, None), (None, None, 24, 25), (None, None, None, None), (None, None, None, None)]


def test_clean_number(spark):
    got = _column(spark, ["1 000 000[3]", "12 345", "n/a", "8196213[38]"], "string", clean_number)
    assert got == [1000000, 12345, None, 8196213]


def test_exact_quartiles_match_numpy(spark):
    import random

    import numpy as np

    from fraudmart.operators.profile import exact_quartiles

    rng = random.Random(8)
    # Odd columns on purpose: heavy ties, nulls, a single value and a NaN.
    rows = [
        (rng.random() * 100, rng.choice([0, 0, 0, 1]), None if i % 9 == 0 else rng.randint(1, 5), 7.0,
         float("nan") if i == 3 else float(i))
        for i in range(30001)
    ]
    df = spark.createDataFrame(rows, "a double, b int, c int, d double, e double")
    got = {r["column_name"]: r for r in exact_quartiles(df, ["a", "b", "c", "d", "e"]).collect()}
    for i, name in enumerate("abcde"):
        col = np.array([r[i] for r in rows if r[i] is not None and not (isinstance(r[i], float) and np.isnan(r[i]))], dtype=float)
        want = np.percentile(col, [25, 50, 75], method="linear")
        assert np.allclose([got[name]["q25"], got[name]["median"], got[name]["q75"]], want, rtol=0, atol=1e-9)
