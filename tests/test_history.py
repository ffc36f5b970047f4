from datetime import datetime, timedelta
from itertools import groupby
from random import Random

from fraudmart.plans.history import band_versions, location_history

SCHEMA = "page_id long, fetched_at timestamp_ntz, city string, population long"


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def test_runs_ties_and_gaps(spark):
    # Made-up populations: far apart, so that each is in a band of its own.
    small, large = 1, 50_000_000
    rows = [
        (1, day(0), "london", small),
        (2, day(40), "London", small),
        (3, day(80), "LONDON", large),
        (4, day(80), "London", small),  # greater page id: counts instead of page 3
        (5, day(90), "Oslo", large),  # not a known city
        (6, day(95), "London", small),
        (6, day(95), "london", large),  # same page: the greater population counts
        (7, day(99), "London", small),
    ]
    got = band_versions(spark.createDataFrame(rows[::-1], SCHEMA)).orderBy("date_from").collect()
    assert [(r.city, r.state, r.date_from, r.date_to) for r in got] == [
        ("London", "United Kingdom", day(0), day(95)),
        ("London", "United Kingdom", day(95), day(99)),
        ("London", "United Kingdom", day(99), None),
    ]
    assert got[0].population_category == got[2].population_category != got[1].population_category


def test_equals_runs_in_time_order(spark):
    draw = Random(1)
    rows = [(i, day(i), c, draw.choice([1, 2, 50_000_000])) for i in range(200) for c in ("Pune", "Tokio") if draw.random() < 0.7]
    got = {(r.city, r.date_from) for r in band_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = set()
    for city in ("Pune", "Tokio"):
        for _, run in groupby([r for r in rows if r[2] == city], key=lambda r: r[3] > 2):
            want.add((city, next(run)[1]))
    assert got == want


def test_delivered_pages(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = location_history(spark, folder).orderBy("city", "date_from").collect()
        assert rows
        for before, after in zip(rows, rows[1:], strict=False):
            if before.city == after.city:
                assert before.date_to == after.date_from
                assert before.population_category != after.population_category
            else:
                assert before.date_to is None
