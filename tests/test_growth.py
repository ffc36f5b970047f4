"""A star that grows by deliveries must end as one that is built at once."""

import uuid

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import export, growth, warehouse
from fraudmart.plans.validate import stored_validated
from fraudmart.sources import storage
from fraudmart.sources.tables import read_database
from tests.helpers import valid_rows

FIRST, SECOND = "2024-10-01 00:00:00", "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def grown(spark, small_dir):
    """A star after the database and then the file, each table as it was between the two, and the counts."""
    store = f"{storage.work_root(spark)}/tests/{uuid.uuid4().hex}"
    db, valid = read_database(spark, small_dir), stored_validated(spark, small_dir)
    before = growth.add_delivery(spark, store, db, valid.limit(0), FIRST, "database")
    between = growth.growing_star(spark, store)
    added = growth.add_delivery(spark, store, growth._empty(spark, db), valid, SECOND, "file")
    return store, between, before, added


def test_the_grown_star_flattens_to_the_same_dataset(spark, small_dir, grown):
    store, _, before, added = grown
    star = growth.growing_star(spark, store)
    whole = warehouse.load_star(spark, small_dir)
    assert {n: before[n] + added[n] for n in before} == {n: t.count() for n, t in whole.items()}
    assert [star[n].columns for n in star] == [whole[n].columns for n in star]
    # Cards and methods from the first load are valid from an earlier day.
    flat, expected = (export.flatten_star(s).drop("card_date_from", "auth_date_from") for s in (star, whole))
    assert flat.exceptAll(expected).isEmpty() and expected.exceptAll(flat).isEmpty()


def test_stored_rows_stay_and_new_keys_follow(spark, grown):
    store, between, before, added = grown
    star = growth.growing_star(spark, store)
    assert added["fact_transaction"] > 0 and added["dim_card"] > 0
    for name, table in star.items():
        key = table.columns[0]
        assert between[name].exceptAll(table).isEmpty()
        keys = table.agg(F.count_distinct(key), F.max(key), F.min(key)).first()
        assert tuple(keys) == (before[name] + added[name], before[name] + added[name], 1)
    new = star["dim_card"].where(F.col("card_tk") > before["dim_card"])
    assert [str(r[0]) for r in new.select("date_from").distinct().collect()] == [SECOND]


def test_a_repeated_delivery_adds_nothing(spark, small_dir, grown):
    store, _, _, _ = grown
    db, valid = read_database(spark, small_dir), stored_validated(spark, small_dir)
    again = growth.add_delivery(spark, store, growth._empty(spark, db), valid, SECOND, "file")
    assert not any(again.values())
    assert not any(growth.add_delivery(spark, store, db, valid, SECOND, "both").values())


def test_a_stopped_delivery_is_invisible_and_goes_on(spark, monkeypatch):
    store = f"{storage.work_root(spark)}/tests/{uuid.uuid4().hex}"
    db = growth._empty(spark, dict.fromkeys(warehouse.DATABASE_TABLES))
    one = valid_rows(spark, [{"transaction_id": "TXN_1"}])
    two = valid_rows(spark, [{"transaction_id": "TXN_1", "location": "Delhi"}, {"transaction_id": "TXN_2", "location": "Delhi"}])
    growth.add_delivery(spark, store, db, one, FIRST, "one")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse, "fact_from_flat", fail)
        growth.add_delivery(spark, store, db, two, SECOND, "two")
    assert growth.growing_star(spark, store)["dim_location"].count() == 1
    # Another delivery must not take over what the stopped one wrote.
    assert growth.add_delivery(spark, store, db, one, SECOND, "three")["dim_location"] == 0
    added = growth.add_delivery(spark, store, db, two, SECOND, "two")
    assert (added["dim_location"], added["fact_transaction"]) == (1, 1)
    facts = export.flatten_star(growth.growing_star(spark, store)).select("transaction_id", "city").collect()
    assert sorted(map(tuple, facts)) == [("TXN_1", "London"), ("TXN_2", "Delhi")]
