"""Declared tables hold only rows that keep all rules."""

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import declared_store
from fraudmart.plans.quality import audit_table
from fraudmart.sources.tables import SCHEMAS, read_database


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))

    def load(tables):
        counts = declared_store.load_store(spark, tables, folder, "checked_store").collect()
        return {r["table_name"]: tuple(r)[1:] for r in counts}

    return load


def _ids(spark, table):
    return sorted(r["id"] for r in spark.table(f"checked_store.{table}").collect())


def test_refusing_a_row_refuses_all_that_depend_on_it(spark, store):
    # Made-up users, cards and states, some of them broken on purpose.
    rows = {
        "db_user": [("U1", 30, "Male"), ("U2", None, "Female"), ("U3", 40, "Male"), ("U3", 41, "Male"), ("U3", 40, "Male")],
        "db_card": [("C1", "Debit", 3, "U1"), ("C2", "Debit", 3, "U2"), ("C3", "Debit", 3, None), ("C4", "x" * 51, None, "U9")],
        "db_state": [(3, "Japan"), (1, "Japan"), (2, "japan"), (None, "Chile")],
        "db_location": [(1, "Tokio", 5, 3), (2, "Kyoto", 5, 1), (3, None, 5, None), (4, None, 5, None)],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in declared_store.LOAD_ORDER}
    counts = store(tables)
    assert counts["db_user"] == (5, 2, 3) and counts["db_card"] == (4, 2, 2)
    assert counts["db_state"] == (4, 2, 2) and counts["db_location"] == (4, 3, 1)
    assert counts["db_transaction"] == (0, 0, 0)
    assert [_ids(spark, t) for t in ("db_user", "db_card", "db_state", "db_location")] == [["U1", "U3"], ["C1", "C3"], [1, 2], [2, 3, 4]]
    assert spark.table("checked_store.db_user").where("id = 'U3'").first()["age"] == 40
    reasons = {r["id"]: r["reasons"] for r in spark.table("checked_store.db_card_refused").collect()}
    assert reasons == {
        "C2": ["user_fk has no row in db_user"],
        "C4": ["card_age is missing", "card_type is longer than 50", "user_fk has no row in db_user"],
    }
    # A wrong type changes nothing.
    with pytest.raises(ValueError, match="db_state"):
        store({**tables, "db_state": tables["db_state"].withColumn("id", F.col("id").cast("int"))})
    assert _ids(spark, "db_state") == [1, 2]


def test_audit_finds_nothing_in_the_loaded_tables(spark, odd_dir, store):
    tables = read_database(spark, odd_dir)
    counts = store(tables)
    assert all(offered == loaded + refused for offered, loaded, refused in counts.values())
    assert any(refused for _, _, refused in counts.values())
    stored = {name: spark.table(f"checked_store.{name}") for name in tables}
    for name in tables:
        assert audit_table(stored, name).where("violations > 0").collect() == []
    before = {name: sorted(map(repr, t.collect())) for name, t in stored.items()}
    assert store({name: t.repartition(3) for name, t in tables.items()}) == counts
    assert {name: sorted(map(repr, spark.table(f"checked_store.{name}").collect())) for name in tables} == before
