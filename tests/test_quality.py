from fraudmart.plans.quality import audit_table
from fraudmart.sources.tables import SCHEMAS


def test_audit_counts_planted_violations(spark):
    # Made-up rows for the test: a repeated id, a missing required value, an
    # over-long gender and a card whose owner does not exist.
    users = spark.createDataFrame(
        [("U1", 30, "Male"), ("U1", 31, "Female"), ("U2", None, "x" * 11)], SCHEMAS["db_user"]
    )
    cards = spark.createDataFrame(
        [("C1", "Debit", 10, "U1"), ("C2", "Credit", 20, "U9"), ("C3", "Debit", 5, None)], SCHEMAS["db_card"]
    )
    tables = {"db_user": users, "db_card": cards}
    got = {
        (r["table_name"], r["column_name"], r["rule"]): r["violations"]
        for name in tables
        for r in audit_table(tables, name).collect()
    }
    assert got[("db_user", "id", "primary_key")] == 2
    assert got[("db_user", "age", "not_null")] == 1
    assert got[("db_user", "gender", "max_length")] == 1
    assert got[("db_user", "id", "not_null")] == 0
    assert got[("db_card", "user_fk", "foreign_key")] == 1
    assert ("db_card", "user_fk", "not_null") not in got
    assert got[("db_card", "id", "primary_key")] == 0
