import pytest
from pyspark.sql import functions as F

from fraudmart.functions.text import title_case
from fraudmart.plans import export, warehouse
from fraudmart.sources import storage
from fraudmart.sources.tables import SCHEMAS, read_database
from tests.helpers import valid_rows

AS_OF = "2025-01-01 00:00:00"


def test_new_city_from_file_is_unknown(spark):
    locations = spark.createDataFrame([(7, " london ", 9_000_000, 4)], SCHEMAS["db_location"])
    states = spark.createDataFrame([(4, "United Kingdom")], SCHEMAS["db_state"])
    valid = valid_rows(spark, [{"transaction_id": "TXN_1", "location": "London"}, {"transaction_id": "TXN_2", "location": "atlantis"}])
    dim = {r["city"]: r for r in warehouse.dim_location(locations, states, valid).collect()}
    assert set(dim) == {"London", "Atlantis"}
    assert dim["London"]["location_id"] == 7 and dim["London"]["state"] == "United Kingdom"
    assert dim["London"]["population_category"] == "Large City"
    assert dim["Atlantis"]["location_id"] is None and dim["Atlantis"]["state"] == "Unknown"


def test_database_method_survives(spark):
    methods = spark.createDataFrame([(7, "OTP")], SCHEMAS["db_authentication"])
    valid = valid_rows(spark, [{"transaction_id": "TXN_1", "authentication_method": "otp"}])
    rows = warehouse.dim_authentication(methods, valid, AS_OF).collect()
    assert len(rows) == 1
    assert rows[0]["authentication_id"] == 7 and rows[0]["authentication_method"] == "Otp"
    assert rows[0]["authentication_method_category"] == "Secure"


def test_same_hour_keeps_each_weekend_flag(spark):
    db = spark.createDataFrame([], SCHEMAS["db_transaction"])
    valid = valid_rows(
        spark,
        [
            {"transaction_id": "TXN_1", "timestamp": "2024-03-02 10:05:00", "is_weekend": 1},
            {"transaction_id": "TXN_2", "timestamp": "2024-03-02 10:45:00", "is_weekend": 0},
        ],
    )
    dim = warehouse.dim_time(db, valid)
    assert sorted((r["is_weekend"], r["time_tk"]) for r in dim.collect()) == [(False, 1), (True, 2)]


def test_cards_in_same_band_take_lowest_key(spark):
    cards = spark.createDataFrame([], SCHEMAS["db_card"])
    users = spark.createDataFrame([], SCHEMAS["db_user"])
    valid = valid_rows(
        spark,
        [
            {"transaction_id": "TXN_1", "card_age": 10},
            {"transaction_id": "TXN_2", "card_age": 20},
        ],
    )
    dim = warehouse.dim_card(cards, users, valid, AS_OF)
    assert dim.count() == 2
    star = {"dim_card": dim}
    lookup = (
        dim.groupBy("card_type", "user_id", "card_age_category").agg(F.min("card_tk").alias("tk")).collect()
    )
    assert len(lookup) == 1 and lookup[0]["tk"] == 1
    assert star["dim_card"].filter("card_id is null").count() == 2


def test_some_columns_equal_those_of_the_whole_dataset(spark, small_dir):
    whole = export.model_dataset(spark, small_dir)
    for columns in (["transaction_id", "fraud_label"], ["transaction_id", "user_id", "hour"]):
        some, expected = export.dataset_columns(spark, small_dir, columns), whole.select(*columns)
        assert some.exceptAll(expected).count() == 0 and expected.exceptAll(some).count() == 0
    facts_only = export.dataset_columns(spark, small_dir, ["transaction_id", "fraud_label"])
    assert "Join" not in facts_only._jdf.queryExecution().toString()


def test_star_round_trip_keeps_each_transactions_attributes(spark, small_dir):
    """Every flattened row carries its own city, method, merchant and flags."""
    dataset = export.model_dataset(spark, small_dir)
    db = read_database(spark, small_dir)
    expected_db = (
        db["db_transaction"]
        .join(db["db_location"].select(F.col("id").alias("location_fk"), F.col("name").alias("_city")), "location_fk", "left")
        .join(db["db_merchant"].select(F.col("id").alias("merchant_fk"), F.col("merchant_category").alias("_merchant")), "merchant_fk", "left")
        .join(db["db_authentication"].select(F.col("id").alias("authentication_fk"), F.col("authentication_method").alias("_method")), "authentication_fk", "left")
        .select(
            F.col("id").alias("transaction_id"),
            title_case(F.col("_city")).alias("e_city"),
            title_case(F.col("_merchant")).alias("e_merchant"),
            title_case(F.col("_method")).alias("e_method"),
            F.col("ip_address_flag").alias("e_ip"),
            F.hour("timestamp").alias("e_hour"),
            F.col("is_weekend").alias("e_weekend"),
        )
    )
    joined = dataset.join(expected_db, "transaction_id")
    assert joined.count() == db["db_transaction"].count()
    mismatches = joined.filter(
        ~F.col("city").eqNullSafe(F.col("e_city"))
        | ~F.col("merchant_category").eqNullSafe(F.col("e_merchant"))
        | ~F.col("authentication_method").eqNullSafe(F.col("e_method"))
        | ~F.col("ip_address_flag").eqNullSafe(F.col("e_ip"))
        | ~F.col("hour").eqNullSafe(F.col("e_hour"))
        | ~F.col("is_weekend").eqNullSafe(F.col("e_weekend"))
    )
    assert mismatches.count() == 0


def test_fact_keys_are_dense_and_in_id_text_order(spark, small_dir):
    star = warehouse.load_star(spark, small_dir)
    fact = star["fact_transaction"]
    rows = fact.select("transaction_tk", "transaction_id").collect()
    ordered = [r["transaction_id"] for r in sorted(rows, key=lambda r: r["transaction_tk"])]
    assert ordered == sorted(ordered)
    assert sorted(r["transaction_tk"] for r in rows) == list(range(1, len(rows) + 1))


def test_interrupted_load_resumes_to_clean_result(spark, small_dir):
    clean = {n: sorted(map(tuple, df.collect())) for n, df in warehouse.load_star(spark, small_dir, AS_OF).items()}
    other = "2026-06-01 00:00:00"
    with pytest.raises(warehouse.LoadInterrupted):
        warehouse.load_star(spark, small_dir, other, stop_after=3)
    resumed = warehouse.load_star(spark, small_dir, other)
    rerun = warehouse.load_star(spark, small_dir, other)
    for name in warehouse.STAR_TABLES:
        a = sorted(map(tuple, resumed[name].collect()))
        b = sorted(map(tuple, rerun[name].collect()))
        assert a == b
        if name not in ("dim_card", "dim_authentication"):
            assert a == clean[name]


def test_row_count_check_flags_planted_faults(spark, small_dir):
    star = warehouse.load_star(spark, small_dir)
    expected = warehouse.expected_star_counts(spark, small_dir)
    planted = {**expected, "dim_merchant": expected["dim_merchant"] + 1, "dim_missing": 3}
    rows = {r["table_name"]: r for r in warehouse.star_row_count_check(star, planted).collect()}
    assert not rows["dim_merchant"]["ok"]
    assert rows["dim_missing"]["actual"] is None and not rows["dim_missing"]["ok"]
    assert all(rows[name]["ok"] for name in warehouse.STAR_TABLES if name != "dim_merchant")


def test_reload_replaces_the_star_only_when_complete(spark, small_dir):
    other = "2026-07-01 00:00:00"
    before = warehouse.load_star(spark, small_dir, other)
    assert warehouse.load_star(spark, small_dir, other)["dim_card"].inputFiles() == before["dim_card"].inputFiles()
    with pytest.raises(warehouse.LoadInterrupted):
        warehouse.load_star(spark, small_dir, other, reload=True, stop_after=2)
    assert warehouse.load_star(spark, small_dir, other)["dim_card"].inputFiles() == before["dim_card"].inputFiles()
    after = warehouse.load_star(spark, small_dir, other, reload=True)
    for name in warehouse.STAR_TABLES:
        assert not set(after[name].inputFiles()) & set(before[name].inputFiles())
        assert after[name].exceptAll(before[name]).isEmpty() and before[name].exceptAll(after[name]).isEmpty()
    assert warehouse.load_star(spark, small_dir, other)["dim_card"].inputFiles() == after["dim_card"].inputFiles()


def test_load_counts_rows_while_it_writes_them(spark, small_dir):
    reported = {r["table_name"]: r["rows"] for r in warehouse.warehouse_etl(spark, small_dir, "2026-08-01 00:00:00").collect()}
    star = warehouse.load_star(spark, small_dir, "2026-08-01 00:00:00")
    assert reported == {name: table.count() for name, table in star.items()}


def test_stored_rows_are_known_without_reading(spark, tmp_path):
    assert storage.stored_rows(spark, f"{tmp_path}/absent") is None
    for name, rows in (("some", spark.range(1234).repartition(5)), ("none", spark.range(0)), ("filtered", spark.range(9).where("id > 10"))):
        table = storage.ensure_published(spark, f"{tmp_path}/{name}", lambda rows=rows: rows)
        counted = storage.stored_rows(spark, f"{tmp_path}/{name}")
        assert counted == table.count()
        for note in tmp_path.glob(f"{name}/attempt=*/_ROWS-*"):
            assert note.name == f"_ROWS-{counted}"
            note.unlink()
        # A load that stopped before it noted the number
        assert storage.stored_rows(spark, f"{tmp_path}/{name}") == counted
