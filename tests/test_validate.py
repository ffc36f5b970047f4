from decimal import Decimal

from fraudmart.plans import validate
from tests.helpers import raw_rows


def _validate(spark, rows):
    canonical = validate.canonicalize(raw_rows(spark, rows))
    valid, quarantine = validate.split_valid(canonical)
    return validate.latest_per_transaction(valid), quarantine


def test_canonical_spelling_and_types(spark):
    valid, quarantine = _validate(
        spark,
        [
            {
                "transaction_id": " TXN_5 ",
                "location": " tokyo\t",
                "authentication_method": " otp",
                "merchant_category": "TRAVEL",
                "transaction_amount": 12.345,
                "timestamp": "2024-05-01T01:02:03",
                "ip_address_flag": 1,
            },
            {"transaction_id": "TXN_6", "location": "  Atlantis ", "timestamp": "2024-06-07"},
        ],
    )
    assert quarantine.count() == 0
    rows = {r["transaction_id"]: r for r in valid.collect()}
    five = rows["TXN_5"]
    assert five["location"] == "Tokio" and five["authentication_method"] == "OTP"
    assert five["merchant_category"] == "Travel" and five["ip_address_flag"] is True
    assert five["transaction_amount"] == Decimal("12.34")
    assert rows["TXN_6"]["location"] == "Atlantis"
    assert rows["TXN_6"]["timestamp"].hour == 0


def test_quarantine_reasons(spark):
    valid, quarantine = _validate(
        spark,
        [
            {"transaction_id": "TXN_1", "transaction_amount": -1.0},
            {"transaction_id": "TXN_2", "risk_score": 1.5},
            {"transaction_id": "TXN_3", "is_weekend": 2},
            {"transaction_id": "TXN_4", "timestamp": "31/12/2024 25:61"},
            {"transaction_id": "TXN_5", "device_type": None},
        ],
    )
    assert valid.count() == 0
    reasons = {r["transaction_id"]: r["reasons"] for r in quarantine.collect()}
    assert reasons == {
        "TXN_1": "negative_amount",
        "TXN_2": "risk_score_out_of_range",
        "TXN_3": "bad_is_weekend",
        "TXN_4": "bad_timestamp",
        "TXN_5": "null_device_type",
    }


def test_last_valid_row_wins_and_repeats_count_once(spark):
    valid, _ = _validate(
        spark,
        [
            {"transaction_id": "TXN_1", "transaction_amount": 1.0},
            {"transaction_id": "TXN_1", "transaction_amount": 2.0},
            {"transaction_id": "TXN_1", "transaction_amount": -3.0},
            {"transaction_id": "TXN_2"},
            {"transaction_id": "TXN_2"},
        ],
    )
    rows = {r["transaction_id"]: r["transaction_amount"] for r in valid.collect()}
    assert rows == {"TXN_1": Decimal("2.00"), "TXN_2": Decimal("10.00")}


def test_repeated_ids_keep_their_last_valid_row_however_many_they_are(spark, tmp_path, monkeypatch):
    rows = [
        {"transaction_id": "A", "transaction_amount": 1.0},
        {"transaction_id": "B"},
        {"transaction_id": " A", "transaction_amount": 2.0},
        {"transaction_id": "A", "transaction_amount": -3.0},
        {"transaction_id": "C", "timestamp": None},
    ]
    raw_rows(spark, rows).drop("_file", "_row").coalesce(1).write.parquet(f"{tmp_path}/txn_file.parquet")
    for many in (validate.MANY_REPEATED, 0):
        monkeypatch.setattr(validate, "MANY_REPEATED", many)
        found = validate.validated_transactions(spark, str(tmp_path)).collect()
        assert sorted((r["transaction_id"], r["transaction_amount"]) for r in found) == [("A", Decimal(2)), ("B", Decimal(10))]
