import pytest

from fraudmart import domain
from fraudmart.plans.validate import latest_per_transaction, canonicalize, split_valid, validate_csv
from tests.helpers import raw_rows


def _write(spark, rows, path, names=None):
    data = rows.select(*domain.TRANSACTION_COLUMNS)
    names = names or [c.replace("_", " ").title() for c in data.columns]
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    data.toDF(*names).coalesce(1).write.options(**options).csv(path)
    return path


def test_csv_gives_the_same_rows_as_the_table(spark, tmp_path):
    rows = raw_rows(
        spark,
        [
            {"transaction_id": " TXN_1", "transaction_amount": 1.0},
            {"transaction_id": "TXN_1", "transaction_amount": 2.345, "location": ' "tokyo, \t'},
            {"transaction_id": "TXN_2", "device_type": ""},
            {"transaction_id": "TXN_3", "device_type": None},
        ],
    )
    expected = latest_per_transaction(split_valid(canonicalize(rows))[0])
    found = validate_csv(spark, _write(spark, rows, str(tmp_path / "a")))
    assert found.dtypes == expected.dtypes
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 2


def test_unreadable_fields_and_bad_headers(spark, tmp_path):
    rows = raw_rows(spark, [{"transaction_id": "TXN_1"}, {"transaction_id": "TXN_2"}])
    text = rows.selectExpr("* except (card_age)", "if(transaction_id = 'TXN_2', 'old', '3') card_age")
    assert [r["transaction_id"] for r in validate_csv(spark, _write(spark, text, str(tmp_path / "b"))).collect()] == ["TXN_1"]
    names = ["user id" if c == "transaction_id" else c for c in domain.TRANSACTION_COLUMNS]
    with pytest.raises(ValueError, match="user_id.*transaction_id"):
        validate_csv(spark, _write(spark, rows, str(tmp_path / "c"), names))
