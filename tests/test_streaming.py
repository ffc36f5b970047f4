import tempfile

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import validate
from fraudmart.sources.tables import read_table
from fraudmart.streaming import bursts, ingest
from tests.helpers import raw_rows


def _write_parts(spark, source, folder, names):
    """Split the delivered file into consecutive parts (file order preserved)."""
    rows = source.withColumn("_row", F.col("_metadata.row_index"))
    total = rows.count()
    size = -(-total // len(names))
    for i, name in enumerate(names):
        part = rows.filter((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)).orderBy("_row").drop("_row")
        part.coalesce(1).write.parquet(f"{folder}/staging_{name}")
    return total, size


def test_stream_equals_batch_after_stop_and_restart(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = read_table(spark, small_dir, "txn_file")
    names = ["a", "b", "c"]
    _write_parts(spark, source, scratch, names)
    inbox = f"{scratch}/inbox"
    import glob
    import os
    import shutil

    os.makedirs(inbox)

    def deliver(name):
        produced = glob.glob(f"{scratch}/staging_{name}/*.parquet")
        shutil.copy(produced[0], f"{inbox}/txn_{name}.parquet")

    out = f"{scratch}/out"
    deliver("a")
    ingest.run_ingest(spark, inbox, out, files_per_batch=1)
    for name in names[1:]:
        deliver(name)
    ingest.run_ingest(spark, inbox, out, files_per_batch=1)
    ingest.run_ingest(spark, inbox, out, files_per_batch=1)

    streamed = ingest.upserted(spark, out)
    batch_input = spark.read.schema(source.schema).parquet(inbox).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    valid, _ = validate.split_valid(validate.canonicalize(batch_input))
    expected = validate.latest_per_transaction(valid)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    raw = source.count()
    assert quarantined + spark.read.parquet(f"{out}/changes").count() == raw


@pytest.fixture
def delivered_folder(spark, tmp_path):
    """Two invented transactions in a table of several files; the later file changes one of them."""
    rows = [
        {"transaction_id": "A", "timestamp": "2024-03-01 10:00:00", "transaction_amount": 1.0},
        {"transaction_id": "B", "timestamp": "2024-03-01 10:10:00", "fraud_label": 1},
        {"transaction_id": "A", "timestamp": "2024-03-01 10:20:00", "transaction_amount": 5.0},
    ]
    table = raw_rows(spark, rows)
    for part in (table.where("_row < 2"), table.where("_row = 2")):
        part.drop("_file", "_row").coalesce(1).write.parquet(f"{tmp_path}/{len(list(tmp_path.iterdir()))}")
    folder = tmp_path / "txn_file.parquet"
    folder.mkdir()
    for i in range(2):
        next((tmp_path / str(i)).glob("*.parquet")).rename(folder / f"part-{i}.parquet")
    return str(tmp_path)


def test_a_table_of_several_files_is_streamed_whole(spark, delivered_folder):
    found = ingest.stream_transaction_ingest(spark, delivered_folder).collect()
    assert {(r["transaction_id"], float(r["transaction_amount"])) for r in found} == {("A", 5.0), ("B", 10.0)}


def test_daily_totals_cover_every_file_of_a_table(spark, delivered_folder):
    found = ingest.daily_fraud_stream(spark, delivered_folder).collect()
    assert [(r["transactions"], r["fraud_rows"], float(r["amount"])) for r in found] == [(2, 1, 15.0)]


def test_bursts_reach_over_the_files_of_a_table(spark, delivered_folder):
    found = bursts.card_burst_stream(spark, delivered_folder).collect()
    assert [(r["first_at"].minute, r["last_at"].minute, r["transactions"]) for r in found] == [(10, 20, 2)]
