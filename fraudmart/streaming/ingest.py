"""Streaming ingest of transaction files.

Each micro-batch of new files is validated exactly as the batch job does it.
Valid rows are appended, with their file position, to a change log; invalid
rows go to a quarantine. Both are Spark file sinks with their own checkpoints,
so a stopped and restarted stream neither loses nor repeats a row.

The upserted table is the change log merged on read: per transaction id, the
valid row latest in file order (file name, then row index). Because the merge
uses the file position rather than arrival order, the result is the same for
any batch sizes, stops and restarts, and an invalid row can never replace a
valid one (it never enters the log). Daily totals are aggregated from the
upserted table, so a replaced transaction counts only in its final group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudmart.plans.validate import canonicalize, latest_per_transaction, split_valid
from fraudmart.sources import storage
from fraudmart.sources.tables import TXN_FILE, table_path

AMOUNT = "decimal(30,2)"


def transaction_stream(
    spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw transaction rows of new files in ``source_dir``, with the declared
    schema and each row's file position. ``source_dir`` may be a glob pattern of
    files and folders."""
    reader = spark.readStream.schema(TXN_FILE).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two sink queries (change log and quarantine) and return them."""
    valid, quarantine = split_valid(canonicalize(transaction_stream(spark, source_dir, file_pattern, files_per_batch)))
    queries = []
    for name, rows in (("changes", valid), ("quarantine", quarantine)):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", f"{output_dir}/{name}")
            .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
            .queryName(f"ingest_{name}_{abs(hash(output_dir)) % 10**8}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def run_ingest(spark: SparkSession, source_dir: str, output_dir: str, **options) -> None:
    """Process every file available now, then stop."""
    for query in start_ingest(spark, source_dir, output_dir, available_now=True, **options):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def upserted(spark: SparkSession, output_dir: str) -> DataFrame:
    """The validated table: the change log merged on read by transaction id."""
    return latest_per_transaction(spark.read.parquet(f"{output_dir}/changes"))


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Transactions, fraud rows and amount per calendar day and merchant category."""
    return transactions.groupBy(F.to_date("timestamp").alias("day"), "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud_label")).alias("fraud_rows"),
        F.sum("transaction_amount").cast(AMOUNT).alias("amount"),
    )


def _output_dir(spark: SparkSession, data_dir: str) -> str:
    """State of the stream for the delivered file: a file that was replaced is read anew."""
    fingerprint = storage.input_fingerprint(spark, [table_path(data_dir, "txn_file")], "stream-v2")
    return storage.job_folder(spark, "stream_ingest", fingerprint)


def streamed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted table, after all that the delivered file holds went through the stream."""
    output_dir = _output_dir(spark, data_dir)
    # A pattern, since the delivered table is either one file or a folder of files.
    run_ingest(spark, f"{data_dir.rstrip('/')}/txn_file*.parquet", output_dir, file_pattern="*")
    return upserted(spark, output_dir)


def stream_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction file into the change log and return the upserted table."""
    return streamed_transactions(spark, data_dir)


def daily_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-merchant-category totals over the streamed, upserted table."""
    return daily_totals(streamed_transactions(spark, data_dir))
