"""Data-quality jobs: constraint audit of the database export and reconciliation
of transactions that both the database and the file deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.operators import reconcile as rc
from fraudmart.plans.validate import stored_validated
from fraudmart.sources.tables import read_database

# Declared constraints of the export. Lengths are in characters.
UNIQUE_COLUMNS = {
    "db_state": "name",
    "db_location": "name",
    "db_device": "device_type",
    "db_authentication": "authentication_method",
    "db_merchant": "merchant_category",
}
NULLABLE_COLUMNS = {
    "db_location": ("name", "state_fk"),
    "db_card": ("user_fk",),
    "db_transaction": ("card_fk", "device_fk", "location_fk", "authentication_fk", "merchant_fk"),
}
MAX_LENGTHS = {
    "db_transaction": {"id": 50, "transaction_type": 50, "card_fk": 50},
    "db_user": {"id": 50, "gender": 10},
    "db_card": {"id": 50, "card_type": 50, "user_fk": 50},
    "db_state": {"name": 100},
    "db_location": {"name": 100},
    "db_device": {"device_type": 50},
    "db_authentication": {"authentication_method": 100},
    "db_merchant": {"merchant_category": 100},
}
FOREIGN_KEYS = (
    ("db_location", "state_fk", "db_state"),
    ("db_card", "user_fk", "db_user"),
    ("db_transaction", "card_fk", "db_card"),
    ("db_transaction", "device_fk", "db_device"),
    ("db_transaction", "location_fk", "db_location"),
    ("db_transaction", "authentication_fk", "db_authentication"),
    ("db_transaction", "merchant_fk", "db_merchant"),
)


def _rule_rows(table: str, counts: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate (column, rule, violation count) expressions in one aggregate."""
    row = counts.agg(*[expr.cast("long").alias(f"v{i}") for i, (_, _, expr) in enumerate(rules)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.coalesce(F.col(f"v{i}"), F.lit(0)).alias("violations"),
                    )
                    for i, (column, rule, _) in enumerate(rules)
                ]
            )
        )
    )


def audit_table(tables: dict[str, DataFrame], table: str) -> DataFrame:
    df = tables[table]
    nullable = NULLABLE_COLUMNS.get(table, ())
    single_pass: list[tuple[str, str, Column]] = []
    for column in df.columns:
        if column not in nullable:
            single_pass.append((column, "not_null", F.count_if(F.col(column).isNull())))
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        single_pass.append((column, "max_length", F.count_if(F.length(column) > limit)))
    parts = [_rule_rows(table, df, single_pass)]

    # Primary key: value counts of the id, nulls included as violations.
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(
        ids.agg(
            F.sum(F.when((F.col("_n") > 1) | F.col("id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("v")
        ).select(
            F.lit(table).alias("table_name"), F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"),
            F.coalesce(F.col("v"), F.lit(0)).alias("violations"),
        )
    )
    if table in UNIQUE_COLUMNS:
        column = UNIQUE_COLUMNS[table]
        values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            values.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).cast("long").alias("v")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"),
                F.coalesce(F.col("v"), F.lit(0)).alias("violations"),
            )
        )
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        parent_ids = tables[parent].select(F.col("id").alias("_parent_id")).distinct()
        orphans = df.filter(F.col(column).isNotNull()).join(
            parent_ids, F.col(column) == F.col("_parent_id"), "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit("foreign_key").alias("rule"), "violations",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table, column and declared rule, zero counts included."""
    tables = read_database(spark, data_dir)
    parts = [audit_table(tables, name) for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------ reconciliation

_NUMERIC = (
    "transaction_amount",
    "transaction_distance",
    "risk_score",
    "account_balance",
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
)
_OVERLAP_KINDS = {c: (rc.RELATIVE if c in _NUMERIC else rc.EXACT) for c in domain.TRANSACTION_VALUE_COLUMNS}


def _overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    database = read_database(spark, data_dir)["db_transaction"].withColumnRenamed("id", "transaction_id")
    file_rows = stored_validated(spark, data_dir)
    return rc.compare(file_rows, database, "transaction_id", _OVERLAP_KINDS, numeric=_NUMERIC)


def source_overlap_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on both sides, of which equal and changed, and ids on one side only.
    Numbers agree within 1e-3 of the database value's magnitude."""
    compared = _overlap(spark, data_dir)
    both = F.col("_in_left") & F.col("_in_right")
    return rc.measures(
        [
            ("both", F.count_if(both)),
            ("equal", F.count_if(both & rc.all_equal(F.col("_cells")))),
            ("changed", F.count_if(both & ~rc.all_equal(F.col("_cells")))),
            ("database_only", F.count_if(F.col("_in_right") & ~F.col("_in_left"))),
            ("file_only", F.count_if(F.col("_in_left") & ~F.col("_in_right"))),
        ],
        compared,
    )


def cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each differing value of transactions both sources deliver."""
    return rc.differing_cells(_overlap(spark, data_dir), "transaction_id")
