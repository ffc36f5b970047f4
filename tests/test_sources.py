import tempfile

from pyspark.sql import functions as F
from fraudmart.sources import catalog
from fraudmart.sources.tables import SCHEMAS, read_table


def test_sql_over_named_tables(spark, small_dir):
    tables = {"db_transaction": read_table(spark, small_dir, "db_transaction")}
    got = catalog.sql_query(spark, "SELECT count(*) AS n FROM db_transaction WHERE fraud_label", tables).first()["n"]
    assert got == tables["db_transaction"].filter(F.col("fraud_label")).count()
    ddl = catalog.create_table_ddl("star.dim_merchant", SCHEMAS["db_merchant"])
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS star.dim_merchant (`id` bigint, `merchant_category` string)")
