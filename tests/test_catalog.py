"""Declared tables refuse what doesn't fit them."""

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import declared
from fraudmart.plans.warehouse import load_star
from fraudmart.sources import catalog


def test_every_column_is_described_from_the_catalog(spark, small_dir):
    found = declared.star_catalog(spark, small_dir).collect()
    star = load_star(spark, small_dir)
    assert {(r["table_name"], r["position"], r["column_name"], r["data_type"]) for r in found} == {
        (name, i, f.name, f.dataType.simpleString()) for name, t in star.items() for i, f in enumerate(t.schema.fields, 1)
    }
    rows = {name: t.count() for name, t in star.items()}
    assert all(r["filled"] == r["distinct_values"] == rows[r["table_name"]] for r in found if r["position"] == 1)
    users = star["dim_card"].agg(F.count("user_id"), F.count_distinct("user_id")).first()
    assert [(r["filled"], r["distinct_values"]) for r in found if r["column_name"] == "user_id"] == [tuple(users)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    layouts = {name: spark.createDataFrame([], "id bigint, price decimal(20,2)").schema for name in ("one", "two")}
    catalog.declare(spark, "shop", layouts, str(tmp_path_factory.mktemp("shop")))
    rows = spark.createDataFrame([(1, 2), (2, 3)], "id bigint, price int").withColumn("price", F.col("price").cast("decimal(20,2)"))
    catalog.load_declared(spark, "shop", {"one": rows, "two": rows})
    return rows


@pytest.mark.parametrize(
    "change",
    [
        lambda rows: rows.withColumn("price", F.col("price").cast("double")),
        lambda rows: rows.withColumnRenamed("price", "cost"),
        lambda rows: rows.select("price", "id"),
        lambda rows: rows.drop("price"),
        lambda rows: rows.withColumn("note", F.lit("x")),
    ],
)
def test_a_load_that_does_not_fit_changes_no_table(spark, shop, change):
    with pytest.raises(ValueError, match="shop.two"):
        catalog.load_declared(spark, "shop", {"one": shop.limit(1), "two": change(shop)})
    assert [spark.table(f"shop.{t}").count() for t in ("one", "two")] == [2, 2]


def test_another_load_replaces_rows_and_a_new_session_reads_them(spark, shop):
    catalog.load_declared(spark, "shop", {"one": shop.where("id = 2")})
    catalog.declare(spark, "shop", {"one": shop.schema}, "elsewhere")  # keeps the declaration that exists
    assert [tuple(r) for r in spark.newSession().sql("SELECT id FROM shop.one").collect()] == [(2,)]
    catalog.load_declared(spark, "shop", {"one": shop})
