"""Published views show one load at a time."""

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import publication
from fraudmart.plans.declared import STAR_LAYOUT
from fraudmart.plans.warehouse import load_star


def test_all_views_move_together_and_a_failed_load_changes_nothing(spark, small_dir, tmp_path):
    star = load_star(spark, small_dir)
    smaller = {name: df.where(F.col(df.columns[0]) <= 3) for name, df in star.items()}
    database = "published_star"
    publication.open_publication(spark, database, str(tmp_path))
    joined = "SELECT (SELECT count(*) FROM {0}.fact_transaction), (SELECT count(*) FROM {0}.dim_card)".format(database)

    def read(session):
        return tuple(session.sql(joined).first())

    assert read(spark.newSession()) == (0, 0)
    publication.publish(spark, database, smaller)
    early = spark.newSession()
    opened = early.sql(joined)
    assert read(early) == (3, 3)

    broken = star | {"dim_time": star["dim_time"].withColumn("hour", F.raise_error(F.lit("broken")).cast("int"))}
    with pytest.raises(Exception, match="broken"):
        publication.publish(spark, database, broken)
    assert read(spark.newSession()) == (3, 3)

    publication.publish(spark, database, star)
    whole = (star["fact_transaction"].count(), star["dim_card"].count())
    assert read(spark.newSession()) == whole
    assert tuple(opened.first()) == read(early) == (3, 3)
    early.catalog.refreshTable(f"{database}.{publication.PUBLISHED}")
    for name in STAR_LAYOUT:
        early.catalog.refreshTable(f"{database}.{name}_loads")
    assert read(early) == whole


def test_a_view_reads_the_files_of_its_load_only(spark, small_dir, tmp_path):
    star = load_star(spark, small_dir)
    publication.open_publication(spark, "pruned_star", str(tmp_path))
    for _ in range(2):
        publication.publish(spark, "pruned_star", star)
    view = spark.table("pruned_star.dim_merchant")
    assert view.count() == star["dim_merchant"].count()
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_id" in plan
