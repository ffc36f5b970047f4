"""Slowly changing history of the cities' population bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.functions.bands import population_band
from fraudmart.sources.pages import city_population_extract


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose band differs from that of the row before, within the same keys."""
    before = F.lag("population_category").over(Window.partitionBy(*keys).orderBy("fetched_at"))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("population_category"))).drop("_before")


def band_versions(populations: DataFrame) -> DataFrame:
    """One row per known city and unbroken run of the same population band.

    ``populations`` holds ``page_id``, ``fetched_at``, ``city`` and ``population``. Of
    several values with one fetch time, that of the greatest page id counts, then the
    greatest population. ``date_to`` is where the city's next version starts, null for
    the latest. Other cities, and pages that don't list a city, change nothing.
    """
    spelling = F.create_map(*[F.lit(x) for city in domain.CITIES for x in (city.lower(), city)])
    country = F.create_map(*[F.lit(x) for pair in domain.CITY_COUNTRY.items() for x in pair])
    known = populations.withColumn("city", F.try_element_at(spelling, F.lower("city"))).where("city is not null")
    banded = (
        known.groupBy("city", "fetched_at")
        .agg(F.max(F.struct("page_id", "population"))["population"].alias("population"))
        .select("city", "fetched_at", population_band(F.col("population")).alias("population_category"))
    )
    # Months first, so that no task sorts all fetches of a city, only its changes.
    monthly = _changes(banded.withColumn("_month", F.trunc("fetched_at", "month")), "city", "_month")
    return _changes(monthly, "city").select(
        "city",
        F.element_at(country, F.col("city")).alias("state"),
        "population_category",
        F.col("fetched_at").alias("date_from"),
        F.lead("fetched_at").over(Window.partitionBy("city").orderBy("fetched_at")).alias("date_to"),
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each city's population band over the stored page copies."""
    return band_versions(city_population_extract(spark, data_dir))
