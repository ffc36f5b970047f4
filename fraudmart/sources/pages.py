"""City populations from stored copies of a population web page.

Each page is parsed with native regular-expression functions inside Spark: take
the first table whose class names ``wikitable``, explode its rows, keep rows with
three or more cells, and read the city (second cell) and population (third
cell). Flat, well-formed tables are supported; nested tables are not.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.text import strip_space
from fraudmart.sources.tables import read_table

_CLASS = r"""(?:"[^"]*\bwikitable\b[^"]*"|'[^']*\bwikitable\b[^']*'|[^\s"'>]*\bwikitable\b[^\s"'>]*)"""
_FIRST_WIKITABLE = rf"(?is)<table\b[^>]*\bclass\s*=\s*{_CLASS}[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

_ENTITY = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z0-9]+);"
_LAST_CODE_POINT = 0x10FFFF


def _decoded(part: Column) -> Column:
    """Text that followed an ampersand, with the entity at its start decoded if it is one."""
    name = F.regexp_extract(part, _ENTITY, 1)
    code = F.when(name.rlike("^#[xX]"), F.conv(F.substr(name, F.lit(3)), 16, 10)).when(
        name.startswith("#"), F.substr(name, F.lit(2))
    )
    code = code.try_cast("long")
    number = F.when(
        code.between(1, _LAST_CODE_POINT) & ~code.between(0xD800, 0xDFFF),
        F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
    )
    named = F.create_map(*[F.lit(x) for k, v in html5.items() if k.endswith(";") for x in (k[:-1], v)])
    char = F.when(name.startswith("#"), number).when(name != "", F.try_element_at(named, name))
    return F.coalesce(F.concat(char, F.substr(part, F.length(name) + 2)), F.concat(F.lit("&"), part))


def cell_text(html: Column) -> Column:
    """Text of an HTML fragment: tags removed, numeric and named entities decoded once."""
    parts = F.split(F.regexp_replace(html, r"<[^>]*>", ""), "&")
    later = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), _decoded)
    return F.concat(parts[0], F.array_join(later, ""))


def clean_number(text: Column) -> Column:
    """Whole number from text with footnote marks ``[n]`` and every kind of
    white space (non-breaking spaces too) removed; null when it does not parse."""
    digits = F.regexp_replace(F.regexp_replace(text, r"\[\d+\]", ""), r"[\s\p{Z}]+", "")
    return F.when(digits.rlike(r"^[+-]?\d+$"), digits.try_cast("bigint"))


def extract_city_populations(pages: DataFrame) -> DataFrame:
    """One row per page and city of the first population table; when a city
    appears more than once in a page, its last row wins."""
    table = F.regexp_extract(F.col("html"), _FIRST_WIKITABLE, 1)
    rows = pages.select(
        "page_id",
        "fetched_at",
        F.posexplode(F.regexp_extract_all(table, F.lit(_ROW), 1)).alias("row_pos", "row_html"),
    ).filter(F.col("row_pos") > 0)
    cells = rows.select(
        "page_id", "fetched_at", "row_pos", F.regexp_extract_all("row_html", F.lit(_CELL), 1).alias("cells")
    ).filter(F.size("cells") >= 3)
    parsed = cells.select(
        "page_id",
        "fetched_at",
        "row_pos",
        strip_space(cell_text(F.col("cells")[1])).alias("city"),
        clean_number(cell_text(F.col("cells")[2])).alias("population"),
    ).filter(F.col("population").isNotNull())
    return parsed.groupBy("page_id", "city").agg(
        F.first("fetched_at").alias("fetched_at"),
        F.max_by("population", "row_pos").alias("population"),
    ).select("page_id", "fetched_at", "city", "population")


def city_population_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_city_populations(read_table(spark, data_dir, "city_pages"))


def latest_populations(extracted: DataFrame) -> DataFrame:
    """Per city name (case ignored): the value on the latest page listing it,
    by fetch time, then page id."""
    return extracted.groupBy(F.lower(F.col("city")).alias("city_key")).agg(
        F.max_by("population", F.struct("fetched_at", "page_id")).alias("population")
    )
