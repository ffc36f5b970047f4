from datetime import datetime

from pyspark.sql import functions as F

from fraudmart.sources.pages import extract_city_populations
from fraudmart.sources.tables import CITY_PAGES

# A made-up stored page for the test: an infobox, a population table with a
# header, a short note row, a linked city, a footnote, an entity, a later
# correction for a city already listed, and a second table that must be ignored.
PAGE = (
    '<html><body><table class="infobox"><tr><td>x</td><td>Ignored</td><td>1</td></tr></table>'
    '<table class="wikitable sortable"><tr><th>Rank</th><th>City</th><th>Population</th></tr>'
    '<tr><td colspan="3">Figures revised</td></tr>'
    '<tr><td>1</td><td><a href="/wiki/Oslo">Oslo</a></td><td>1&#160;000&#160;000[3]</td><td>N</td></tr>'
    '<tr><td>2</td><td>Brightwater &amp; Hale</td><td>12 345</td><td>X</td></tr>'
    '<tr><td>3</td><td>Bad</td><td>n/a</td><td>X</td></tr>'
    '<tr><td>4</td><td>  Oslo </td><td>1 100 000</td><td>-</td></tr>'
    "</table>"
    '<table class="wikitable"><tr><th>#</th></tr><tr><td>0</td><td>Oslo</td><td>5</td></tr></table>'
    "</body></html>"
)


def test_first_wikitable_rows(spark):
    pages = spark.createDataFrame(
        [(1, "u", datetime(2024, 1, 1), PAGE), (2, "u", datetime(2024, 1, 2), "<html><h1>503</h1></html>")],
        CITY_PAGES,
    )
    got = {(r["page_id"], r["city"]): r["population"] for r in extract_city_populations(pages).collect()}
    assert got == {(1, "Oslo"): 1_100_000, (1, "Brightwater & Hale"): 12_345}


def test_entities_and_unquoted_class(spark):
    html = (
        "<table class=wikitable><tr><th>#</th></tr>"
        "<tr><td>1</td><td>M&uuml;nchen &amp;lt; &#x41;&#66; & Co &nope;</td><td>1&#160;500&#91;3&#93;</td></tr></table>"
    )
    page = spark.createDataFrame([(1, html)], "page_id long, html string").withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    row = extract_city_populations(page).first()
    assert (row["city"], row["population"]) == ("München &lt; AB & Co &nope;", 1500)
