"""Filter URLs by host and path rules and by a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of its canonical
URLs, whose size is fixed by a parameter, is broadcast and lets almost only
listed URLs pass; an exact hash join with the list then removes the false
positives. URLs that the filter rules out never meet the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.shared import LOWER, UPPER

# (host, path prefix, verdict)
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_WORDS = 4  # 64-bit words in one block of the filter


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def canonical(host: Column, path: Column) -> Column:
    """Scheme, ``www.``, trailing slashes, query and fragment don't tell pages apart."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _probe(key: Column, blocks: int) -> list[Column]:
    """The key's block, and its bit in each of the block's words."""
    block, bits = F.pmod(F.xxhash64(key), F.lit(blocks)), F.xxhash64(key, F.lit(1))
    masks = [
        F.expr("shiftleft(1L, cast(_bits & 63 as int))".replace("_bits", f"shiftright(_bits, {6 * i})"))
        for i in range(_WORDS)
    ]
    return [block.alias("_block"), bits.alias("_bits"), *masks]


def _with_probe(df: DataFrame, blocks: int) -> DataFrame:
    block, bits, *masks = _probe(F.col("_canonical"), blocks)
    return df.select("*", block, bits).select("*", *[m.alias(f"_mask{i}") for i, m in enumerate(masks)])


def filter_urls(
    pages: DataFrame,
    blocked: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    url: str = "url",
    blocks: int = 1 << 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` is a short configured list. A rule fits its host and all of its
    subdomains if the path starts with the rule's path; the longest fitting rule
    decides. Other URLs are blocked if ``blocked`` (a column ``url``) lists their
    canonical form, and else allowed. The filter holds ``blocks`` x 256 bits
    (about 16 bits a URL for a million URLs at the default); a longer list only
    sends more URLs to the exact join.

    Null URLs and URLs without ``://`` have an empty host and path, fit no rule
    and are allowed. Repeated rows stay; repeated or null list entries change
    nothing. Columns of ``pages`` that share a name with an added column are
    replaced.
    """
    host, path = host_and_path(F.col(url))
    added = {"host", "path", "rule", "verdict"}
    kept = [c for c in pages.columns if c not in added or c == url]
    split = pages.select(*kept, host.alias("_host"), path.alias("_path"))
    rule = verdict = F.lit(None).cast("string")
    for r_host, r_path, r_verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((F.col("_host") == r_host) | F.col("_host").endswith(f".{r_host}")) & F.col("_path").startswith(r_path)
        rule = F.when(fits, F.lit(r_host + r_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r_verdict)).otherwise(verdict)
    judged = split.select("*", rule.alias("_rule"), verdict.alias("_verdict"))
    judged = judged.withColumn("_canonical", canonical(F.col("_host"), F.col("_path")))

    list_host, list_path = host_and_path(F.col("url"))
    listed = blocked.select(canonical(list_host, list_path).alias("_canonical")).where("_canonical != ''").distinct()
    bloom = (
        _with_probe(listed, blocks)
        .groupBy("_block")
        .agg(*[F.bit_or(f"_mask{i}").alias(f"_word{i}") for i in range(_WORDS)])
    )
    probed = _with_probe(judged, blocks)
    hit = F.lit(True)
    for i in range(_WORDS):
        hit = hit & (F.col(f"_word{i}").bitwiseAND(F.col(f"_mask{i}")) != 0)
    # The filter has at most `blocks` rows of five longs, whatever the list's length.
    probed = probed.join(F.broadcast(bloom), "_block", "left").withColumn(
        "_possible", F.col("_rule").isNull() & F.coalesce(hit, F.lit(False))
    )
    columns = [*kept, "_host", "_path", "_rule", "_verdict", "_canonical"]
    missed = probed.where(~F.col("_possible")).select(*columns, F.lit(False).alias("_listed"))
    checked = (
        probed.where("_possible")
        .select(*columns)
        .join(listed.withColumn("_listed", F.lit(True)).hint("shuffle_hash"), "_canonical", "left")
        .select(*columns, F.coalesce("_listed", F.lit(False)).alias("_listed"))
    )
    method = F.when(F.col("_listed"), "block").otherwise("allow")
    clash = [c for c in kept if c not in added]
    return missed.unionByName(checked).select(
        *clash,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_verdict", method).alias("verdict"),
    )
