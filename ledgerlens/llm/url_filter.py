"""Allowing and blocking pages by a list of URL rules.

A rule is a host and the start of a path, such as ``example.org/en/1``; it fits
that host and its subdomains.  A page's URL is cut to the shapes that occur in
the list (so many host labels, so many path characters).  A blocked Bloom filter,
one 64-bit word per rule looked up, drops nearly all cuts that are not listed; an
exact join with the list settles the rest, and the longest listed rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table

#: Rules of the default list.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
MOST_BLOCKS = 1 << 16
BITS_PER_KEY = 5


def url_host(url: str) -> Column:
    """Host in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """Path without query and fragment; empty for null or without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.col(url))
    return F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits a key sets in its block."""
    digest, bits = F.xxhash64(F.lit(2), key), F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_words(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row with the filter as an array of ``blocks`` words."""
    words = listed.groupBy(_block(F.col(key), blocks).cast("long").alias("id")).agg(
        F.bit_or(_bits(F.col(key))).alias("word")
    )
    word = F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    every = listed.sparkSession.range(blocks).join(words, "id", "left")
    return every.agg(F.sort_array(F.collect_list(word))["word"].alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to every page.

    ``rules`` has columns ``rule`` and ``verdict``.  A URL that no rule fits gets
    ``default``; so do null URLs and such without ``://``.  Repeated URLs are
    judged once.  Of rules of equal length the later by name wins.  Columns with
    these names are replaced; an empty table or list is fine.
    """
    host_part = F.substring_index("rule", "/", 1)
    shapes = rules.select(
        F.size(F.split(host_part, r"\.")).alias("labels"),
        (F.length("rule") - F.length(host_part)).alias("characters"),
    )
    count = rules.count()
    blocks = min(MOST_BLOCKS, 1 << max(6, (count // 4).bit_length()))
    words = bloom_words(rules, "rule", blocks).scalar()

    urls = pages.select(F.col(url).alias("_url")).distinct()
    urls = urls.withColumns({"host": url_host("_url"), "path": url_path("_url")})
    cuts = []
    for shape in shapes.distinct().collect():
        cut = F.concat(
            F.substring_index("host", ".", -shape["labels"]), F.substring("path", 1, shape["characters"])
        )
        word = F.element_at(words, _block(cut, blocks) + 1)
        cuts.append(F.when(word.bitwiseAND(_bits(cut)) == _bits(cut), cut))
    possible = urls.select("_url", F.explode(F.array_compact(F.array(*cuts))).alias("rule")) if cuts else None
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    if possible is None:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("_best")
    best = possible.join(rules.select("rule", "verdict"), "rule").groupBy("_url").agg(longest)
    return (
        judged.join(best, F.col(url) == F.col("_url"), "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_url", "_best")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default list on every page."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts in DuckDB SQL over a view named ``pages``.
JUDGED_PAGES_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
  SELECT row_number() OVER () AS n, page_id,
    CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), cut AS (
  SELECT n, page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host,
    regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), fitting AS (
  SELECT n, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    arg_max(verdict, length(rule_host || rule_path)) AS verdict
  FROM cut JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY n
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM cut LEFT JOIN fitting USING (n)
"""
