"""Allow or block URLs by the longest rule that fits.

A rule names a host and the start of a path, and also fits all subdomains. So
a URL is fitted by a rule if one of its host's endings with one of its path's
beginnings is listed. A Bloom filter of the listed rules sorts out most of
these combinations without a shuffle; the rest are joined with the rules
themselves, which removes the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: 64-bit blocks of the filter: at most this many rows of 16 bytes are broadcast.
FILTER_BLOCKS = 1 << 20
_BITS_PER_RULE = 5
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block_and_bits(host: str, path: str) -> list[Column]:
    """The filter block of a rule and the bits it sets there."""
    places = F.xxhash64(F.lit("bits"), host, path)
    bits = F.lit(0).cast("long")
    for i in range(_BITS_PER_RULE):
        at = F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return [F.pmod(F.xxhash64(host, path), F.lit(FILTER_BLOCKS)).alias("block"), bits.alias("bits")]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Each page's ``host``, ``path``, longest fitting ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. If a rule is listed with
    both verdicts, it blocks. Pages that no rule fits get ``otherwise``. A null
    URL or one without ``://`` has an empty host and path. Only ``page_id`` is
    passed on of the pages' columns.
    """
    listed = rules.where(F.length("host") > 0).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()]
    bloom = listed.select(*_block_and_bits("host", "path")).groupBy("block").agg(F.bit_or("bits").alias("set"))

    addressed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    combined = (
        addressed.select("host", "path")
        .distinct()
        .select(F.struct("host", "path").alias("url"), F.explode(endings).alias("host"), F.col("path").alias("whole"), fitting.alias("lengths"))
        .select("url", "host", F.explode(F.transform("lengths", lambda n: F.substring(F.col("whole"), F.lit(1), n))).alias("path"))
    )
    possible = (
        combined.select("url", "host", "path", *_block_and_bits("host", "path"))
        .join(F.broadcast(bloom), "block")
        .where(F.col("set").bitwiseAND(F.col("bits")) == F.col("bits"))
    )
    rule = F.concat("host", "path")
    fits = possible.join(listed, ["host", "path"]).groupBy("url.host", "url.path")
    longest = fits.agg(F.max(F.struct(F.length(rule).alias("n"), F.length("host"), rule.alias("rule"), "verdict")).alias("best"))
    judged = addressed.join(longest, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table by this module's rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
