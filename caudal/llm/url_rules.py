"""Judge URLs by host and path rules with a sort-merge range join.

A rule fits its host and all subdomains where the path starts with the rule's path. With the host's
labels reversed, a rule becomes a prefix (``example.net/en/`` is ``net.example//en/``), and the keys
that start with it form one interval in sorted order. Two such intervals are nested or disjoint. So
one sorted sweep over rules and URLs finds every match: each rule carries the stack of rules that are
open where it starts, and a URL looks at the stack of the last rule before it, where it skips the
rules that have ended.

The URLs are dealt evenly over the sweeps by a hash of their rows, and each sweep gets all rules, so a
host with any share of the rows needs no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.common import read_table
from caudal.session import shuffle_partitions

#: Host, path and verdict of the rules that :func:`judge_pages_query` applies.
CRAWL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _key(labels: Column, depth: int | Column, path: Column) -> Column:
    return F.concat(F.array_join(F.slice(labels, 1, depth), "."), F.lit("/"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``depth`` (labels in the host), ``key`` and ``stack``: the rules open at ``key``, the innermost first.

    Rules without a host are left out. Of rules with the same host and path, a blocking one wins.
    """
    host = F.translate("host", UPPER, LOWER)
    keyed = (rules.where("host <> ''").groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict")).withColumn("labels", F.reverse(F.split("host", r"\.")))
             .withColumn("depth", F.size("labels")).withColumn("key", _key(F.col("labels"), F.col("depth"), F.col("path"))))
    rule = F.struct(F.length("key").alias("length"), "key", F.concat("host", "path").alias("rule"), "verdict")
    starts = keyed.select("depth", F.col("key").alias("prefix"), rule.alias("rule"))
    prefixes = keyed.select("depth", "key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.left("key", n))).alias("prefix"))
    return prefixes.join(starts, ["depth", "prefix"]).groupBy("depth", "key").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits decides, and of equally
    long ones that with more host labels; without any, ``rule`` is null and ``verdict`` is ``default``.
    Every row comes back, repeated ones too. Columns of these four names in ``urls`` are replaced.
    Null URLs and those without ``://`` have an empty host and path. All columns of ``urls`` move once,
    so select the narrow ones first.
    """
    spark = urls.sparkSession
    stacks = rule_stacks(rules)
    # A host name has at most 127 labels, so this is a handful of numbers.
    depths = sorted(r.depth for r in stacks.select("depth").distinct().collect())
    sweeps = shuffle_partitions(spark)
    host, path = split_url(F.col(url))
    spread = F.xxhash64(*[f.name for f in urls.schema if "map<" not in f.dataType.simpleString()])
    rows = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), F.pmod(spread, F.lit(sweeps)).cast("int").alias("sweep"), F.lit(1).alias("order"))
    rows = rows.withColumn("labels", F.reverse(F.split("host", r"\.")))
    events = stacks.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1)))).withColumn("order", F.lit(0))
    for d in depths:
        rows = rows.withColumn(f"key{d}", F.when(F.size("labels") >= d, _key(F.col("labels"), d, F.col("path"))))
        events = events.withColumn(f"key{d}", F.when(F.col("depth") == d, F.col("key"))).withColumn(f"stack{d}", F.when(F.col("depth") == d, F.col("stack")))
    swept = rows.drop("labels").unionByName(events.drop("depth", "key", "stack"), allowMissingColumns=True)
    found = []
    for d in depths:
        upto = Window.partitionBy("sweep").orderBy(F.col(f"key{d}").asc_nulls_first(), "order").rowsBetween(Window.unboundedPreceding, 0)
        swept = swept.withColumn(f"stack{d}", F.last(f"stack{d}", ignorenulls=True).over(upto))
        key = F.col(f"key{d}")
        inner = F.get(F.filter(f"stack{d}", lambda r: F.startswith(key, r["key"])), F.lit(0))
        found.append(F.when(inner.isNotNull(), F.struct(F.length(inner["rule"]).alias("length"), F.lit(d).alias("depth"), inner["rule"].alias("rule"), inner["verdict"].alias("verdict"))))
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<rule:string,verdict:string>")
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return (swept.where("order = 1").withColumn("best", best)
            .select(*kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl rules on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rule_table(spark, CRAWL_RULES))


#: The verdicts of :func:`judge_pages_query`, by comparing every page with every rule.
PAGE_VERDICTS = r"""
WITH p AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), u AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM p
), r(h, s, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, h || s AS rule, coalesce(verdict, 'allow') AS verdict
FROM u LEFT JOIN r ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, s)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(h || s) DESC) = 1
"""
