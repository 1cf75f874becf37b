"""Allow and block rules for URLs, applied by a sorted sweep.

A rule names a host and a path prefix. It fits the host and all its subdomains
where the URL's path starts with the rule's; of the rules that fit, the longest
wins, and of equally long ones that with the longer host.

A key writes the host from its last label to its first, then the path, so a rule
covers one interval of keys: `com.example./en/` up to the last key it begins. Intervals
nest or lie apart. A URL is looked up once for each host above its own. All
rules' starts and ends and all lookups are sorted together by ranges of keys; in
that order the rule on top of the stack changes only where an interval opens (to
its rule) or closes (to the rule around it), and each lookup takes the last such
change before it. Ranges start with what the one before left open.

Defined cases: a null URL, or one without `://`, has an empty host and path and
gets the default verdict; rules repeated with different verdicts block; repeated
pages are judged each on its own; without rules all URLs get the default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, ASCII letters
    in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path).cast("binary")


def rule_marks(rules: DataFrame) -> DataFrame:
    """Where the top of the stack changes: `key`, `side` (0 closes, 1 opens) and the
    rule on top from there on (`top`, null if none is left)."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    rules = rules.groupBy("host", "path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict"))
    named = rules.select(
        _key(_labels(F.col("host")), F.col("path")).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("top"),
    )
    key_length = F.length("key")
    around = named.select(
        F.col("key").alias("inner"),
        F.explode(F.expr("transform(sequence(1, octet_length(key)), i -> substring(key, 1, octet_length(key) - i))")).alias("key"),
    )
    outer = around.join(named.select("key", "top"), "key").groupBy("inner").agg(F.max_by("top", key_length).alias("outer"))
    closing = named.join(outer, named["key"] == outer["inner"], "left").select(
        F.concat(named["key"], F.unhex(F.lit("FF"))).alias("key"), F.lit(0).alias("side"), F.col("outer").alias("top")
    )
    return closing.unionByName(named.select("key", F.lit(1).alias("side"), "top"))


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: its id, `host`, `path`, the winning `rule` (host and path, or
    null) and `verdict`. `rules` has `host`, `path` and `verdict` (allow or block)."""
    urls = pages.select(F.col(id_col).alias("page"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.groupBy("page", "host", "path").agg(F.count("*").alias("copies"))
    labels = _labels(F.col("host"))
    lookups = urls.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(labels)))).select(
        _key(F.slice(labels, 1, F.col("depth")), F.col("path")).alias("key"), F.lit(2).alias("side"), F.lit(None).alias("top"),
        "page", "host", "path", "copies",
    )
    marks = rule_marks(rules)
    events = marks.withColumn("mark", F.lit(True)).unionByName(lookups, allowMissingColumns=True)
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(events.repartitionByRange(parts, "key", "side", "page").withColumn("part", F.spark_partition_id()))

    change = F.when(F.col("mark"), F.struct("top"))
    order = ["key", "side"]
    left_open = dealt.where("mark").groupBy("part").agg(F.max_by(F.struct("top"), F.struct(*order)).alias("last"))
    every = dealt.select("part").distinct()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.join(left_open, "part", "left").select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (
        dealt.withColumn("now", F.last(change, ignorenulls=True).over(sweep))
        .where("mark is null")
        .join(F.broadcast(carried), "part")
        .select("page", "host", "path", "copies", F.coalesce("now", "carried")["top"].alias("top"))
    )
    best = answers.groupBy("page", "host", "path").agg(F.max("top").alias("top"), F.first("copies").alias("copies"))
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("page").alias(id_col), "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
