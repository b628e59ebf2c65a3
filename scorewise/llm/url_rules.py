"""Allow and block rules for URLs, applied by one sorted sweep over reversed host names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorewise.llm.components import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, path and verdict of each rule.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_key(host):
    """Labels of a host from the last to the first, each with a full stop: a host's subdomains start with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules that are active from key on, up to the next key; the longest rule is first.

    A rule's host covers the keys from its own up to its own with the last full stop replaced by the
    character after it. Hosts nest, so each host's stack is made of the rules of the hosts above it.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("/")).alias("path"), "verdict")
             .where("host is not null").distinct()
             .withColumn("entry", F.struct((-F.length("host") - F.length("path")).alias("order"), "host", "path", "verdict")))
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.", -1)
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("over"))
    active = above.join(rules.select(F.col("host").alias("over"), "entry"), "over").select(
        "host", "entry", (F.col("over") == F.col("host")).alias("own"))
    key = host_key(F.col("host"))
    opened = active.groupBy("host").agg(F.sort_array(F.collect_list("entry")).alias("stack")).select(key.alias("key"), "stack")
    closed = active.groupBy("host").agg(F.sort_array(F.collect_list(F.when(~F.col("own"), F.col("entry")))).alias("stack"))
    return opened.union(closed.select(F.concat(key.substr(F.lit(1), F.length(key) - 1), F.lit("/")), "stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for each row of pages.

    The host follows the first '://' up to '/', '?', '#' or the end, with A-Z in lower case; the path
    follows it up to '?', '#' or the end. Both are empty for a null url or one without '://'. rules has
    (host, path, verdict): a rule fits its host and all subdomains if the url's path starts with the
    rule's. The longest fitting rule decides, the first by host and path among equals; without one,
    rule is null and verdict is otherwise.

    URLs and rule boundaries are range-partitioned together by key and swept in order. A partition
    starts with the stack that the ones before it end with. Rows with equal keys are spread by a hash
    of their id, so a host with most of the rows is no single partition.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    urls = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url")).select(
        "id", F.translate(F.regexp_extract("url", parts, 1), UPPER, LOWER).alias("host"), F.regexp_extract("url", parts, 2).alias("path"))
    boundaries = rule_boundaries(rules)
    events = urls.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.xxhash64("id", "path").alias("spread"), "id", "host", "path",
                         F.lit(None).cast(boundaries.schema["stack"].dataType).alias("stack"))
    events = events.unionByName(boundaries.select("key", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("spread"), "stack"), allowMissingColumns=True)
    events = checkpointed(events.repartitionByRange("key", "kind", "spread").withColumn("part", F.spark_partition_id()))

    ends = events.groupBy("part").agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("last"))
    before = ends.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition: small enough to send to every task.
    swept = events.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1").join(F.broadcast(before), "part")
    fitting = F.filter(F.coalesce("active", "carried"), lambda r: F.col("path").startswith(r["path"]))
    return swept.withColumn("found", F.get(fitting, F.lit(0))).select(
        F.col("id").alias(id_column), "host", "path", F.concat("found.host", "found.path").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standard rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
