"""URL filtering with allow and block rules, as a range join over sorted keys.

A rule names a host and a path. It fits its host and every subdomain when the
URL's path starts with the rule's path, and the longest fitting rule decides.

Host labels are reversed, so ``example.net`` with path ``/en/`` becomes the key
``net.example/en/`` and everything below the rule lies in one interval that
starts at that key. A URL looks for each of its parent hosts that is short
enough to carry a rule, which gives a few keys per URL. Rules and URL keys are
then sorted together, and a sweep carries the stack of nested rules that the
last rule before a URL opened; the innermost one still open is the answer.

The sweep runs inside one reversed host at a time. Hosts that hold more than a
fair share of the URLs are split into pieces, each with its own copy of that
host's rules, so no host has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.operators.skew import SALT, find_hot_keys

RULE_SCHEMA = "host string, path string, verdict string"

# Whole registries are blocked except for the parts listed as allowed.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return _lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed_host(labels: Column) -> Column:
    return F.concat_ws(".", F.reverse(labels))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule with its stack: the rule itself and the rules around it on the same host, innermost first.

    A rule listed with both verdicts blocks.
    """
    keyed = (
        rules.where("host is not null and path is not null and verdict in ('allow', 'block')")
        .groupBy(_lower(F.col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _reversed_host(F.split("host", r"\.")).alias("host_key"),
            "path",
            F.struct(
                (F.length("host") + F.length("path")).alias("reach"),
                F.length("host").alias("host_length"),
                "verdict",
                "path",
                F.concat("host", "path").alias("name"),
            ).alias("rule"),
        )
    )
    lengths = F.sequence(F.lit(0), F.length("path"))
    starts = keyed.select("host_key", "path", F.explode(F.transform(lengths, lambda n: F.substring("path", 1, n))).alias("start"))
    around = keyed.select("host_key", F.col("path").alias("start"), "rule")
    return (
        starts.join(around, ["host_key", "start"])
        .groupBy("host_key", "path")
        .agg(F.sort_array(F.collect_list("rule"), asc=False).alias("stack"))
    )


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls``.

    ``rules`` has the columns host, path and verdict ('allow' or 'block'). All
    rows stay, repeated ones too. A URL that is NULL or has no ``://`` gets an
    empty host and path, and no rule fits it. Where none fits, rule is NULL and
    verdict is ``default``. Rules with a NULL or another verdict are ignored.
    Columns of ``urls`` named host, path, rule or verdict are replaced. The
    rows travel through two shuffles, so select only the columns you need.
    """
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    stacks = _nested_rules(rules)
    labels = F.split("host", r"\.")
    deepest = F.coalesce(rules.select(F.max(F.size(F.split("host", r"\.")))).scalar(), F.lit(1))
    lookups = (
        urls.select(F.struct(*kept).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
        # Only parent hosts with as few labels as some rule's host can carry a rule.
        .withColumn("lookups", F.least(F.size(labels), deepest))
        .withColumn("labels", F.explode(F.transform(F.sequence(F.lit(1), "lookups"), lambda n: F.slice(labels, -n, n))))
        .withColumn("host_key", _reversed_host(F.col("labels")))
        .drop("labels")
    )
    judged = (
        _sweep(lookups, stacks)
        .groupBy("row", "host", "path", "lookups")
        .agg(F.max("fit").alias("fit"), F.count("*").alias("n"))
        # Equal rows were judged as one.
        .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / F.col("lookups")).cast("int"))))
    )
    return judged.select(
        "row.*", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    )


def _sweep(lookups: DataFrame, stacks: DataFrame) -> DataFrame:
    """Give each lookup the innermost rule of its host whose path starts its own, as ``fit``."""
    hot = find_hot_keys(lookups, "host_key")
    events = hot.salt_large(lookups, "host_key", ["row"]).unionByName(
        hot.copy_small(stacks, "host_key"), allowMissingColumns=True
    )
    order = Window.partitionBy("host_key", SALT).orderBy("path", F.col("row").isNotNull())
    opened = F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Rules of the stack that end before this path are closed again.
    open_here = F.filter("opened", lambda rule: F.startswith(F.col("path"), rule["path"]))
    return (
        events.withColumn("opened", opened)
        .where("row is not null")
        .withColumn("fit", F.try_element_at(open_here, F.lit(1)))
        .select("row", "host", "path", "lookups", "fit")
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every crawled page's URL under the site rules."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE_SCHEMA)).drop("url")
