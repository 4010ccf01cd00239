"""Judge urls by templates of their paths.

The paths of a host form a tree, which is generalised from the top down. At
every place, rare segments of a place that varies become a wildcard. Of the other
branches, those that continue alike and have like shares of blocked pages are
merged. The next level then sees merged branches as one. Pages that a rule decides
serve as the labels. A template is rejected when its share of blocked pages is high,
smoothed by that of the branch above it, and so on up to the host, the domain's last
label and all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored

#: (host and path, verdict). A rule holds for its host, all subdomains, and paths that begin with its own.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
#: A place varies if it has at least so many different values, and so many for each page.
LEAST_VALUES, VARIED = 6, 0.2
#: A value of a varied place keeps its name if it has this share of the place's pages.
FREQUENT = 0.05
#: Branches are alike unless their shares differ by more than this many standard errors.
LIKE = 1.96
#: Weight of the share one level up, in pages, and the smoothed share from which a template is rejected.
PRIOR_PAGES, REJECT = 5.0, 0.5
#: Segments that a path is divided into; the last one has all the rest.
SEGMENTS = 8


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    fitting = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return fitting


def _smoothed(above: Column) -> Column:
    return (F.col("blocked") + PRIOR_PAGES * above) / (F.col("known") + PRIOR_PAGES)


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("n", "known", "blocked")]


def _varies(values: str, pages: str) -> Column:
    return (F.col(values) >= LEAST_VALUES) & (F.col(values) > VARIED * F.col(pages))


def _branches(paths: DataFrame, depth: int) -> DataFrame:
    """The branches (host, template, value) at ``depth`` with their new ``name`` and ``share`` of blocked pages.

    ``paths`` has one row per host and list of segments, with the ``template`` of
    the segments before ``depth``. Every step is an aggregate or a join, so a place
    may have any number of branches.
    """
    following = F.coalesce(F.get("segments", F.lit(depth + 1)), F.lit(""))
    place = ["host", "template"]
    nodes = (paths.groupBy(*place, F.get("segments", F.lit(depth)).alias("value"), following.alias("next"))
             .agg(*_sums(), F.max("share").alias("above"))
             .groupBy(*place, "value")
             .agg(*_sums(), F.max("above").alias("above"), F.count("*").alias("kinds"),
                  F.max(F.struct("n", "next")).alias("most"))
             .withColumn("next", F.when(_varies("kinds", "n"), "*").otherwise(F.col("most.next"))).drop("most", "kinds"))
    nodes = stored(nodes, "url-branches")
    places = nodes.groupBy(*place).agg(F.count("*").alias("values"), F.sum("n").alias("pages"))
    any_value = _varies("values", "pages") & (F.col("n") < FREQUENT * F.col("pages"))
    nodes = nodes.join(places, place).withColumn("next", F.when(~any_value, F.col("next")))
    # How far the shares of the branches that continue alike spread around their common share.
    alike = (nodes.where("next IS NOT NULL").groupBy(*place, "next")
             .agg(F.min("value").alias("first"), F.count("*").alias("members"), F.sum("known").alias("k"),
                  F.sum("blocked").alias("b"), F.count_if(F.col("known") > 0).alias("labelled"),
                  F.sum(F.try_divide(F.col("blocked") * F.col("blocked"), F.col("known"))).alias("squares")))
    common, degrees = F.try_divide("b", "k"), F.col("labelled") - 1
    spread = F.try_divide(F.col("squares") - F.col("b") * common, common * (1 - common))
    unlike = F.coalesce(spread > degrees + LIKE * F.sqrt(2 * degrees), F.lit(False))
    alike = alike.select(*place, "next", "first", "members", common.alias("common"), unlike.alias("unlike"))
    side = F.when(F.col("blocked") > F.col("common") * F.col("known"), "+").otherwise("-")
    name = (F.when(F.col("next").isNull(), "*")
            .when((F.col("members") == 1) | (F.col("unlike") & (F.col("known") == 0)), F.col("value"))
            .when(F.col("unlike"), F.concat(F.lit("~"), "first", side))
            .otherwise(F.concat(F.lit("~"), "first")))
    named = stored(nodes.join(alike, [*place, "next"], "left")
                   .select(*place, "value", name.alias("name"), "n", "known", "blocked", "above"), "url-names")
    shares = (named.groupBy(*place, "name").agg(*_sums(), F.max("above").alias("above"))
              .select(*place, "name", _smoothed(F.col("above")).alias("share")))
    return stored(named.select(*place, "value", "name").join(shares, [*place, "name"]), "url-branches")


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, segments, template, share) of all different paths of ``urls`` (host, segments, hit).

    ``share`` is the template's smoothed share of blocked pages.
    """
    paths = stored(urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("hit").alias("known"),
        F.count_if(F.col("hit.verdict") == "block").alias("blocked")), "url-paths")
    last = F.substring_index("host", ".", -1)
    hosts = stored(paths.groupBy("host").agg(*_sums()).withColumn("domain", last), "url-hosts")
    total = hosts.agg(*_sums()).select(F.coalesce(_smoothed(F.lit(0.5)), F.lit(0.5))).first()[0]
    domains = hosts.groupBy("domain").agg(*_sums()).select("domain", _smoothed(F.lit(total)).alias("above"))
    shares = hosts.join(domains, "domain").select("host", _smoothed(F.col("above")).alias("share"))
    growing = stored(paths.join(shares, "host").withColumn("template", F.lit("")), "url-paths")
    done = growing.where(F.size("segments") == 1)
    for depth in range(1, SEGMENTS):
        growing = growing.where(F.size("segments") > depth)
        if growing.isEmpty():
            break
        keyed = growing.drop("share").withColumn("value", F.get("segments", F.lit(depth)))
        growing = stored(keyed.join(_branches(growing, depth), ["host", "template", "value"])
                         .withColumn("template", F.concat_ws("/", "template", "name")).drop("value", "name"), "url-paths")
        done = done.unionByName(growing.where(F.size("segments") == depth + 1))
    return done.select("host", "segments", "template", "share")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for each row of ``pages`` (page_id, url).

    ``purity`` is the template's smoothed share of allowed pages. A rule's
    verdict always stands. Repeated rows are judged, and count, as often as they
    occur. Null urls and urls without ``://`` have an empty host and path and share
    one template. Other columns of ``pages`` are not read.
    """
    segments = F.transform(F.split("path", "/", SEGMENTS), lambda s: F.regexp_replace(s, "[0-9]+", "#"))
    urls = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", segments))
    urls = stored(urls, "urls")
    # Both sides are stored, so Spark can divide a path that very many pages share.
    templates = stored(path_templates(urls), "url-templates")
    return urls.join(templates, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(F.col("share") >= REJECT, "block").otherwise("allow")).alias("verdict"),
        "template", (1 - F.col("share")).alias("purity"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, root, "pages"))
