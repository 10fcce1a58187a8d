"""Judge page addresses by fixed rules and, where none fits, by a learned path tree.

The tree has a level for each segment of a host's paths. A segment with too few labelled
pages to judge it by, such as a number or a title, becomes a wildcard, however large or
small its part of the host is, and so does one whose labelled pages are as good as those of all
its siblings. Of the others, siblings that are equally good become one branch, named after the
first with a ``|``. What is left is a template like ``/en/*`` or ``/ads|/*``. A template is rejected when the share of good pages among its
labelled ones, smoothed towards the share of all pages, is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.llm.components import stored
from prodlytics.sources.tables import table_path

# (host, path it must start with, verdict); a rule holds for the host and its subdomains.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]

DEPTH = 6  # segments that the tree tells apart; the rest of a longer path is one more
DIFFERENT = 2.0  # standard errors between a branch's share of good pages and its parent's
PURITY_CLASSES = 20  # shares of good pages told apart when like siblings are looked for
LEAST_LABELLED = 5  # pages of a branch; where half are good, fewer are never that far apart
PRIOR_PAGES = 10.0  # weight of the overall share in a template's purity
LEAST_PURITY = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    part = lambda k: F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits, or null."""
    out = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _counts() -> list[Column]:
    return [F.count("good").alias("known"), F.sum(F.coalesce("good", F.lit(0))).alias("fine")]


def _branches(tree: DataFrame) -> DataFrame:
    """Segments that differ from all paths of their node, each with the ``branch`` it belongs to.

    Segments of like purity are one branch. They are first put into ``PURITY_CLASSES`` classes by
    their share of good pages, and neighbouring classes are joined unless they differ, so
    no task sees more than the classes of a node.
    """
    node = ["host", "template"]
    children = tree.groupBy(*node, F.get("parts", F.lit(0)).alias("segment")).agg(
        *(F.sum(c).alias(c) for c in ("known", "fine")))
    parents = children.groupBy(*node).agg(*(F.sum(c).alias(f"all_{c}") for c in ("known", "fine")))
    share = (F.col("all_fine") + 1) / (F.col("all_known") + 2)
    apart = F.abs(F.col("fine") - F.col("known") * share) > DIFFERENT * F.sqrt(F.col("known") * share * (1 - share))
    own = (children.join(parents, node).where((F.col("known") >= LEAST_LABELLED) & apart)
           .withColumn("class", F.floor(F.col("fine") * PURITY_CLASSES / F.col("known"))))

    in_order = Window.partitionBy(*node).orderBy("class")
    before = lambda c: F.lag(c).over(in_order)
    both = (F.col("fine") + before("fine") + 1) / (F.col("known") + before("known") + 2)
    like = F.abs(F.col("fine") / F.col("known") - before("fine") / before("known")) <= DIFFERENT * F.sqrt(
        both * (1 - both) * (1 / F.col("known") + 1 / before("known")))
    classes = (own.groupBy(*node, "class").agg(*(F.sum(c).alias(c) for c in ("known", "fine")))
               .withColumn("new", F.when(like, 0).otherwise(1))
               .withColumn("group", F.sum("new").over(in_order)).select(*node, "class", "group"))
    grouped = own.join(classes, [*node, "class"])
    names = grouped.groupBy(*node, "group").agg(F.concat(
        F.min("segment"), F.when(F.count("*") > 1, "|").otherwise("")).alias("branch"))
    return grouped.join(names, [*node, "group"]).select(*node, "segment", "branch")


def _descended(rows: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """``rows`` with the segment at ``level`` of their ``parts`` added to their template."""
    segment = F.get("parts", F.lit(level))
    return (rows.withColumn("segment", segment).join(branches, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))))
            .drop("segment", "branch"))


def path_templates(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``pages`` (``host``, ``path``, ``good``: 1, 0 or null) with the column ``template``.

    The tree grows on the labelled paths alone. Each level leaves one row for every template and
    rest of a path. All pages then go down the finished tree in one pass.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = pages.withColumn("parts", F.concat(F.slice(parts, 1, depth), F.when(
        F.size(parts) > depth, F.array(F.array_join(F.slice(parts, depth + 1, 1 << 30), "/"))).otherwise(F.array())))
    pages = pages.withColumn("template", F.lit(""))
    going_on = F.size("parts") > 0
    tree = stored(pages.where(F.col("good").isNotNull() & going_on)
                  .groupBy("host", "template", "parts").agg(*_counts()), "labelled")
    level = 0
    while not tree.isEmpty():
        branches = stored(_branches(tree), "branches")
        pages = _descended(pages, branches, level)
        rest = F.slice("parts", 2, depth + 1)
        tree = stored(_descended(tree, branches, 0).groupBy("host", "template", rest.alias("parts"))
                      .agg(*(F.sum(c).alias(c) for c in ("known", "fine"))).where(going_on), "labelled")
        level += 1
    deeper = F.greatest(F.size("parts") - level, F.lit(0))
    return pages.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), deeper))).drop("parts")


def judge_urls(pages: DataFrame, url: str = "url", good: str = "good",
               rules: list[tuple[str, str, str]] = RULES, name: str = "judged") -> DataFrame:
    """``pages`` with a struct column ``name``: ``host``, ``path``, ``rule``, ``verdict``,
    ``template`` and ``purity``.

    ``good`` labels some pages, 1 or 0. The verdict is the longest fitting rule's, else
    ``block`` for templates of too low a purity and ``allow`` for all others. Null
    addresses and those without ``://`` have an empty host and path and are judged like
    any other page of that host. Repeated rows count as often as they occur.
    """
    name = at.free_name(pages, name)
    host, path = host_and_path(F.col(url))
    rows = path_templates(pages.select(
        F.struct("*").alias("row"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"), F.col(good).cast("int").alias("good")))
    known, fine = pages.agg(F.count(good), F.sum(F.col(good).cast("int"))).first()
    overall = ((fine or 0) + 1) / (known + 2)
    purity = stored(rows.groupBy("host", "template").agg(*_counts()).select("host", "template", (
        (F.col("fine") + PRIOR_PAGES * overall) / (F.col("known") + PRIOR_PAGES)).alias("purity")), "purity")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (rows.join(purity, ["host", "template"]).withColumn("rule", rule).select("row.*", F.struct(
        "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")).alias("verdict"),
        "template", "purity").alias(name)))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page address.

    The last number in an address names the document that the page shows; where that
    document's quality is labelled, so is the page.
    """
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(base_dir, "labels")).groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/([0-9]{1,18})[^0-9/]*/?$", 1)
    pages = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id", "left")
    return judge_urls(pages).select("page_id", "judged.*")
