"""Which web addresses to crawl: stated rules first, then learned path templates.

Addresses under a rule are labelled examples. Per host, paths form a tree of templates: a
segment that varies (numbers, rare names, or names whose labels don't differ from those of
their siblings) becomes a wildcard, which merges its branches. An address without a rule is
blocked when the labelled addresses of its template, smoothed by those of the host and of
the whole table, are mostly blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.plans.workspace import stored


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Segments that are variable by their form: numbers, dates, long hexadecimal ids, with any file ending.
VARIABLE = r"^(?:[0-9][0-9_.-]*|[0-9a-f-]{16,})(?:\.[a-z0-9]{1,5})?$"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` prefixes) that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    smoothing: float = 5.0,
) -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages``.

    ``rules`` maps ``host/path`` prefixes to a verdict. Returns ``id``, ``host``, ``path``, ``rule`` (NULL
    without one), ``verdict``, and ``template`` and ``purity`` (the smoothed share of blocked
    addresses) of the address's path template. A null address, or one without ``://``, has an empty
    host and path. Repeated rows are each returned, other columns are ignored, and an
    empty table gives no rows.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    read = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    read = read.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn(
        "segments",
        F.transform(
            F.filter(F.split("path", "/"), lambda s: s != ""),
            lambda s: F.when(F.lower(s).rlike(VARIABLE), "*").otherwise(s),
        ),
    )
    said = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    counts = read.groupBy("host", "segments").agg(
        F.count("*").alias("n"),
        F.count(said).alias("labelled"),
        F.sum((said == "block").cast("long")).alias("blocked"),
    )
    templates = stored(_templates(stored(counts.na.fill(0, ["blocked"]), "url-shapes")), "url-templates")
    purity = _purity(templates, smoothing)
    return read.join(purity, ["host", "segments"]).select(
        "id",
        "host",
        "path",
        "rule",
        F.coalesce(said, F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` with the ``template`` of each, decided from the first segment to the last.

    A segment stays literal when its share of blocked labels differs from the rest of its branch by over
    two standard errors. Each step skips the segments that a whole branch shares, and ends branches whose
    labels agree or are too few to ever differ. So deep paths take no more steps than others.
    """
    branch, ended = ["host", "template"], F.size("rest") == 0
    settled: list[DataFrame] = []
    left = shapes.withColumns({"template": F.lit(""), "rest": F.col("segments")})

    def wildcards(n: Column) -> Column:
        return F.concat("template", F.repeat(F.lit("/*"), n)).alias("template")

    while True:
        stats = left.groupBy(*branch).agg(
            F.min("rest").alias("low"), F.max("rest").alias("high"), *[F.sum(c).alias(f"all_{c}") for c in ("labelled", "blocked")]
        )
        # What the least and the greatest path begin with, all paths between them begin with.
        alike = F.array_position(F.zip_with("low", "high", lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
        stats = stats.select(
            *branch,
            F.when(alike == 0, F.size("low")).otherwise(alike - 1).alias("shared"),
            # With the best split of n labels the gap is 1 and its error the root of 1 / n.
            ((F.col("all_labelled") > 4) & F.col("all_blocked").between(1, F.col("all_labelled") - 1)).alias("open"),
        )
        here = stored(left.join(stats, branch), "url-branches")
        settled.append(here.where("NOT open").select(*shapes.columns, wildcards(F.size("rest"))))
        here = here.where("open").select(
            *shapes.columns, wildcards(F.col("shared")), F.slice("rest", F.col("shared") + 1, F.size("rest")).alias("rest")
        )
        settled.append(here.where(ended).select(*shapes.columns, "template"))
        here = here.where(~ended).withColumn("segment", F.get("rest", F.lit(0)))
        if here.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        left = here.join(_steps(here), [*branch, "segment"]).select(
            *shapes.columns, F.concat_ws("/", "template", "step").alias("template"), F.slice("rest", F.lit(2), F.size("rest")).alias("rest")
        )


def _steps(here: DataFrame) -> DataFrame:
    """For each ``segment`` of a branch, the ``step`` in its template: the segment itself or a wildcard."""
    branch = ["host", "template"]
    children = here.groupBy(*branch, "segment").agg(*[F.sum(c).alias(c) for c in ("labelled", "blocked")])
    totals = children.groupBy(*branch).agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "blocked")])
    rest = F.col("all_labelled") - F.col("labelled")
    pooled = F.col("all_blocked") / F.col("all_labelled")
    gap = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / rest)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / rest))
    distinct = F.when((F.col("labelled") > 0) & (rest > 0), gap > 2 * error).otherwise(False)
    step = F.when(distinct & (F.col("segment") != "*"), F.col("segment")).otherwise("*")
    return children.join(totals, branch).select(*branch, "segment", step.alias("step"))


def _purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Smoothed share of blocked labels of each shape's template."""
    total = shapes.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    overall = ((total["b"] or 0) + 0.5) / ((total["l"] or 0) + 1)
    sums = [F.sum("blocked").alias("b"), F.sum("labelled").alias("l")]
    hosts = shapes.groupBy("host").agg(*sums).select(
        "host", ((F.col("b") + smoothing * overall) / (F.col("l") + smoothing)).alias("host_purity")
    )
    purity = (F.col("b") + smoothing * F.col("host_purity")) / (F.col("l") + smoothing)
    by_template = shapes.groupBy("host", "template").agg(*sums).join(hosts, "host")
    judged = by_template.select("host", "template", purity.alias("purity"))
    return stored(
        shapes.join(judged, ["host", "template"]).select("host", "segments", "template", "purity"), "url-purity"
    )
