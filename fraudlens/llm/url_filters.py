"""URL filters: explicit rules first, then a tree of path templates learned from labelled pages.

The tree starts with hosts and goes on with one path segment a level. Numbers are wildcards. So are other segments of
which a branch has many that are each rare, such as names of users or articles. Every branch has a purity, the share of
good pages among its labelled ones, smoothed towards the branch above. Siblings whose shares do not differ significantly
from the rest of the branch above are merged into one branch and keep its purity; of those that differ, siblings of about
the same purity are merged. What follows merged segments is judged together. The tree goes on as long as a branch holds
both good and bad pages. A page is blocked if the purity of its last branch is under ``MIN_PURITY``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

MIN_PURITY = 0.5
#: Labelled pages that the purity of the branch above counts for.
PRIOR_PAGES = 10.0
#: Standard errors from which two shares count as different.
DIFFERENT = 1.96
#: Rare segments from which on a branch has one wildcard for them. A segment is rare if the square of its pages is less than
#: the pages of its branch.
VARIETY = 10


@dataclass(frozen=True)
class Rule:
    """``place`` is a host, which covers its subdomains, and the start of a path, as in ``example.org/es/``."""

    verdict: str
    place: str


RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path up to a ``?`` or ``#``. Both are
    empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``place`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):  # the longest comes to stand outermost
        rule_host, slash, rest = rule.place.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The parts of a path, with numbers as wildcards."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "*"), "/"), lambda s: s != "")


def _with_wildcards(paths: DataFrame) -> DataFrame:
    """Replaces the rare steps of each branch by a wildcard where there are many."""
    steps = paths.groupBy("branch", "step").agg(F.sum("pages").alias("own"), F.first("branch_pages").alias("all"))
    rare = cut_lineage(steps.where(F.col("own") * F.col("own") < F.col("all")).select("branch", "step"))
    varied = cut_lineage(rare.groupBy("branch").agg(F.count("*").alias("values")).where(F.col("values") >= VARIETY).select("branch"))
    variable = cut_lineage(rare.join(varied, "branch").withColumn("variable", F.lit(True)))
    return (paths.join(variable, ["branch", "step"], "left")
            .withColumn("step", F.when(F.col("variable"), "*").otherwise(F.col("step"))).drop("variable"))


def _next_branches(paths: DataFrame, merge: bool) -> DataFrame:
    """The branch that each step from a branch leads to, with its purity and counts."""
    steps = paths.groupBy("branch", "branch_n", "branch_g", "purity", "step").agg(*[F.sum(c).alias(c) for c in ("pages", "n", "g")])
    rest_n, rest_g = F.col("branch_n") - F.col("n"), F.col("branch_g") - F.col("g")
    pooled = F.try_divide("branch_g", "branch_n")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), rest_n)))
    # Null, and so not different, without labelled pages on either side.
    differs = F.coalesce(F.abs(F.try_divide("g", "n") - F.try_divide(rest_g, rest_n)) > DIFFERENT * error, F.lit(False))
    smoothed = (F.col("g") + PRIOR_PAGES * F.col("purity")) / (F.col("n") + PRIOR_PAGES)
    steps = steps.withColumn("differs", differs).withColumn("purity", F.when(F.col("differs"), smoothed).otherwise(F.col("purity")))
    alike = F.when(F.col("differs"), F.round(F.col("purity") * 10).cast("int").cast("string")).otherwise("=")
    steps = cut_lineage(steps.withColumn("next", F.concat_ws("/", "branch", alike) if merge else F.col("step")))
    # Counts of merged siblings are added up. Their purity is not taken from these counts: branches that were chosen for
    # being bad would seem to confirm each other.
    merged = steps.groupBy("next").agg(
        F.sum("pages").alias("branch_pages"), F.sum("n").alias("branch_n"), F.sum("g").alias("branch_g"),
        (F.sum(F.col("purity") * (F.col("n") + 1)) / F.sum(F.col("n") + 1)).alias("purity"))
    return cut_lineage(steps.select("branch", "step", "next").join(merged, "next"))


def template_purity(pages: DataFrame) -> DataFrame:
    """``template`` and ``purity`` of each distinct ``host`` and ``segments``. ``pages`` has these two columns and ``good``:
    1 or 0 for labelled pages, else null."""
    paths = cut_lineage(pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("g")))
    total = paths.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pages", "n", "g")]).first()
    own = ["host", "segments", "pages", "n", "g"]
    left = paths.select(*own, F.lit("").alias("branch"), F.lit("").alias("template"), F.lit((total.g + 1) / (total.n + 1)).alias("purity"),
                        *[F.lit(total[c]).alias(f"branch_{c}") for c in ("pages", "n", "g")])
    done, level = [], 0
    while True:
        step = F.coalesce(F.get("segments", F.lit(level - 1)), F.lit("")) if level else F.col("host")
        left = left.withColumn("step", step)
        if level:
            left = cut_lineage(_with_wildcards(left))
        following = _next_branches(left, merge=level > 0)
        template = F.when(F.col("step") == "", F.col("template")).otherwise(F.concat("template", F.lit("/" if level else ""), "step"))
        left = cut_lineage(left.select(*own, "branch", "step", template.alias("template")).join(following, ["branch", "step"])
                           .drop("branch", "step").withColumnRenamed("next", "branch"))
        # Below a branch with good or bad pages only, nothing could differ.
        mixed = (F.col("branch_g") > 0) & (F.col("branch_g") < F.col("branch_n")) & (F.size("segments") >= level)
        done.append(left.where(~mixed).select("host", "segments", "template", "purity"))
        left, level = left.where(mixed), level + 1
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, and the ``template`` and its ``purity``, which decide where no rule fits.

    ``labels`` has ``page_id`` and ``good`` (1 or 0; null counts as not labelled). Pages without a host share
    one branch. With no labels at all, every template is allowed.
    """
    host, path = host_and_path(F.col("url"))
    known = labels.groupBy("page_id").agg(F.min("good").alias("good"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("segments", segments(F.col("path")))
    purity = cut_lineage(template_purity(placed.join(known, "page_id", "left")))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return (placed.join(purity, ["host", "segments"])
            .select("page_id", "host", "path", rule.place.alias("rule"), F.coalesce(rule.verdict, learned).alias("verdict"),
                    "template", "purity"))


def labels_by_document(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels of pages whose path ends in the number of the document made from them, from the documents'
    ``quality``. Pages without such a number have no label."""
    _, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, "([0-9]{1,18})[^0-9/]*/?$", 1)
    numbered = pages.select("page_id", F.when(number != "", number.cast("long")).alias("doc_id"))
    return numbered.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id").select("page_id", "good")
