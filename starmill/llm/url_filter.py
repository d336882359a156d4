"""URL filtering by rules and, where no rule fits, by path templates.

The pages that rules decide serve as labelled examples. Per host, the segments
of the paths form a tree, which grows wherever labelled pages below a branch
disagree. Of the values that a segment takes there, those whose pages are
blocked significantly more or less often than the branch's stand alone, and all
others, such as page numbers and titles, are alike and become one wildcard.
Each template's share of blocked pages is smoothed towards that of the branch
above, and templates with a high share are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.transforms import small_side

# Weight of the share above, in labelled pages.
SMOOTHING = 10.0
# Standard errors by which a value's pages must differ from all of the branch's.
DIFFERENT = 2.0
REJECT = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is NULL or
    has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(part(r"(?s)^.*?://([^/?#]*)"), ascii_uppercase, ascii_lowercase),
            part(r"(?s)^.*?://[^/?#]*([^?#]*)"))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the ``rules`` that fits, or NULL. A rule like
    ``example.org/shop/`` fits its host and all subdomains where the path
    starts with the rule's path."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def _shares(rows: DataFrame) -> DataFrame:
    """``node, purity, mixed``: the smoothed share of blocked pages of each branch,
    and whether its labelled pages disagree."""
    bad, known = F.coalesce(F.sum("blocked"), F.lit(0)), F.count("blocked")
    return rows.groupBy("node").agg(
        ((bad + SMOOTHING * F.max("above")) / (known + SMOOTHING)).alias("purity"),
        ((bad > 0) & (bad < known)).alias("mixed"))


def _standing_alone(rows: DataFrame) -> DataFrame:
    """``node, segment, literal`` for the values of ``segment`` that keep their
    name: those that differ from their branch, and a branch's only one."""
    values = (rows.groupBy("node", "segment")
              .agg(F.max("purity").alias("p"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("known")))
    # The 1 keeps a few labelled pages from making a difference.
    error = F.sqrt(F.col("known") * F.col("p") * (1 - F.col("p")) + 1)
    different = values.where(F.abs(F.col("bad") - F.col("known") * F.col("p")) > DIFFERENT * error).select("node", "segment")
    only = (values.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.first("segment").alias("segment"))
            .where("n = 1").select("node", "segment"))
    return different.unionByName(only).distinct().withColumn("literal", F.col("segment"))


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``purity`` to pages with ``host``, ``path`` and
    ``blocked`` (1, 0, or NULL if no rule fits).

    The tree is as deep as labelled pages below a branch disagree and paths go
    on. A page belongs to the last branch on its path.
    """
    bad, known = pages.agg(F.sum("blocked"), F.count("blocked")).first()
    columns, level, done = pages.columns, 0, []
    rows = pages.withColumns({"node": F.col("host"), "above": F.lit((bad or 0) / known if known else 0.0),
                              "segments": F.split(F.substring("path", 2, 1 << 30), "/")})
    while True:
        rows = rows.join(small_side(_shares(rows).checkpoint()), "node").withColumn("segment", F.get("segments", F.lit(level)))
        goes_on = F.col("mixed") & F.col("segment").isNotNull()
        done.append(rows.where(~goes_on).select(*columns, F.col("node").alias("template"), "purity"))
        rows = rows.where(goes_on).checkpoint()
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        name = F.concat("node", F.lit("/"), F.coalesce("literal", F.lit("*")))
        rows = (rows.join(small_side(_standing_alone(rows).checkpoint()), ["node", "segment"], "left")
                .select(*columns, name.alias("node"), F.col("purity").alias("above"), "segments"))
        level += 1


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of
    ``pages`` (``page_id, url``). The verdict is that of the longest fitting
    rule, or else of the page's template: ``block`` if its smoothed share of
    blocked pages is at least a half, ``allow`` if not. Rows are judged one by
    one, so rows that repeat an id, or have none, each have a verdict. Of two
    rules of equal length the first in text order counts. A NULL or malformed
    URL has an empty host and path, and a template as any other."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block)).cast("int"))
    judged = with_templates(parts.withColumn("rule", rule).withColumn("blocked", blocked).checkpoint())
    bad = F.coalesce(F.col("blocked") == 1, F.col("purity") >= REJECT)
    return judged.select("page_id", "host", "path", "rule", F.when(bad, "block").otherwise("allow").alias("verdict"), "template")
