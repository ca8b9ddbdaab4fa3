"""URL filters: given rules first, then a tree of path templates per host.

A rule names a host, with all its subdomains, and the start of a path; the
longest fitting rule decides.  URLs that no rule fits are judged by their
path template.  Templates start from the path with its numbers and hexadecimal
names as wildcards.  Going down each host's tree, sibling branches whose share
of blocked URLs does not differ from their siblings' by more than chance are
merged into a wildcard.  A template is rejected when the smoothed share of
blocked URLs among its judged ones reaches a threshold.

All steps are built-in functions over one row per host and template.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.columns import add_fields, quoted
from rxflow.session import checkpoint_root

ANY = "*"


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # "block" or "allow"
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a NULL URL or one without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict."""

    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    def found(rule: UrlRule) -> Column:
        return F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))

    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    shortest_first = sorted(rules, key=lambda r: (len(r.text), r.text))
    return reduce(lambda otherwise, rule: F.when(fits(rule), found(rule)).otherwise(otherwise), shortest_first, nothing)


def first_template(path: Column) -> Column:
    """The path's segments, with numbers and long hexadecimal names as wildcards."""
    general = F.regexp_replace(path, r"(?<=[/._-])[0-9a-f]{8,}(?=[/._-]|$)|[0-9]+", ANY)
    return F.filter(F.split(general, "/"), lambda s: s != "")


def merged_templates(counts: DataFrame, chance: float = 1.96) -> DataFrame:
    """Add ``template``: ``first`` with similar sibling branches merged.

    ``counts`` has ``host``, ``first`` (segments), ``n`` URLs, ``blocked`` and
    ``judged`` ones.  A branch keeps its name when its share of blocked URLs
    differs from that of its siblings by more than ``chance`` standard errors.
    Where a branch has no siblings, all segments up to the next fork are taken at
    once, so the loop runs once per fork along a path, however deep it is.
    """
    tree = counts.withColumn("template", F.array().cast("array<string>")).checkpoint()
    while not tree.where(F.size("template") < F.size("first")).isEmpty():
        # What all paths of a branch share is what its least and its greatest one share.
        rest = tree.withColumn("rest", F.slice("first", F.size("template") + 1, F.greatest(F.size("first"), F.lit(1))))
        ends = rest.groupBy("host", "template").agg(F.min("rest").alias("low"), F.max("rest").alias("high"))
        fork = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False).cast("int") - 1
        shared = ends.select("host", "template", F.when(fork >= 0, F.slice("low", F.lit(1), fork)).otherwise(F.col("low")).alias("shared"))
        tree = rest.join(shared, ["host", "template"]).withColumn("template", F.concat("template", "shared")).drop("rest", "shared")

        here = F.get("first", F.size("template"))
        branch = tree.groupBy("host", "template", here.alias("segment")).agg(F.sum("n").alias("n"), F.sum("blocked").alias("b"))
        parent = branch.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
        others, share = F.col("all_n") - F.col("n"), F.col("all_b") / F.col("all_n")
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / others))
        apart = F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / others)
        name = F.when((others == 0) | (apart > chance * error), F.col("segment")).otherwise(ANY)
        named = branch.where(F.col("segment").isNotNull()).join(parent, ["host", "template"]).select(
            "host", "template", "segment", name.alias("name")
        )
        tree = (
            tree.withColumn("segment", here)
            .join(named, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("name").isNull(), F.col("template")).otherwise(F.array_append("template", F.col("name"))))
            .drop("segment", "name")
            .checkpoint()
        )
    return tree


def judge(rows: DataFrame, url: str, rules: list[UrlRule], threshold: float = 0.5, prior: float = 0.1, strength: float = 2.0, fewest: int = 4) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (text of the deciding rule or NULL),
    ``verdict`` (``block`` or ``allow``) and ``template``.

    The URLs that rules decide are the labels.  A template's purity is its
    share of blocked labels, with ``strength`` labels at rate ``prior`` added;
    a template without labels is allowed.  So is a merged one with less than
    ``fewest`` labels: among three URLs, even a blocked branch and a clean one don't
    differ by more than chance.  NULL URLs have an empty host and path.
    """
    checkpoint_root(rows.sparkSession)
    host, path = host_of(quoted(url)), path_of(quoted(url))
    parts = F.struct(host.alias("h"), path.alias("p"), first_template(path).alias("first"), fitting_rule(host, path, rules).alias("rule"))
    counts = (
        rows.select(parts.alias("u"))
        .select("u.*")
        .groupBy(F.col("h").alias("host"), "first")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("rule.verdict") == "block").alias("blocked"),
            F.count("rule").alias("judged"),
        )
    )
    tree = merged_templates(counts)
    purity = (F.sum("blocked") + prior * strength) / (F.sum("judged") + strength)
    enough = (F.sum("judged") >= fewest) | ~F.max(F.col("template") != F.col("first"))
    verdicts = tree.groupBy("host", "template").agg(F.when((purity >= threshold) & enough, "block").otherwise("allow").alias("_by_template"))
    verdicts = tree.join(verdicts, ["host", "template"]).select(
        F.col("host").alias("_host"), F.col("first").alias("_first"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("_template"), "_by_template"
    )
    joined = rows.withColumn("_u", parts).join(verdicts, (F.col("_u.h") == F.col("_host")) & (F.col("_u.first") == F.col("_first")), "left")
    result = F.struct(
        F.col("_u.h").alias("host"),
        F.col("_u.p").alias("path"),
        F.col("_u.rule.rule").alias("rule"),
        F.coalesce("_u.rule.verdict", "_by_template").alias("verdict"),
        F.col("_template").alias("template"),
    )
    return add_fields(joined, result, ["host", "path", "rule", "verdict", "template"]).drop("_u", "_host", "_first", "_template", "_by_template")
