"""Secret scans over an incremental ledger of text versions.

Every text version is addressed by the SHA-256 of its content.  The ledger
holds one row per content and rule version already scanned, with the spans
found.  A scan reads only contents the ledger lacks under the current rules,
appends what it finds, and joins the findings back to every row that carries
that content.  A rerun, or a new row with a known text, scans nothing.

Spans are in characters (code points), end exclusive.  All steps are built-in
functions.  The ledger grows by one new folder per scan, written through
Spark's commit protocol.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rxflow.llm.columns import add_fields, quoted


@dataclass(frozen=True)
class Rule:
    """``pattern`` has one group around the whole match and may have one
    around the secret itself; shorter secrets than ``shortest`` are dropped.
    ``hint`` is a cheap pattern that every text with a match contains."""

    kind: str
    pattern: str
    shortest: int = 0
    value_group: int = 1
    hint: str | None = None


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_VALUE = r"[A-Za-z0-9+/_.=-]+"
RULES_VERSION = "3"
RULES = (
    Rule("assign", rf"""({_NAMES}["']?\x20*[:=]\x20*["']?({_VALUE}))""", 6, 2, _NAMES),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)"),
    Rule("private_key", r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)"),
)
SPAN = "struct<start:int,kind_order:int,kind:string,end:int>"


def rule_spans(text: Column, order: int, rule: Rule) -> Column:
    """Spans of one rule's leftmost non-overlapping matches, in order.

    The text between two matches comes from a split by the same pattern, so
    the running length of both gives every match's place.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
    between = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(between, 1, F.size(whole)).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.length(piece["whole"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = F.length(piece["value"]) >= rule.shortest
        spans = F.when(long_enough, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(pieces, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.hint or rule.pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def all_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of all rules by start, then by the rules' order."""
    return F.array_sort(F.flatten(F.array(*[rule_spans(text, i, rule) for i, rule in enumerate(rules)])))


def _read_ledger(like: DataFrame, path: str) -> DataFrame:
    schema = f"content string, spans array<{SPAN}>, rules string"
    try:
        return like.sparkSession.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return like.sparkSession.createDataFrame([], schema)


def scan(rows: DataFrame, text: str, ledger: str, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """Add ``content`` (the text's SHA-256) and ``spans`` to every row.

    ``ledger`` is a folder that all executors reach; it is created by the first
    scan and extended by later ones.  A NULL text counts as empty.  Change
    ``version`` whenever ``rules`` change.
    """
    whole = F.coalesce(quoted(text), F.lit(""))
    content = F.sha2(whole, 256)
    known = _read_ledger(rows, ledger).where(F.col("rules") == version)
    versions = rows.select(content.alias("content"), whole.alias("text"))
    # One copy of each content leaves a task, however many rows carry it.
    unseen = versions.dropDuplicates(["content"]).join(known.select("content"), "content", "left_anti")
    findings = unseen.select("content", all_spans(F.col("text"), rules).alias("spans"), F.lit(version).alias("rules"))
    findings.write.mode("append").parquet(ledger)

    # Contents without a finding need no join: most of the ledger.
    found = _read_ledger(rows, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    found = found.dropDuplicates(["content"]).select(F.col("content").alias("_content"), F.col("spans").alias("_spans"))
    addressed = add_fields(rows, F.struct(content.alias("content")), ["content"])
    joined = addressed.join(found, F.col("content") == F.col("_content"), "left")
    spans = F.coalesce("_spans", F.array().cast(f"array<{SPAN}>"))
    return add_fields(joined.drop("_content"), F.struct(spans.alias("spans")), ["spans"]).drop("_spans")


def mask(text: Column, spans: Column, cover: str = "[secret]") -> Column:
    """The text with every span, overlaps merged, replaced by ``cover``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.lit(cover))).otherwise(done["out"]).alias("out"),
        )

    rest = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
