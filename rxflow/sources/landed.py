"""Landed extract documents: parsing, per-month outcomes and schema drift.

Each landed document is one HTTP response body holding
``{"success": ..., "result": {"result": {"records": [...]}}}``.  Values must
reach bronze as the exact text the extract carried: a number such as
``12345678.50`` must stay that text, while Spark's JSON readers re-render
numbers through a double (``1.23456785E7``).  So one small Python step,
vectorised through Arrow, classifies the body and re-serialises its records with
every value as a JSON string (numbers keep their source text, booleans become
'true'/'false', nested values their JSON text).  Everything after that -
unpacking with ``from_json``, exploding records with their positions, projecting
the 26 source fields - is built-in Spark.

A body may be far larger than what a task should hold.  It is cut into short
pieces before it reaches Python, read there one record at a time, and leaves in
blocks of records, so memory doesn't grow with the length of a document.
"""

from __future__ import annotations

import codecs
import itertools
import json
import re
import sys
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.functions import month_of_key
from rxflow.schemas import RESOURCE_PREFIX, SOURCE_FIELDS
from rxflow.session import checkpoint_root

OK, MALFORMED, UNSUCCESSFUL, EMPTY, NOT_FOUND = "ok", "malformed", "unsuccessful", "empty", "not_found"

EXPECTED_KEYS = [name.upper() for name in SOURCE_FIELDS]

# Ship this module's functions to Python workers by value, so a worker needs
# only pandas and the standard library, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 11  # of a body, as handed to Python; Spark hands over thousands of pieces at once
BLOCK_CHARS = 1 << 20  # of the records in one parsed row
HELD_BYTES = 1 << 24  # of a document's records in memory; more wait in a temporary file

# Layout of parsed documents as classified_documents returns them: one row per
# block of a document's records, the first with first_pos 0.
CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("chunk_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("n_records", T.IntegerType(), True),
        T.StructField("first_pos", T.IntegerType(), True),
        T.StructField("records", T.ArrayType(T.MapType(T.StringType(), T.StringType())), True),
    ]
)

_DOCUMENT = ["doc_id", "resource_id", "chunk_no", "landed_at"]
_FOUND = [
    T.StructField("status", T.StringType(), True),
    T.StructField("n_records", T.IntegerType(), True),
    T.StructField("first_pos", T.IntegerType(), True),
    T.StructField("records", T.StringType(), True),
]


# Half of a surrogate pair is valid JSON, but no character.
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _reject_constant(name):
    raise ValueError(f"{name} is not valid JSON")


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if value is True:
        return "true"
    if value is False:
        return "false"
    return json.dumps(value, separators=(",", ":"))


_SPACE = re.compile(r"[ \t\n\r]*")


class _JsonText:
    """A JSON text that comes in pieces and is read one value at a time."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces, self.text, self.at, self.ended = iter(pieces), "", 0, False
        # Numbers are kept as their source text.
        self.decoder = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_reject_constant)

    def _more(self) -> None:
        """At least double the unread text, so that a long value is not tried too often."""
        held, wanted = [self.text[self.at :]], max(1, len(self.text) - self.at)
        while wanted > 0 and not self.ended:
            piece = next(self.pieces, None)
            self.ended = piece is None
            held.append(piece or "")
            wanted -= len(held[-1])
        self.text, self.at = "".join(held), 0

    def peek(self) -> str:
        """The next character that is not a space, '' at the end."""
        while True:
            self.at = _SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at : self.at + 1]
            self._more()

    def take(self, expected: str) -> None:
        if self.peek() != expected:
            raise ValueError(f"{expected} expected")
        self.at += 1

    def value(self):
        self.peek()
        while True:
            try:
                found, end = self.decoder.raw_decode(self.text, self.at)
                # A number may go on in the next piece.
                if self.ended or end + 4 <= len(self.text):
                    self.at = end
                    return found
            except json.JSONDecodeError as err:
                cut_off = err.msg.startswith("Unterminated string") or err.pos + 16 > len(self.text)
                if self.ended or not cut_off:
                    raise
            self._more()

    def members(self) -> Iterator[str]:
        """The keys of an object; the caller reads the value after each."""
        self.take("{")
        more = self.peek() != "}"
        while more:
            if self.peek() != '"':
                raise ValueError("key expected")
            key = self.value()
            self.take(":")
            yield key
            if more := self.peek() == ",":
                self.take(",")
        self.take("}")

    def elements(self) -> Iterator:
        self.take("[")
        more = self.peek() != "]"
        while more:
            yield self.value()
            if more := self.peek() == ",":
                self.take(",")
        self.take("]")


class _Blocks:
    """The records of one document as JSON arrays of bounded length, one per line."""

    def __init__(self, file):
        self.file = file
        self.clear()

    def clear(self) -> None:
        self.file.seek(0)
        self.file.truncate()
        self.count, self.block, self.chars = 0, [], 0

    def add(self, record) -> None:
        fields = {key: _as_text(value) for key, value in (record.items() if isinstance(record, dict) else [])}
        self.block.append(json.dumps(fields, ensure_ascii=False, separators=(",", ":")))
        self.count += 1
        self.chars += len(self.block[-1])
        if self.chars >= BLOCK_CHARS:
            self._store()

    def _store(self) -> None:
        text = _HALF_PAIR.sub("\ufffd", ",".join(self.block))
        self.file.write(f"{self.count - len(self.block)} [{text}]\n".encode())
        self.block, self.chars = [], 0

    def read(self) -> Iterator[tuple[int, str]]:
        """Position of the first record and JSON text of each block."""
        if self.block:
            self._store()
        self.file.seek(0)
        for line in self.file:
            first, text = line.decode().rstrip("\n").split(" ", 1)
            yield int(first), text


def _keep_records(text: _JsonText, path: list[str], blocks: _Blocks) -> None:
    """Read a value and keep the records found at ``path`` in it; of equal keys, the last counts."""
    blocks.clear()
    if path and text.peek() == "{":
        for key in text.members():
            if key == path[0]:
                _keep_records(text, path[1:], blocks)
            else:
                text.value()
    elif not path and text.peek() == "[":
        for record in text.elements():
            blocks.add(record)
    else:
        text.value()


def _classify(pieces: Iterable[str], blocks: _Blocks) -> str:
    """Status of a body that comes in pieces; ``blocks`` gets its records."""
    text, success = _JsonText(pieces), None
    try:
        if text.peek() != "{":
            text.value()
        else:
            for key in text.members():
                if key == "success":
                    success = text.value()
                elif key == "result":
                    _keep_records(text, ["result", "records"], blocks)
                else:
                    text.value()
        if text.peek():
            return MALFORMED
    except (ValueError, RecursionError):
        return MALFORMED
    if success is not True:
        return UNSUCCESSFUL
    return OK if blocks.count else EMPTY


def classify_pieces(pieces: Iterable[str]) -> Iterator[tuple[str, int, int, str | None]]:
    """(status, number of records, position of the first one here, records as a
    JSON array of string-valued objects) for each block of a body's records; one
    row without records for a body that has none to use."""
    with tempfile.SpooledTemporaryFile(HELD_BYTES) as file:
        blocks = _Blocks(file)
        status = _classify(pieces, blocks)
        if status != OK:
            yield status, 0, 0, None
            return
        for first, records in blocks.read():
            yield status, blocks.count, first, records


def classify_body(body: str | None) -> tuple[str, str | None]:
    """(status, records as a JSON array of string-valued objects) of a whole body."""
    found = list(classify_pieces([body or ""]))
    status = found[0][0]
    return status, "[" + ",".join(records[1:-1] for *_, records in found) + "]" if status == OK else None


def _classify_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parsed rows of documents whose pieces follow each other."""
    number = 0

    def document(row: tuple[pa.RecordBatch, int]) -> int:
        nonlocal number
        batch, i = row
        number += not batch.column("at")[i].as_py()  # a document's first piece is at 0, or NULL without a body
        return number

    rows = ((batch, i) for batch in batches for i in range(batch.num_rows))
    for _, pieces in itertools.groupby(rows, document):
        batch, i = next(pieces)
        keys = [batch.column(name).slice(i, 1) for name in _DOCUMENT]
        body = (b.column("piece")[j].as_py() or b"" for b, j in itertools.chain([(batch, i)], pieces))
        for status, n, first, records in classify_pieces(codecs.iterdecode(body, "utf-8", "replace")):
            found = [pa.array([status]), pa.array([n], pa.int32()), pa.array([first], pa.int32()), pa.array([records], pa.string())]
            yield pa.RecordBatch.from_arrays(keys + found, [*_DOCUMENT, *[field.name for field in _FOUND]])


def _in_pieces(docs: DataFrame) -> DataFrame:
    """Documents with their bodies cut into short pieces, in order."""
    bodies = docs.select(*_DOCUMENT, F.col("body").cast("binary").alias("body"))
    starts = F.sequence(F.lit(0), F.length("body"), F.lit(PIECE_BYTES))
    placed = bodies.select("*", F.explode_outer(starts).alias("at"))
    return placed.select(*_DOCUMENT, "at", F.substring("body", F.col("at") + 1, F.lit(PIECE_BYTES)).alias("piece"))


def resource_month(resource_id) -> F.Column:
    """First day of the month a resource id ``RXM_yyyyMM`` names."""
    rid = F.col(resource_id) if isinstance(resource_id, str) else resource_id
    return month_of_key(F.regexp_extract(rid, rf"^{RESOURCE_PREFIX}([0-9]{{6}})$", 1))


def resource_id_of(month) -> F.Column:
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit(RESOURCE_PREFIX), F.date_format(m, "yyyyMM"))


def classified_documents(docs: DataFrame, materialise: bool = False) -> DataFrame:
    """Documents with ``month``, ``status`` and ``records`` (array of maps).

    A document with many records takes several rows, each with a block of them and
    the position of its first one; ``n_records`` counts those of the document.

    ``materialise=True`` checkpoints the parsed documents to the shared
    checkpoint folder, for callers that read them more than once: each body
    is then parsed once, and a lost executor does not repeat the parsing.
    """
    pieces = _in_pieces(docs)
    schema = T.StructType([*pieces.select(*_DOCUMENT).schema, *_FOUND])
    # The blocks of a large document go to many tasks.
    parsed = pieces.mapInArrow(_classify_documents, schema).repartition("doc_id", "first_pos")
    result = parsed.select(
        *_DOCUMENT,
        resource_month("resource_id").alias("month"),
        "status",
        "n_records",
        "first_pos",
        F.from_json("records", T.ArrayType(T.MapType(T.StringType(), T.StringType()))).alias("records"),
    )
    if materialise:
        checkpoint_root(docs.sparkSession)
        result = result.checkpoint()
    return result


def exploded_records(classified: DataFrame) -> DataFrame:
    """One row per record of usable documents: doc, month, ``pos`` and ``record``."""
    records = classified.where(F.col("status") == OK).select(
        *_DOCUMENT, "month", "first_pos", F.posexplode("records").alias("place", "record")
    )
    return records.select(*_DOCUMENT, "month", (F.col("first_pos") + F.col("place")).alias("pos"), "record")


def record_fields(record: str = "record") -> list[F.Column]:
    """The 26 source columns from a record map, matched by upper-case key."""
    return [F.col(record)[name.upper()].alias(name) for name in SOURCE_FIELDS]


def parse_landed_records(docs: DataFrame) -> DataFrame:
    """One string row per record of each usable document, and one marker row
    (NULL ``pos`` and fields) per malformed, unsuccessful or empty document."""
    classified = classified_documents(docs, materialise=True)
    records = exploded_records(classified).select(
        "doc_id", "month", F.lit(OK).alias("status"), F.col("pos").cast("int").alias("pos"), *record_fields()
    )
    markers = classified.where(F.col("status") != OK).select(
        "doc_id",
        "month",
        "status",
        F.lit(None).cast("int").alias("pos"),
        *[F.lit(None).cast("string").alias(c) for c in SOURCE_FIELDS],
    )
    return records.unionByName(markers)


def schema_drift_report(docs: DataFrame) -> DataFrame:
    """Per month, record keys outside the 26 source fields ('extra') and
    source fields absent from records ('missing'), with record counts."""
    records = exploded_records(classified_documents(docs)).select(
        "month", F.map_keys("record").alias("keys")
    )
    expected = F.array(*[F.lit(k) for k in EXPECTED_KEYS])
    extra = records.select(
        "month", F.explode(F.array_except("keys", expected)).alias("key_name"), F.lit("extra").alias("kind")
    )
    missing = records.select(
        "month", F.explode(F.array_except(expected, "keys")).alias("key_name"), F.lit("missing").alias("kind")
    )
    return (
        extra.unionByName(missing)
        .groupBy("month", "key_name", "kind")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def month_outcomes(docs: DataFrame, months: DataFrame) -> DataFrame:
    """Outcome and record count of each month in ``months`` from raw documents."""
    return outcomes_of(classified_documents(docs), months)


def outcomes_of(classified: DataFrame, months: DataFrame) -> DataFrame:
    """Outcome and record count of each month in ``months`` (column ``month``).

    'not_found' without documents; else 'malformed' when any document is not
    valid JSON; else 'unsuccessful' when any lacks success true; else 'empty'
    when the documents hold no records; else 'ok'.  Only one row per block of
    records reaches this aggregation.
    """
    classified = classified.select(
        "month",
        "status",
        F.when(F.col("status") == OK, F.size("records")).otherwise(0).cast("bigint").alias("n"),
    )
    per_month = classified.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.max((F.col("status") == MALFORMED).cast("int")).alias("any_malformed"),
        F.max((F.col("status") == UNSUCCESSFUL).cast("int")).alias("any_unsuccessful"),
        F.sum("n").alias("n_records"),
    )
    joined = months.join(per_month, "month", "left")
    outcome = (
        F.when(F.col("n_docs").isNull(), NOT_FOUND)
        .when(F.col("any_malformed") == 1, MALFORMED)
        .when(F.col("any_unsuccessful") == 1, UNSUCCESSFUL)
        .when(F.col("n_records") == 0, EMPTY)
        .otherwise(OK)
    )
    return joined.select("month", outcome.alias("outcome"), F.coalesce("n_records", F.lit(0)).alias("n_records"))


def cap_records_per_month(docs: DataFrame, row_cap: int = 30000) -> DataFrame:
    """The first ``row_cap`` records of each month, ordered by chunk, document
    and position, with their 1-based place ``seq``.

    Records are never sorted as a whole: a window over documents (one row
    each) gives every document its offset within the month, and a record's
    place is its document's offset plus its position.  The document offsets
    are one row per document, so broadcasting them is bounded by the number
    of landed documents, not by records.
    """
    classified = classified_documents(docs, materialise=True)
    sizes = classified.where((F.col("status") == OK) & (F.col("first_pos") == 0)).select(
        "doc_id", "month", "chunk_no", F.col("n_records").cast("bigint").alias("n")
    )
    w = Window.partitionBy("month").orderBy("chunk_no", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select("doc_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")).where(
        F.col("offset") < row_cap
    )
    records = exploded_records(classified).select("month", "doc_id", F.col("pos").cast("int").alias("pos"))
    placed = records.join(F.broadcast(offsets), "doc_id").withColumn(
        "seq", F.col("offset") + F.col("pos") + 1
    )
    return placed.where(F.col("seq") <= row_cap).select("month", "doc_id", "pos", "seq")
