"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Two tokens of one text are linked where their byte ranges overlap.  Places where tokens of
both sides end cut a text into groups.  How often a pair of ids is linked anywhere tells how
well each link fits.

Counting works outside memory.  Texts are tokenised in runs of bounded size.  A run keeps its
pairs summed and in order of the second side, and its documents as numbers of the
stretches between spaces, in which neither tokenizer's tokens cross a border.  The runs are written
with zstd compression; the pairs are then partitioned by their ids, sorted and merged by
Spark's shuffle, which spills to disk as it needs to.  The order by second side
gives the highest count of each of its ids, and the counts flow back to the runs and their documents.  A pair that
is everywhere has one record per run, never one per link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.columns import quoted
from rxflow.llm.packing import byte_ranks, encoder
from rxflow.llm.words import chunks, numbered, stretches, take_ranges
from rxflow.session import new_work_dir

RUN = 2_500_000


class ByteCoder:
    """Ids of a byte-level tokenizer for stretches."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = encoder(ranks)
        self.widths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each stretch has."""
        # No token crosses from a word to the space after it, so such stretches are one text.
        joins = np.array([part[0] == " " and not part[-1].isspace() for part in parts], bool)
        order = np.argsort(~joins, kind="stable")
        together = [parts[k] for k in order[: joins.sum()]]
        apart = [self.encode(parts[k]) for k in order[joins.sum() :]]
        ids = np.frombuffer(self.encode("".join(together)), "<u4")
        ends = np.cumsum([len(part.encode()) for part in together])
        stops = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        sizes = np.empty(len(parts), np.int64)
        sizes[order] = np.concatenate([np.diff(stops, prepend=0), [len(i) // 4 for i in apart]])
        begins = np.empty(len(parts), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        every = np.concatenate([ids, np.frombuffer(b"".join(apart), "<u4")]).astype(np.int64)
        return take_ranges(every, begins, sizes), sizes


class PieceCoder:
    """Ids of a piece model, whose tokenizer adds the space before a text itself."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces must hold spaces at their start only")
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that start with a space; none where they don't give the text back."""
        found = self.processor.encode([text[1:] for text in texts], num_threads=1)
        return [ids if b"".join([self.bytes[i] for i in ids]) == text.encode() else [] for text, ids in zip(texts, found)]


@dataclass
class Links:
    """Groups and links of some stretches, in order; ``bad`` marks stretches without tokens.

    ``counts`` has the number of first ids, second ids, groups and links of each
    stretch; ``pairs`` are the links as second id << 32 | first id."""

    bad: np.ndarray
    counts: np.ndarray
    groups: list[str]
    pairs: np.ndarray


def link(texts: list[str], first: ByteCoder, second: PieceCoder) -> Links:
    """Tokenise and link stretches."""
    right = second(texts)
    bad = np.array([not ids for ids in right], bool)
    a, sizes = first([text for text, b in zip(texts, bad.tolist()) if not b])
    n_left, n_right = np.zeros(len(texts), np.int64), np.array([len(ids) for ids in right], np.int64)
    n_left[~bad] = sizes
    b = np.array([i for ids in right for i in ids], np.int64)
    end_a = np.cumsum(first.widths[a])
    end_b = np.cumsum(np.array([len(x) for x in second.bytes], np.int64)[b])

    # Every stretch of bytes between two ends belongs to one link.
    ends = np.union1d(end_a, end_b)
    pairs = b[np.searchsorted(end_b, ends)] << 32 | a[np.searchsorted(end_a, ends)]
    both = np.intersect1d(end_a, end_b, assume_unique=True)
    text_a, text_b = np.repeat(np.arange(len(texts)), n_left), np.repeat(np.arange(len(texts)), n_right)
    of_end = text_a[np.searchsorted(end_a, ends)]
    n = len(texts)
    counts = np.stack([n_left, n_right, np.bincount(text_a[np.searchsorted(end_a, both)], minlength=n), np.bincount(of_end, minlength=n)], axis=1)

    # Within a group the first ids come before the second ones.
    group = np.concatenate([2 * np.searchsorted(both, end_a), 2 * np.searchsorted(both, end_b) + 1])
    last = np.concatenate([np.isin(end_a, both, assume_unique=True), np.isin(end_b, both, assume_unique=True)]).tolist()
    ids, close = np.concatenate([a, b]).tolist(), "|" * len(a) + ";" * len(b)
    written = [f"{i}{c if end else ','}" for i, c, end in zip(ids, close, last)]
    order = np.argsort(group, kind="stable").tolist()
    bounds = [0, *np.cumsum(n_left + n_right).tolist()]
    groups = ["".join([written[k] for k in order[x:y]]) for x, y in zip(bounds, bounds[1:])]
    return Links(bad, counts, groups, pairs)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<u4").tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4").astype(np.int64)


def write_runs(rows: DataFrame, key: str, text: str, definition: str, model: bytes, keep_groups: bool) -> DataFrame:
    """Tokenise all texts; one stored row per run.

    ``documents`` has each document's own counts, ``stretches`` the stretches of all documents
    by number, ``links`` the place of every link of the distinct stretches in the
    run's pairs (``second``, ``first``, ``n``)."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((byte_ranks(definition), model))  # two vocabularies, a few MB
    rows = rows.select(quoted(key).alias("key"), quoted(text).alias("text"))
    document = (
        f"struct<key:{rows.schema['key'].dataType.simpleString()},n_a:long,n_b:long,n_groups:long,n_links:long,"
        "groups_sha256:string,groups:string>"
    )
    schema = (
        f"run long, documents array<{document}>, sizes binary, stretches binary, stretch_links binary, links binary,"
        "second array<int>, first array<int>, n array<long>"
    )

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, model = shared.value
        first, second = ByteCoder(ranks), PieceCoder(model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = iter(batch["key"].tolist())
            for texts in chunks(batch["text"], RUN):
                cut = [stretches(" " + t) if t else [] for t in texts]
                sizes = np.array([len(c) for c in cut], np.int64)
                code, distinct = numbered([s for c in cut for s in c])
                found = link(distinct, first, second)
                # A text with one stretch that isn't given back has no tokens at all.
                text_of = np.repeat(np.arange(len(texts)), sizes)
                good = np.bincount(text_of, found.bad[code], len(texts)) == 0
                stay = good[text_of]
                code, text_of, sizes = code[stay], text_of[stay], sizes * good
                counts = np.stack([np.bincount(text_of, c[code], len(texts)) for c in found.counts.T], axis=1).astype(np.int64)
                documents, at = [], 0
                codes = code.tolist()
                for size, own in zip(sizes.tolist(), counts.tolist()):
                    groups = "".join([found.groups[c] for c in codes[at : at + size]])[:-1]
                    at += size
                    digest = sha256(groups.encode()).hexdigest() if size else ""
                    documents.append((next(keys), *own, digest, groups if keep_groups else None))
                times = np.bincount(code, minlength=len(distinct))
                stretch_of = np.repeat(np.arange(len(distinct)), found.counts[:, 3])
                pairs, place = np.unique(found.pairs, return_inverse=True)
                n = np.bincount(place, times[stretch_of], len(pairs)).astype(np.int64)
                yield pd.DataFrame({
                    "run": [number], "documents": [documents], "sizes": [_packed(sizes)], "stretches": [_packed(code)],
                    "stretch_links": [_packed(found.counts[:, 3])], "links": [_packed(place)],
                    "second": [(pairs >> 32).astype(np.int32)], "first": [(pairs & 0xFFFFFFFF).astype(np.int32)], "n": [n],
                })
                number += 1

    path = new_work_dir(spark, "token-runs")
    rows.mapInPandas(runs, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def align(rows: DataFrame, key: str, text: str, definition: str, model: bytes, keep_groups: bool = False) -> DataFrame:
    """How the tokens of two tokenizers fit together in every text, with a space before it.

    ``definition`` is the JSON text of a byte-level tokenizer, whose special tokens count
    as plain text; ``model`` is a piece model.  Returns ``key, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``: tokens of both sides, groups and links; links whose pair is the
    most frequent one of its second id, ties included; and the sum of all links'
    counts in the corpus.  ``groups``, returned with ``keep_groups``, lists ids as
    ``a1,a2|b1;a3|b2,b3``, and the digest is that text's.

    NULL and empty texts, and those that a tokenizer doesn't give back byte by byte,
    have zeros and an empty digest.  Repeated rows count each time.
    """
    runs = write_runs(rows, key, text, definition, model, keep_groups)
    records = runs.select("run", F.posexplode(F.arrays_zip("second", "first", "n")).alias("place", "pair")).select("run", "place", "pair.*")
    # At most one row per pair of ids; a second id has no more partners than there are first ids.
    best = F.max("total").over(Window.partitionBy("second"))
    totals = records.groupBy("second", "first").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == best)
    back = F.array_sort(F.collect_list(F.struct("place", "total", "best")))
    answers = records.join(totals, ["second", "first"]).groupBy("run").agg(back.alias("back"))

    @F.pandas_udf("array<struct<n_best:long,count_sum:long>>")
    def by_document(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in parts:
            result = []
            for sizes, stretch, stretch_links, links, place, total, best in zip(*batch):
                sizes, stretch, stretch_links, links = map(_unpacked, (sizes, stretch, stretch_links, links))
                value = np.zeros((max(int(links.max(initial=-1)) + 1, 1), 2), np.int64)
                if place is not None:
                    value[np.asarray(place, np.int64)] = np.column_stack([np.asarray(best, np.int64), total])
                sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(value[links], axis=0)])
                ends = np.cumsum(stretch_links)
                own = sums[ends] - sums[ends - stretch_links]
                sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(own[stretch], axis=0)])
                ends = np.cumsum(sizes)
                result.append([{"n_best": b, "count_sum": c} for b, c in (sums[ends] - sums[ends - sizes]).tolist()])
            yield pd.Series(result)

    sums = by_document("sizes", "stretches", "stretch_links", "links", "back.place", "back.total", "back.best")
    joined = runs.join(answers, "run", "left").select("documents", sums.alias("sums"))
    one = joined.select(F.explode(F.arrays_zip("documents", "sums")).alias("x")).select("x.documents.*", "x.sums.*")
    return one.select("key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *["groups"] * keep_groups)
