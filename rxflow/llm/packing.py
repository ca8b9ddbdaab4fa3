"""Packing tokenised documents into fixed-length sequences by bin completion.

A document becomes its token ids and an end mark; only documents longer than a
sequence are cut.  Since a piece's length is a whole number up to the capacity,
the pieces of any corpus reduce to a short table of counts by length.  Branch and bound
runs on that table: around the largest piece left it enumerates the fillings
that no other filling dominates, takes each as often as the counts allow, and
gives up a branch once its waste rules out fewer sequences than the best
solution so far, which starts as the best-fit one.  The result is a list of
patterns, and every piece finds its pattern by its number among the pieces of
its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import quoted
from rxflow.session import new_work_dir

CAPACITY = 2048
END = 0
SLICES = 256
WORDS = 1 << 16  # most words that an encoder learns from a sample
MANY_CHARS = 4_000_000
PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"


# How byte-level vocabularies split a text before merging.  Of several white-space
# characters in a row, the last belongs to the word after them; the rest is cut
# off first, since a look-ahead for it in this pattern slows every text down.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WORD = re.compile(r" ?[^\W\d_]+")
_TWO_SPACES = re.compile(_SPACE + "{2}")
_SPACES = re.compile(rf"({_SPACE}{{2,}}\Z|{_SPACE}+(?={_SPACE}))")


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The merge ranks of a byte-level tokenizer's JSON definition.

    Such a vocabulary writes each byte as one character: printable Latin-1
    characters as themselves, the others as the characters from U+0100 on.
    """
    model = json.loads(definition)["model"]
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary must be numbered in the order of its merges")
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(value.__getitem__, word)): i for word, i in vocabulary.items() if all(c in value for c in word)}


def added_tokens(definition: str) -> dict[str, int]:
    """Ids of the tokens that a definition adds to its vocabulary, by their text."""
    added = json.loads(definition).get("added_tokens") or []
    if any(token.get(option) for token in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens must stand for their own text alone, wherever it occurs")
    return {token["content"]: token["id"] for token in added}


def encoder(ranks: dict[bytes, int], added: dict[str, int] | None = None, sample: Iterable[str] = ()) -> Callable[[str], bytes]:
    """Encode a text as little-endian 32-bit token ids.  ``added`` tokens are cut
    out first, the longest where several start; what is between them is encoded
    as texts of their own.

    Words that repeat in ``sample`` are merged once, here.  Each joins the vocabulary under a
    number that stands for its ids.  Such numbers come after all others, so a word is put
    together only where no merge is left, and the ids stay the same.
    """
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    single = {name: i.to_bytes(4, "little") for name, i in (added or {}).items()}
    names = re.compile("(" + "|".join(map(re.escape, sorted(single, key=len, reverse=True))) + ")")

    counts = Counter(word for text in sample for word in _WORD.findall(text))
    words = [word for word, n in counts.most_common(WORDS) if n > 1 and word.encode() not in ranks]
    if words:
        first = max(ranks.values()) + 1
        merged = [[i] for i in range(first)] + [encoding.encode_ordinary(word) for word in words]
        ids, sizes = np.array([i for word in merged for i in word], "<u4"), np.array([len(word) for word in merged])
        starts = np.cumsum(sizes) - sizes
        more = {word.encode(): first + k for k, word in enumerate(words)}
        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks | more, special_tokens={})

    def ordinary(text: str) -> bytes:
        parts = _SPACES.split(text) if _TWO_SPACES.search(text) else [text]
        found = np.array([i for part in parts for i in encoding.encode_ordinary(part)], "<u4")
        if words and len(found):
            n = sizes[found]
            ends = np.cumsum(n)
            found = ids[np.arange(ends[-1]) + np.repeat(starts[found] - ends + n, n)]
        return found.tobytes()

    def encode(text: str) -> bytes:
        if not any(name in text for name in single):
            return ordinary(text)
        return b"".join([single[part] if k % 2 else ordinary(part) for k, part in enumerate(names.split(text))])

    return encode


def cut(ids: bytes, capacity: int, keep_ids: bool) -> list[dict]:
    """Pieces of a document with its end mark; only the first may be shorter
    than the capacity when there are several."""
    ids += END.to_bytes(4, "little")
    n = len(ids) // 4
    first = (n - 1) % capacity + 1
    bounds = [0, *range(first, n + 1, capacity)]
    return [
        {
            "piece": k, "start": a, "length": b - a,
            "ids_crc32": zlib.crc32(ids[4 * a : 4 * b]), "ids": ids[4 * a : 4 * b] if keep_ids else None,
        }
        for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]


def tokenized_pieces(rows: DataFrame, key: str, text: str, definition: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """``key, piece, start, length, ids_crc32, ids`` of every document."""
    shared = rows.sparkSession.sparkContext.broadcast((byte_ranks(definition), added_tokens(definition)))  # one vocabulary, a few MB

    @pandas_udf(PIECE)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = None
        for batch in batches:
            if encode is None:
                # A few texts pay for learning their words only when many follow.
                many = batch.str.len().sum() >= MANY_CHARS
                encode = encoder(*shared.value, sample=batch[::10].dropna() if many else ())
            yield pd.Series([cut(encode(text or ""), capacity, keep_ids) for text in batch])

    return rows.select(quoted(key).alias("key"), pieces(quoted(text)).alias("_p")).select("key", F.inline("_p"))


class _Bins:
    """Counts of pieces by length, and the search for fillings."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.capacity = capacity

    def largest(self, most: int) -> int:
        """The largest length up to ``most`` that is left; 0 if none is."""
        found = np.flatnonzero(self.left[1 : most + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def fillings(self, room: int, width: int = 4, steps: int = 300) -> list[tuple[int, tuple[int, ...]]]:
        """Undominated fillings of ``room`` with their waste, least waste first.

        Only fillings that no further piece fits into are built, from large pieces to small:
        where one piece fills the room, sets of smaller ones with that sum are
        dominated and not tried.
        """
        found: list[tuple[int, tuple[int, ...]]] = []
        todo = [(room, room, ())]
        while todo and steps:
            rest, most, chosen = todo.pop()
            size = self.largest(min(rest, most))
            while size and chosen.count(size) >= self.left[size]:
                size = self.largest(size - 1)
            steps -= 1
            if not size:
                if self.largest(rest) == 0 or all(chosen.count(s) >= self.left[s] for s in np.flatnonzero(self.left[: rest + 1])):
                    found.append((rest, chosen))
                continue
            if size == rest:
                found.append((0, (*chosen, size)))
                if not chosen or sum(waste == 0 for waste, _ in found) >= width:
                    break
                continue
            todo.append((rest, size - 1, chosen))  # without this length
            todo.append((rest - size, size, (*chosen, size)))
        # A filling of very many pieces can take more steps than there are.
        return sorted(found or [self.best_fit(room)], key=lambda f: (f[0], len(f[1])))[:width]

    def best_fit(self, room: int) -> tuple[int, tuple[int, ...]]:
        chosen: list[int] = []
        size = self.largest(room)
        while size:
            if chosen.count(size) < self.left[size]:
                chosen.append(size)
                room -= size
                size = self.largest(min(room, size))
            else:
                size = self.largest(size - 1)
        return room, tuple(chosen)

    def put(self, filling: tuple[int, ...], times: int) -> None:
        np.subtract.at(self.left, list(filling), times)

    def times(self, filling: tuple[int, ...]) -> int:
        return min(int(self.left[s]) // filling.count(s) for s in set(filling))


Patterns = list[tuple[tuple[int, ...], int]]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, branches: int = 2_000) -> Patterns:
    """Patterns (lengths of a sequence's pieces, number of such sequences).

    ``branches`` bounds the search effort, never the pieces: every piece is in
    a pattern, and the best solution found is returned.  It counts from the
    first complete solution on, which takes the filling of least waste each
    time, and grows by the number of patterns that a further one needs.
    """
    counts = {s: n for s, n in counts.items() if n}
    total = sum(s * n for s, n in counts.items())
    fewest = -(-total // capacity)

    bins, best = _Bins(counts, capacity), []
    while size := bins.largest(capacity):
        bins.put((size,), 1)
        filling = (size, *bins.best_fit(capacity - size)[1])
        bins.put((size,), -1)
        best.append((filling, bins.times(filling)))
        bins.put(*best[-1])
    best_count = sum(n for _, n in best)

    bins, path, waste = _Bins(counts, capacity), [], 0

    def choices():
        size = bins.largest(capacity)
        bins.put((size,), 1)
        found = bins.fillings(capacity - size)
        bins.put((size,), -1)
        return iter([(w, (size, *f)) for w, f in found])

    open_, complete = [choices()] if counts else [], False
    while open_ and best_count > fewest and branches:
        # A solution with one sequence less can't waste more than this.
        most = (best_count - 1) * capacity - total
        choice = None if complete and waste > most else next(open_[-1], None)
        if choice is None:
            open_.pop()
            if path:
                w, filling, n = path.pop()
                bins.put(filling, -n)
                waste -= w * n
            continue
        branches -= complete
        w, filling = choice
        n = bins.times(filling)
        if complete and waste + w * n > most:
            n = (most - waste) // w
            if n <= 0:
                continue
        bins.put(filling, n)
        path.append((w, filling, n))
        waste += w * n
        if bins.largest(capacity):
            open_.append(choices())
            continue
        found = sum(k for *_, k in path)
        if found < best_count:
            best, best_count = [(f, k) for _, f, k in path], found
        if not complete:
            complete, branches = True, branches + len(path)
        w, filling, n = path.pop()
        bins.put(filling, -n)
        waste -= w * n
    return best


class Places:
    """Where the k-th piece of a length goes, for every pattern."""

    def __init__(self, patterns: Patterns, capacity: int):
        runs, used, base = [], {}, 0
        for filling, times in patterns:
            offset = 0
            for size in filling:
                rank = used.get(size, 0)
                runs.append((size, rank, base, offset))
                used[size] = rank + times
                offset += size
            base += times
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.sequences = base

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.runs[:, 0] << 48 | self.runs[:, 1]
        run = self.runs[np.searchsorted(key, length << 48 | rank, side="right") - 1]
        return run[:, 2] + rank - run[:, 1], run[:, 3]


def pack(rows: DataFrame, key: str, text: str, definition: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of every document with ``sequence_id`` and ``offset``.

    ``definition`` is the JSON text of a byte-level tokenizer.  NULL texts count as empty and
    take one place, for the end mark.  With ``keep_ids`` the token ids come
    along in ``ids``, little-endian 32-bit numbers.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "pieces")
    tokenized_pieces(rows, key, text, definition, capacity, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)

    # At most ``capacity`` rows come to the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Places(pack_lengths(counts, capacity), capacity)

    # Number the pieces of each length; slices keep a common length from one task.
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("key", "piece"), F.lit(SLICES)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sliced.groupBy("length", "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    )
    within = Window.partitionBy("length", "_slice").orderBy("key", "piece", "ids_crc32")
    ranked = sliced.withColumn("_rank", F.row_number().over(within) - 1).join(sums, ["length", "_slice"])

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("_at", place("length", (F.col("_rank") + F.col("_earlier")).cast("long")))
    columns = ["key", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return placed.select(*columns, "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from pieces packed
    with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
