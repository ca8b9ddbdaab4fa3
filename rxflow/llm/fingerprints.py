"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their counts.  For each of its
``SAMPLES`` positions a fingerprint holds one weighted word: every word draws
two gamma variates and a shift from its own hash, rounds its weight on the
logarithmic grid they define, and the word with the smallest exponential race
time wins.  Two documents agree at a position with a probability equal to the
generalised Jaccard similarity of their weights (sum of minima over sum of
maxima), so the share of equal positions estimates it.

All steps are built-in functions.  The gamma variates are read from a table of
quantiles, which saves the logarithms of drawing them.  The winner among many words has a
rare, large width, so the last class of widths is divided once more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
BLOCK = 4  # samples computed side by side; each block of a word is a row of its own
DIGITS = 4  # hexadecimal digits kept of each sample
WORD_BREAKS = r"[\x00-\x20]+"
_LEVELS = 1024
_MIDDLE = 16**DIGITS // 2  # taken off, so that a sample fits two bytes


def _gamma_quantile(share: float) -> float:
    """The value that a Gamma(2, 1) variate stays below with chance ``share``, by bisection."""
    low, high = 0.0, 40.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < share else (low, x)
    return low


def _quantiles(finer: bool) -> list[float]:
    """The middles of ``_LEVELS`` equally likely classes; with ``finer``, those of the
    equal parts of the last class follow."""
    parts = [(i + 0.5) / _LEVELS for i in range(_LEVELS)]
    return [_gamma_quantile(share) for share in parts + [(_LEVELS - 1 + part) / _LEVELS for part in parts] * finer]


def _constants(values: list[float]) -> Column:
    """An array of constants, read from one text: a literal for each would swell the plan."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>")


def _races(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """The race time and identity of each row's ``_word`` at the samples of its ``_block``,
    packed into one long per sample: ``_s0``, ``_s1`` and so on.

    The upper half orders by time; the lower half names the word and its
    rounded weight.  All draws are bits of one hash: ten each for the time, the width and its
    finer part, 18 for the shift and 16 for the name.

    Each step is a projection of its own, so that no draw is computed twice and
    the generated code stays in methods small enough to be compiled.  ``get`` reads
    the tables without the checks that ``[]`` and casts make for every value in ANSI mode.
    """
    widths, times = _constants(_quantiles(True)), _constants([math.log(x) for x in _quantiles(False)])
    samples = range(BLOCK)

    def bits(draw: str, first: int) -> Column:
        return F.shiftrightunsigned(draw, first).bitwiseAND(_LEVELS - 1)

    def width(draw: str) -> Column:
        return F.get(widths, F.when(bits(draw, 10) == _LEVELS - 1, bits(draw, 20) + _LEVELS).otherwise(bits(draw, 10)))

    def shift(draw: str) -> Column:
        return F.shiftrightunsigned(draw, 30).bitwiseAND((1 << 18) - 1) * 2.0**-18

    def packed(draw: str, width: str, shift: str, step: str) -> Column:
        race = F.get(times, F.col(draw).bitwiseAND(_LEVELS - 1)) - F.col(width) * (F.col(step) - F.col(shift) + 1.0)
        name = (F.shiftrightunsigned(draw, 48) + F.col(step) * 40503).bitwiseAND(16**DIGITS - 1)
        return F.shiftleft(F.floor(race * float(1 << 22)), 32).bitwiseOR(name)

    drawn = blocks.select(*keep, "_log", *[F.xxhash64("_word", F.col("_block") + i).alias(f"_draw{i}") for i in samples])
    spread = drawn.select(
        "*", *[width(f"_draw{i}").alias(f"_width{i}") for i in samples], *[shift(f"_draw{i}").alias(f"_shift{i}") for i in samples]
    )
    stepped = spread.select("*", *[F.floor(F.col("_log") / F.col(f"_width{i}") + F.col(f"_shift{i}")).alias(f"_step{i}") for i in samples])
    return stepped.select(*keep, *[packed(f"_draw{i}", f"_width{i}", f"_shift{i}", f"_step{i}").alias(f"_s{i}") for i in samples])


def _winners(words: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest race of each sample among the words of equal ``keys``, one row per block of samples.

    ``words`` has the hash ``_word`` and the weight ``_n`` of each word."""
    blocks = words.withColumn("_log", F.log("_n")).withColumn(
        "_block", F.explode(F.array(*[F.lit(b) for b in range(0, SAMPLES, BLOCK)]))
    )
    races = _races(blocks, [*keys, "_block"])
    return races.groupBy(*keys, "_block").agg(*[F.min(f"_s{i}").alias(f"_s{i}") for i in range(BLOCK)])


def _joined(races: list[str]) -> Column:
    """The signature from the blocks of a text; NULL without words."""
    named = F.array(*[(F.col(s).bitwiseAND(16**DIGITS - 1) - _MIDDLE).cast("smallint") for s in races])
    blocks = F.array_sort(F.collect_list(F.struct("_block", named.alias("s"))))
    return F.when(F.count(races[0]) > 0, F.flatten(F.transform(blocks, lambda p: p["s"])))


def _word_counts(texts: DataFrame, keys: list[str], columns: list[str], repeats: str | None) -> DataFrame:
    """``keys`` and a map for each of ``columns``, ``_counts0`` and so on: the hash of each
    word and how often the text holds it.  ``_rows`` is the factor for all counts.

    Each text's words are sorted and counted within its row, so a task holds the
    words of one row at a time.  Grouping them would hold those of all its texts.
    """
    numbers = range(len(columns))

    def hashes(text: str) -> Column:
        words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")
        return F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))

    def ends(hashes: str) -> Column:
        """The number of words up to the last of each stretch of equal ones."""
        return F.array_compact(F.transform(hashes, lambda word, i: F.when(~word.eqNullSafe(F.get(hashes, i + 1)), i + 1)))

    def counts(hashes: str, ends: str) -> Column:
        words = F.transform(ends, lambda end: F.get(hashes, end - 1))
        return F.map_from_arrays(words, F.transform(ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))))

    factor = F.count(F.lit(1)) / (F.max(repeats) if repeats else F.lit(1))
    once = texts.groupBy(*keys).agg(factor.alias("_rows"), *[F.max(text).alias(f"_text{i}") for i, text in enumerate(columns)])
    hashed = once.select(*keys, "_rows", *[hashes(f"_text{i}").alias(f"_hashes{i}") for i in numbers])
    ended = hashed.select("*", *[ends(f"_hashes{i}").alias(f"_ends{i}") for i in numbers])
    return ended.select(*keys, "_rows", *[counts(f"_hashes{i}", f"_ends{i}").alias(f"_counts{i}") for i in numbers])


def _each_word(counted: DataFrame, keys: list[str], words: Column, value: str) -> DataFrame:
    """A row for each entry of the map ``words``.

    Before a plain ``explode``, Spark would filter rows by the size of the map and compute
    its parts anew for every word to do so; ``explode_outer`` has no such filter.
    """
    return counted.select(*keys, "_rows", F.explode_outer(words).alias("_word", value)).where(F.col("_word").isNotNull())


def signatures(texts: DataFrame, keys: list[str], text: str, repeats: str | None = None) -> DataFrame:
    """``keys`` and ``signature``, an array of ``SAMPLES`` numbers; no row for a
    text without words.

    ``keys`` name a text.  Where several rows hold the same one, the column
    ``repeats`` tells how many.

    The words of a text are counted where the text is: when ``texts`` is
    partitioned by some of ``keys``, no further shuffle happens.
    """
    words = _each_word(_word_counts(texts, keys, [text], repeats), keys, F.col("_counts0"), "_count")
    words = words.select(*keys, "_word", (F.col("_count") * F.col("_rows")).alias("_n"))
    return _winners(words, keys).groupBy(*keys).agg(_joined([f"_s{i}" for i in range(BLOCK)]).alias("signature"))


def paired_signatures(texts: DataFrame, keys: list[str], pair: tuple[str, str], repeats: str | None = None) -> DataFrame:
    """``keys`` and the signatures of two texts, ``signature_0`` and ``signature_1``, as
    ``signatures`` gives them; NULL for a text without words.

    This is for texts that have much in common, such as two versions of one: a word
    that both hold equally often runs its races once for both.
    """
    both = F.map_zip_with("_counts0", "_counts1", lambda word, n0, n1: F.struct(n0.alias("n0"), n1.alias("n1")))
    met = _each_word(_word_counts(texts, keys, list(pair), repeats), keys, both, "_met")
    counted = met.select(
        *keys, "_word", *[(F.coalesce(F.col("_met")[f"n{side}"], F.lit(0)) * F.col("_rows")).alias(f"_n{side}") for side in (0, 1)]
    )
    # Side 2 stands for both.
    of_side = [F.struct(F.lit(side).alias("_side"), F.col(f"_n{side % 2}").alias("_n")) for side in (0, 1, 2)]
    sides = (
        F.when(F.col("_n0") == F.col("_n1"), F.array(of_side[2]))
        .when(F.col("_n1") == 0, F.array(of_side[0]))
        .when(F.col("_n0") == 0, F.array(of_side[1]))
        .otherwise(F.array(*of_side[:2]))
    )
    won = _winners(counted.select(*keys, "_word", F.inline(sides)), [*keys, "_side"])
    parts = won.groupBy(*keys, "_block").agg(
        *[F.min(F.when(F.col("_side") != 1 - side, F.col(f"_s{i}"))).alias(f"_s{side}_{i}") for side in (0, 1) for i in range(BLOCK)]
    )
    return parts.groupBy(*keys).agg(*[_joined([f"_s{side}_{i}" for i in range(BLOCK)]).alias(f"signature_{side}") for side in (0, 1)])


def likeness(left: Column, right: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures (0 to 1).

    Chance agreements of the shortened samples are taken off.  Two texts without
    words are alike, one without and one with words are not.
    """
    same = F.aggregate(F.zip_with(left, right, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    share = same / float(SAMPLES)
    chance = 1.0 / 16**DIGITS
    return (
        F.when(left.isNull() & right.isNull(), 1.0)
        .when(left.isNull() | right.isNull(), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (share - chance) / (1 - chance)))
    )


def as_text(signature: Column) -> Column:
    """The signature in hexadecimal digits; empty for a text without words."""
    digits = F.transform(signature, lambda s: F.lpad(F.lower(F.hex(s.cast("int") + _MIDDLE)), DIGITS, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))
