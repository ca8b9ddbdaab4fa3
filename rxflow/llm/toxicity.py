"""Toxic documents: misspelled terms of a lexicon, weighed by their context.

The lexicon is a short list of terms and the words that labelled rows show to
occur almost only in toxic documents.  Its trie is intersected with Levenshtein
automata (one edit for terms of five letters or more) into a single
transition table, which reads all words of a block of texts side by side.
The few matches are then looked at in their context window: quotation marks and
reporting verbs speak for a quotation, second-person words for abuse.  A logistic
model over these sums, learned from labelled rows, gives the score.

Learning uses a bounded sample of labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import add_fields
from rxflow.llm.logistic import fit_logistic, sigmoid
from rxflow.llm.samples import sample_rows

# Insults known before any labelled row is read.
SEED_TERMS = (
    "clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)
SEED_WEIGHT = 4.0

# Words of English, German, French and Spanish around a quotation or an address.
_QUOTING = re.compile(r"[\"“”„«»]|\b(?:said|says|wrote|called|quoted?|word|term|sagte|schrieb|dit|écrit|dijo|escribió)\b", re.I)
_ADDRESS = re.compile(r"\b(?:you|your|you're|du|dich|dein|ihr|tu|toi|vous|tú|usted|eres)\b", re.I)
WINDOW = 60  # characters on each side of a match

BLOCK_CHARS = 1 << 21
_END, _OTHER = 0, 1  # symbols: no word character; a word character that no term has


@dataclass
class Automaton:
    """A transition table over words: ``step[state, symbol]``; state 0 is dead."""

    symbols: np.ndarray  # of every 16-bit character
    step: np.ndarray
    term: np.ndarray  # index of the accepted term by state, or -1
    edits: np.ndarray  # its distance

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, term and distance of every word within reach of a term."""
        codes = np.frombuffer((text + " ").encode("utf-16-le", "surrogatepass"), np.uint16)
        symbol = self.symbols[codes]
        word = symbol > _END
        at = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if word[0]:
            at = np.concatenate([[0], at])
        start, state, found = at, np.ones(len(at), np.int32), []
        while len(at):
            now = symbol[at]
            over = now == _END
            hit = over & (self.term[state] >= 0)
            found.append((start[hit], at[hit], state[hit]))
            state = np.where(over, 0, self.step[state, now])
            live = state > 0
            start, at, state = start[live], at[live] + 1, state[live]
        start, end, state = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        order = np.argsort(start)
        return start[order], end[order], self.term[state][order], self.edits[state][order]


def build_automaton(terms: list[str], long_term: int = 5) -> Automaton:
    """Intersect the terms' trie with Levenshtein automata, state set by state set.

    A term of ``long_term`` letters or more is matched with up to one edit.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    deepest = [0]  # the longest term below each node: an edit must pay off there
    for i, term in enumerate(terms):
        node = 0
        deepest[0] = max(deepest[0], len(term))
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                deepest.append(0)
            node = children[node][c]
            deepest[node] = max(deepest[node], len(term))
        ends[node] = i
    letters = sorted({c for t in terms for c in t})

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what skipping a letter of the term reaches; drop hopeless states."""
        skipped = {(child, 1) for node, edits in states if not edits for child in children[node].values()}
        return frozenset((n, e) for n, e in states | skipped if not e or (deepest[n] >= long_term and (n, 0) not in states))

    def after(states, c):
        out = set()
        for node, edits in states:
            if c in children[node]:
                out.add((children[node][c], edits))
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for child in children[node].values())
        return closed(out)

    def accepted(states):
        hits = [(e, ends[n]) for n, e in states if n in ends and (not e or len(terms[ends[n]]) >= long_term)]
        return min(hits, default=(0, -1))

    first = closed({(0, 0)})
    number, todo, rows = {frozenset(): 0, first: 1}, [first], [[0] * (len(letters) + 2)]
    for states in todo:
        row = [0]
        for c in ["", *letters]:
            target = after(states, c)
            if target not in number:
                number[target] = len(number)
                todo.append(target)
            row.append(number[target])
        rows.append(row)
    symbols = np.array([_OTHER if chr(c).isalnum() else _END for c in range(1 << 16)], np.uint16)
    for i, c in enumerate(letters):
        for form in {c, c.upper()}:
            if len(form) == 1 and ord(form) < 1 << 16:
                symbols[ord(form)] = i + 2
    edits, term = np.array([accepted(s) for s in number]).T
    return Automaton(symbols, np.array(rows, np.int32), term, edits)


@dataclass
class ToxicityModel:
    terms: list[str]
    term_weights: np.ndarray
    automaton: Automaton
    weights: np.ndarray | None = None

    def features(self, texts) -> np.ndarray:
        """Per text: weights of exact and misspelled terms, split into abuse and
        quotation, the strongest abuse and the abuse per word."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size > BLOCK_CHARS:
                out.append(self._block(block))
                block, size = [], 0
        if block:
            out.append(self._block(block))
        return np.concatenate(out) if out else np.zeros((0, 6))

    def _block(self, texts: list[str]) -> np.ndarray:
        joined = "\n".join(t if t.isascii() else "".join(c if c < "\U00010000" else "\x00" for c in t) for t in texts)
        offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
        out = np.zeros((len(texts), 6))
        start, end, term, edits = self.automaton.matches(joined)
        owner = np.searchsorted(offsets, start, side="right") - 1
        for i, s, e, t, d in zip(owner, start, end, term, edits):
            near = joined[max(offsets[i], s - WINDOW) : s] + " " + joined[e : min(offsets[i + 1] - 1, e + WINDOW)]
            quoted = bool(_QUOTING.search(near)) and not _ADDRESS.search(near)
            weight = self.term_weights[t]
            out[i, 2 * (d > 0) + quoted] += weight
            if not quoted and not d:
                out[i, 4] = max(out[i, 4], weight)
        out[:, 5] = out[:, 0] / np.log1p(np.diff(offsets))
        out[:, :4] = np.log1p(out[:, :4])
        return out

    def score(self, texts) -> np.ndarray:
        x = self.features(texts)
        if self.weights is None:  # nothing was learned: any clear abuse is toxic
            return sigmoid(x[:, 4] + x[:, 2] - SEED_WEIGHT / 2)
        return sigmoid(x @ self.weights[:-1, 0] + self.weights[-1, 0])


def learn_terms(labelled: DataFrame, most: int = 400, least_documents: int = 4) -> dict[str, float]:
    """Words that mark toxic rows: at most ``most``, with their log odds.

    ``labelled`` has ``text`` and ``label``.  A word counts once per document.
    """
    totals = labelled.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = (totals["toxic"] or 0) + 1.0, totals["all"] - (totals["toxic"] or 0) + 1.0
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("all") - F.col("toxic") + 0.5) / clean)
    found = (
        labelled.select("label", F.explode(words).alias("word"))
        .where(F.length("word") >= 4)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
        .where(F.col("toxic") >= least_documents)
        .select("word", odds.alias("odds"), "toxic")
        .where(F.col("odds") >= 3.0)
        .orderBy(F.desc("toxic"), "word")
        .limit(most)
    )
    return {r["word"]: r["odds"] for r in found.collect()}


def train(rows: DataFrame, text: str, label: str, key: str, examples: int = 12000) -> ToxicityModel:
    """Learn from at most about ``examples`` rows labelled 0 or 1; rows with
    another label or none are left out."""
    labelled = rows.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key")
    )
    sample = sample_rows(labelled, "key", examples)
    weights = dict.fromkeys(SEED_TERMS, SEED_WEIGHT) | learn_terms(sample)
    terms = sorted(weights)
    model = ToxicityModel(terms, np.array([weights[t] for t in terms]), build_automaton(terms))

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [*model.features(batch["text"])]})

    got = sample.select("text", "label").mapInPandas(features, "label int, x array<double>").toPandas()
    if got["label"].nunique() < 2:
        return model
    x, y = np.array([*got["x"]], float), got["label"].to_numpy(float)
    order = np.lexsort([*x.T, y])  # tasks may end in any order
    model.weights = fit_logistic(x[order], y[order, None], steps=2000)
    return model


def predict(rows: DataFrame, text: str, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from
    the threshold on).  NULL and empty texts score as texts without a match."""

    @pandas_udf("score double, predicted int")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            score = model.score(batch)
            yield pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(int)})

    return add_fields(rows, judge(text), ["score", "predicted"])
