"""Toxic documents and the sentences that make them so, learnt from document labels.

Labels say only whether a document is toxic, not which sentence.  So every
sentence gets a probability of its own, a logistic function of its words, and
a document is toxic if any sentence is (noisy-or):
``P(document) = 1 - product(1 - p(sentence))``.  Training fits the word weights
to the document labels through that formula, which leaves high probabilities only in the
sentences that explain the labels.

A word is described by itself and by its first letters, so that inflected
forms of one stem share what is learnt about it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.session import store

# A sentence ends at a full stop, question or exclamation mark, or line end.
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
OFFENDING = 0.5
STEM_LETTERS = (4, 5, 6)  # consecutive lengths
REMEMBERED_WORDS = 300_000


def features(word: str) -> list[str]:
    """The lower-case word and its stems; a stem ends in a mark that no word holds."""
    return [word, *(f"{word[:n]}-" for n in STEM_LETTERS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and stems (others count 0) and the log-odds of a sentence before its words."""

    weights: dict[str, float]
    bias: float
    _stems: dict[str, float] = field(default_factory=dict, repr=False, compare=False)
    _words: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def __post_init__(self) -> None:
        self._stems.update({f[:-1]: x for f, x in self.weights.items() if f.endswith("-")})

    def _weight(self, word: str) -> float:
        if (known := self._words.get(word)) is None:
            if len(self._words) >= REMEMBERED_WORDS:
                self._words.clear()
            known = self.weights.get(word, 0.0)
            for n in STEM_LETTERS[: max(0, len(word) - STEM_LETTERS[0] + 1)]:
                known += self._stems.get(word[:n], 0.0)
            self._words[word] = known
        return known

    def sentences(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Start and end of every sentence with a word that has a weight, and the sentences' log-odds."""
        spans, odds = [], []
        for match in SENTENCE.finditer(text or ""):
            words = set(WORD.findall(match[0].lower()))
            if found := [x for x in map(self._weight, words) if x]:
                spans.append(match.span())
                odds.append(self.bias + math.fsum(found))
        return spans, np.array(odds)

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and start, end and probability of its offending sentences."""
        spans, odds = self.sentences(text)
        if not spans:
            return 0.0, []
        # log(1 - p) of each sentence, safe for large odds
        clean = -np.logaddexp(0.0, odds)
        share = -np.expm1(clean)
        worst = [(a, b, float(p)) for (a, b), p in zip(spans, share) if p >= OFFENDING]
        return float(-np.expm1(clean.sum())), worst


def words_of_sentences(text: str | None) -> Counter[frozenset[str]]:
    """The different lower-case words of each sentence, and how many sentences have just these."""
    return Counter(frozenset(WORD.findall(one[0].lower())) for one in SENTENCE.finditer(text or ""))


def counted_features(texts: Iterable[str | None], labels: Iterable[int]) -> pd.DataFrame:
    """``feature, toxic, clean``: how many toxic and how many other texts hold each word or stem."""
    seen: dict[int, Counter[str]] = {1: Counter(), 0: Counter()}
    for text, label in zip(texts, labels):
        seen[int(label > 0)].update({f for w in set(WORD.findall((text or "").lower())) for f in features(w)})
    names = list(seen[1] | seen[0])
    return pd.DataFrame({"feature": names, "toxic": [seen[1][f] for f in names], "clean": [seen[0][f] for f in names]})


def telling_features(counts: pd.DataFrame, toxic: int, clean: int) -> list[str]:
    """Features that are more frequent in toxic texts than chance would give for any one of so many."""
    counts = counts[counts["toxic"] > 0].sort_values("feature")
    usual = toxic / (toxic + clean)
    share = counts["toxic"] / (counts["toxic"] + counts["clean"])
    # Log-likelihood ratio of the feature's own share of toxic documents to the usual share.
    gain = counts["toxic"] * np.log(share / usual) + counts["clean"] * np.log(np.maximum(1 - share, 1e-12) / (1 - usual))
    return counts["feature"][(share > usual) & (gain > math.log(len(counts) + 1))].tolist()


def numbered_sentences(text: str | None, place: dict[str, int]) -> list[list[int]]:
    """For each kind of sentence with a telling feature: how often it occurs, then the numbers of its features."""
    found: Counter[tuple[int, ...]] = Counter()
    for words, times in words_of_sentences(text).items():
        if known := sorted(place[f] for w in words for f in features(w) if f in place):
            found[tuple(known)] += times
    return [[times, *known] for known, times in sorted(found.items())]


def _solve(
    names: list[str], texts: list[list[list[int]]], toxic: np.ndarray, rounds: int, rate: float, decay: float
) -> ToxicityModel:
    """Gradient ascent on the likelihood of the document labels."""
    kinds = [(i, one) for i, sentences in enumerate(texts) for one in sentences]
    if not kinds:
        return ToxicityModel({}, 0.0)
    owner, times = np.array([i for i, _ in kinds]), np.array([one[0] for _, one in kinds], float)
    words = np.concatenate([np.asarray(one[1:], np.int64) for _, one in kinds])
    sentence = np.repeat(np.arange(len(kinds)), [len(one) - 1 for _, one in kinds])
    # The last parameter is the bias; sentences start out unlikely to be toxic.
    at = np.zeros(len(names) + 1)
    at[-1] = -5.0
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        odds = at[-1] + np.bincount(sentence, at[words], len(owner))
        share = times / (1 + np.exp(-np.clip(odds, -30, 30)))
        whole = -np.expm1(-np.bincount(owner, times * np.logaddexp(0, odds), len(toxic)))
        whole = np.clip(whole, 1e-9, 1.0)
        pull = np.where(toxic > 0, (1 - whole) / whole, -1.0)[owner] * share
        slope = np.append(np.bincount(words, pull[sentence], len(names)), pull.sum()) / len(toxic)
        slope[:-1] -= decay * np.sign(at[:-1])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        at += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(at[i]) for i, f in enumerate(names)}, float(at[-1]))


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rounds: int = 200,
    rate: float = 0.15,
    decay: float = 2e-4,
) -> ToxicityModel:
    """Fit the noisy-or model to document labels.

    The model learns from the ``sample_rows`` labels that come first when ordered by a hash of their
    id, and from these documents' whole texts, however long.  Null labels take no part.  A word or stem takes part if
    toxic documents are more frequent among its documents than among all, by more than chance would give for any one of so many words.

    Texts stay on the executors.  The driver gets the words' counts, then for each document the
    sentences with words that tell something, equal ones counted.  Without labels of both kinds the model scores every
    text 0.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample_rows)
    )
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most sample_rows pairs of numbers are broadcast.
    sample = store(rows.join(F.broadcast(chosen), "id"), "labelled")
    kinds = {bool(r["toxic"]): r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, 0.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield counted_features(batch["text"], batch["label"])

    counts = sample.mapInPandas(count, "feature string, toxic long, clean long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
    names = telling_features(counts.toPandas(), kinds[True], kinds[False])
    place = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def numbered(texts: pd.Series) -> pd.Series:
        return pd.Series([numbered_sentences(t, place) for t in texts])

    found = sample.select("id", "label", numbered("text").alias("sentences")).orderBy("id", "label").collect()
    return _solve(names, [r["sentences"] for r in found], np.array([r["label"] for r in found], float), rounds, rate, decay)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` and ``sentences`` of a text, as one column.

    ``score`` is the probability, 0 to 1, that the text is toxic; ``sentences``
    holds ``start, stop, score`` of each offending sentence in code points.  A null or
    empty text scores 0.
    """

    @F.pandas_udf("score double, sentences array<struct<start: long, stop: long, score: double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [model.score(t) for t in texts]
        return pd.DataFrame(
            {
                "score": [s for s, _ in found],
                "sentences": [[{"start": a, "stop": b, "score": p} for a, b, p in w] for _, w in found],
            }
        )

    return scored(text)
