"""Toxicity of documents by multiple-instance learning.

Only documents are labelled, but it is single sentences that offend. The model scores each
sentence from its words; a document is toxic if any sentence is, so the sentence scores are
combined by noisy-or: 1 - product(1 - score). Trained on document labels through that
combination, the sentence scores learn to point at the offending sentences.

A word contributes the weights of itself and of its character groups, so that inflected and
compound forms of a learnt word count as well. Only groups that occur in toxic documents far
more often than chance allows get a weight, which keeps the model small and readable.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollbook.llm.rows import text_hash, whole_text

FEATURES = 4096
LEAST_DEVIATION = 4.0  # standard deviations above chance
TRAINING_DOCUMENTS = 4000
TRAINING_CHARS = 50_000
CONTRAST = 2  # plain documents a toxic one, when character groups are chosen
SUSPICIOUS = -1.0  # log-odds from which a sentence adds to its document's score
_END = re.compile(r"[\n.!?]+")
_GAP = re.compile(r"\W")


def plain(text: str) -> str:
    """Lower case with a blank for everything that belongs to no word, of the same length."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    return f" {_GAP.sub(' ', lower)} "


def word_groups(word: str) -> set[str]:
    """The word between blanks, and its groups of three to five characters."""
    marked = f" {word} "
    size = len(marked)
    return {marked, *(marked[i:i + n] for n in (3, 4, 5) if n < size for i in range(size - n + 1))}


def sentence_ends(text: str) -> np.ndarray:
    """Where each sentence ends; the last one ends with the text."""
    ends = [m.end() for m in _END.finditer(text)]
    return np.array(ends if ends and ends[-1] == len(text) else [*ends, len(text)])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class ToxicityModel:
    """Weights of character groups, and the log-odds of a sentence that has none of them."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.finder = None

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "finder": None}

    def matches(self, text: str) -> list[tuple[int, str]]:
        """Position and group of every occurrence."""
        if not self.weights:
            return []
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for g in self.weights:
                self.finder.add_word(g, g)
            self.finder.make_automaton()
        # A group may end at the blank after its word; its second to last character is inside.
        return [(end - 2, g) for end, g in self.finder.iter(plain(text))]

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """End and log-odds of every sentence."""
        ends = sentence_ends(text)
        z = np.full(len(ends), self.bias)
        for at, group in self.matches(text):
            z[np.searchsorted(ends, at, side="right")] += self.weights[group]
        return ends, z

    def score(self, z: np.ndarray) -> float:
        """The document's score from the log-odds of its sentences: the noisy-or of the suspicious
        ones, or else that of the likeliest. A long clean text has any number of others."""
        counted = z[z > SUSPICIOUS] if z.max() > SUSPICIOUS else z.max()
        return float(-np.expm1(-_softplus(counted).sum()))


def telling_groups(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Character groups found in toxic documents far more often than in plain ones."""
    seen, size = [Counter(), Counter()], [0, 0]
    limit = CONTRAST * int(toxic.sum())
    for text, y in zip(texts, toxic.astype(int)):
        if y or size[0] < limit:
            size[y] += 1
            seen[y].update(set().union(*map(word_groups, set(plain(text).split()))))
    share = size[1] / sum(size)
    excess = {}
    for g, n in seen[1].items():
        expected = (n + seen[0][g]) * share
        if n >= 3 and n - expected > LEAST_DEVIATION * (expected * (1 - share)) ** 0.5:
            excess[g] = (n - expected) / expected**0.5
    return sorted(excess, key=lambda g: (-excess[g], g))[:FEATURES]


def fit(texts: list[str], toxic: np.ndarray, steps: int = 300, rate: float = 0.1, ridge: float = 0.01) -> ToxicityModel:
    """Gradient descent (Adam) on the cross-entropy of the noisy-or of sentence scores."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        share = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel({}, float(np.log(np.expm1(-np.log1p(-share)))))
    number = {g: i for i, g in enumerate(telling_groups(texts, toxic))}
    finder = ToxicityModel(dict.fromkeys(number, 0.0), 0.0)
    doc, sentence, feature, count = [], [], [], 0
    for d, text in enumerate(texts):
        ends = sentence_ends(text)
        for at, g in finder.matches(text):
            sentence.append(count + int(np.searchsorted(ends, at, side="right")))
            feature.append(number[g])
        doc.append(np.full(len(ends), d))
        count += len(ends)
    doc, sentence, feature = np.concatenate(doc), np.array(sentence, dtype=np.int64), np.array(feature, dtype=np.int64)
    # Sentences with a telling group count, and one without any for each document.
    told, sentence = np.unique(sentence, return_inverse=True)
    doc, count = np.concatenate([doc[told], np.arange(len(texts))]), len(told) + len(texts)

    theta = np.append(np.zeros(len(number)), -5.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], count) + theta[-1]
        total = np.maximum(np.bincount(doc, _softplus(z), len(texts)), 1e-9)  # -log(1 - p)
        slope = np.where(toxic == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        of_sentence = slope[doc] * np.exp(-_softplus(-z))
        grad = np.append(np.bincount(feature, of_sentence[sentence], len(number)), of_sentence.sum())
        grad = (grad + ridge * np.append(theta[:-1], 0)) / len(texts)
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        theta -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return ToxicityModel({g: float(theta[i]) for g, i in number.items()}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits on at most ``documents`` labelled texts of up to TRAINING_CHARS characters.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored). The choice follows a hash
    of the id, so it doesn't depend on the order of rows. Without both labels present, all
    documents get the share of toxic ones as their score.
    """
    chosen = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = (docs.select("doc_id", whole_text().alias("text")).filter(F.length("text") <= TRAINING_CHARS)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", text_hash().alias("key"))
            .agg(F.first("text").alias("text"), F.first("toxic").alias("toxic"))
            .orderBy("doc_id", "key").select("text", "toxic").limit(documents).toPandas())
    return fit(list(rows["text"]), rows["toxic"].to_numpy(dtype=float))


SCORED = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


def toxicity(model: ToxicityModel, offending: float = 0.5):
    """A column function: text to its score and its offending sentences.

    ``sentences`` lists start, end (code points) and score of each sentence that reaches
    ``offending``. NULL and empty texts score as one empty sentence.
    """
    @F.pandas_udf(SCORED)
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, found = [], []
        for text in texts:
            ends, z = model.sentences(text or "")
            scores.append(model.score(z))
            each = np.exp(-_softplus(-z))
            found.append([{"start": int(ends[i - 1]) if i else 0, "end": int(ends[i]), "score": float(each[i])}
                          for i in np.nonzero(each >= offending)[0]])
        return pd.DataFrame({"score": scores, "sentences": found})

    return score


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every row of ``docs``."""
    found = docs.select("doc_id", toxicity(model)(whole_text()).alias("found"))
    return found.select("doc_id", "found.score", "found.sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), toxicity(model)(whole_text()).alias("found"))
    return rows.filter(F.col("found.score") < threshold).select("row.*")
