"""Score documents by a linear-chain conditional random field over their lines.

Each line is good or bad. Its own features and those of the lines around it speak for one
or the other, and neighbouring lines tend to agree. The forward and backward messages give
each line's probability of being good, and their mean, weighted by line length, is the
document's score.

The model is fitted on the Spark driver from a sample of labelled documents whose number
is a parameter; scoring covers whole texts and runs in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 4000
_STEPS, _RATE, _SHRINK = 400, 0.1, 0.05
_CHUNK_CHARS = 1 << 20
_TRAINING_LINES = 200

_LETTER, _UPPER, _DIGIT, _SPACE, _MARK, _BREAK = range(6)


def _kind(char: str) -> int:
    if char == "\n":
        return _BREAK
    if char.isspace():
        return _SPACE
    if char.isdigit():
        return _DIGIT
    if char.isalpha():
        return _UPPER if char.isupper() else _LETTER
    return _MARK


# Kinds of the Latin, Greek and Cyrillic characters; later ones count as letters.
_KINDS = np.array([_kind(chr(code)) for code in range(0x530)] + [_LETTER], dtype=np.uint8)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of every text."""
    lines = [text.split("\n") for text in texts]
    counts = np.array([len(own) for own in lines])
    lines = [line for own in lines for line in own]
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
    starts = np.r_[0, np.flatnonzero(kinds == _BREAK)[:-1] + 1]
    letters, upper, digits, spaces, marks = (
        np.add.reduceat(kinds == kind, starts, dtype=np.int64).astype(float)
        for kind in (_LETTER, _UPPER, _DIGIT, _SPACE, _MARK))
    length = letters + upper + digits + spaces + marks
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words], dtype=float)
    different = np.array([len(set(w)) for w in words], dtype=float)
    some, some_words = np.maximum(length, 1), np.maximum(n_words, 1)
    own = np.column_stack([
        upper / np.maximum(letters + upper, 1), digits / some, marks / some,
        np.minimum(marks / some_words, 3) / 3, spaces / some,
        1 - different / some_words, np.minimum((length - spaces) / some_words, 30) / 10,
        np.log1p(length) / 5, length == 0,
        [line.rstrip()[-1:] in (".", "!", "?", ":") for line in lines],
    ])
    ends = np.cumsum(counts)
    before = np.vstack([np.zeros(own.shape[1]), own[:-1]])
    after = np.vstack([own[1:], np.zeros(own.shape[1])])
    before[ends - counts], after[ends - 1] = 0, 0
    return np.column_stack([np.ones(len(own)), own, before, after]), length, counts


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, and what two good or two bad neighbours add."""

    weights: np.ndarray
    good_pair: float
    bad_pair: float

    def messages(self, evidence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds that the lines before, and after, lend to each line of every text."""
        forward, backward = np.zeros_like(evidence), np.zeros_like(evidence)
        order = np.argsort(-counts, kind="stable")
        first, last = (np.cumsum(counts) - counts)[order], (np.cumsum(counts) - 1)[order]
        # Texts that still have a line at this distance from their start or end.
        longer = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=1)), "left")
        for step, live in enumerate(longer, start=1):
            at = first[:live] + step
            forward[at] = self._pass(evidence[at - 1] + forward[at - 1])
            at = last[:live] - step
            backward[at] = self._pass(evidence[at + 1] + backward[at + 1])
        return forward, backward

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.good_pair, 0) - np.logaddexp(odds, self.bad_pair)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The mean probability of a good line, by length; from 0 to 1."""
        features, length, counts = line_features(texts)
        evidence = features @ self.weights
        forward, backward = self.messages(evidence, counts)
        good = _probability(evidence + forward + backward)
        starts = np.cumsum(counts) - counts
        weight = np.where(np.repeat(np.add.reduceat(length, starts), counts) > 0, length, 1.0)
        return np.clip(np.add.reduceat(good * weight, starts)
                       / np.add.reduceat(weight, starts), 0, 1)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit by gradient ascent on the likelihood; all lines of a text take its label."""
    good = np.repeat(labels.astype(float), counts)
    pair = np.ones(len(good), dtype=bool)
    pair[np.cumsum(counts) - 1] = False
    pair = np.flatnonzero(pair)
    values = np.zeros(features.shape[1] + 2)
    slope_mean, slope_size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        model = LineModel(values[:-2], values[-2], values[-1])
        evidence = features @ model.weights
        forward, backward = model.messages(evidence, counts)
        before, after = (evidence + forward)[pair], (evidence + backward)[pair + 1]
        both = before + after + model.good_pair
        top = np.logaddexp(np.logaddexp(both, model.bad_pair), np.logaddexp(before, after))
        slope = np.r_[features.T @ (good - _probability(evidence + forward + backward)),
                      np.sum(good[pair] - np.exp(both - top)),
                      np.sum(1 - good[pair] - np.exp(model.bad_pair - top))] - _SHRINK * values
        slope_mean = 0.9 * slope_mean + 0.1 * slope
        slope_size = 0.99 * slope_size + 0.01 * slope ** 2
        values = values + _RATE * (slope_mean / (1 - 0.9 ** step)) / (
            np.sqrt(slope_size / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:-2], values[-2], values[-1])


def train(docs: DataFrame, labels: DataFrame,
          most_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model to documents (id, text) with labels (id, label), label 1 being good.

    At most ``most_documents`` labels are used, drawn by a hash of the id; only these are
    sent to the documents, so the texts stay where they are. Null labels are left out, and
    without any labelled document every document scores one half.
    """
    drawn = (labels.where("label IS NOT NULL").select("id", "label")
             .orderBy(F.xxhash64("id"), "label").limit(most_documents))
    sample = docs.select("id", "text").join(F.broadcast(drawn), "id").select("text", "label")

    def lines(batches):
        for batch in batches:
            features, _, counts = line_features([t or "" for t in batch["text"]])
            yield pd.DataFrame({
                "label": batch["label"], "lines": counts,
                "features": [x.tobytes() for x in np.split(features, np.cumsum(counts)[:-1])]})

    rows = sample.mapInPandas(lines, "label int, lines long, features binary").toPandas()
    width = line_features([""])[0].shape[1]
    if not len(rows):
        return LineModel(np.zeros(width), 0.0, 0.0)
    features = np.frombuffer(b"".join(rows["features"]), dtype=float).reshape(-1, width)
    # Long texts are learnt from in pieces, which bounds the length of the chains.
    pieces = [(min(_TRAINING_LINES, lines - at), label)
              for lines, label in zip(rows["lines"], rows["label"])
              for at in range(0, lines, _TRAINING_LINES)]
    return fit(features, np.array([n for n, _ in pieces]), np.array([y for _, y in pieces]))


def quality_score(text: Column, model: LineModel) -> Column:
    """The score of a whole text; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size > _CHUNK_CHARS:
                found.append(model.scores(waiting))
                waiting, size = [], 0
        if waiting:
            found.append(model.scores(waiting))
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    return score(text)
