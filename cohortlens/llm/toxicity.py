"""Score documents by abusive words, misspelled ones included.

The lexicon is learnt from labelled documents. It holds words, and stems with any ending,
that toxic texts use far more than others. Surroundings count once, however often they are
repeated, so that copies of a text lend its words no weight.

All entries form one trie. Its intersection with the Levenshtein automata of the entries
reads a word letter by letter and knows which entries it can still become with one letter
inserted, deleted or replaced. Sets of such possibilities become states when a text first
needs them. A misspelling that clean texts use as a word of its own counts as that word.

Each match is weighed by the words around it: a quoted or reported insult says less than a
direct one. A logistic model of a text's weight, in all and for its length, gives its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import bound

TRAINING_DOCUMENTS = 8_000
MOST_ENTRIES = 10_000
# Entries shorter than this must be matched as they are.
SHORTEST_MISSPELLED = 5
SHORTEST_STEM, LONGEST_STEM = 4, 24
# How many times more often toxic texts must use an entry, beyond reasonable doubt.
LEAST_RATIO = 6.0
DOUBT = 2.0
# What is left of a match's weight after an edit, and inside a quotation.
MISSPELLED_WEIGHT, QUOTED_WEIGHT = 0.7, 0.2
CONTEXT_CHARS = 60
_MOST_STATES = 200_000

WORD = re.compile(r"[^\W\d_]+")
_QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’"}
# Words that introduce what somebody else said, or speak of a word as a word.
REPORTING = frozenset("""
    said says wrote writes called calls quote quoted quotes word words term insult insults slur
    sagte schrieb nannte zitat wort begriff beleidigung
    dit écrit appelé citation mot terme insulte
    dijo escribió llamó cita palabra término insulto""".split())


@dataclass
class Lexicon:
    """Entries with their weights; an entry that ends in ``*`` is a stem.

    ``usual`` holds words close to an entry that clean texts use as well.
    """

    weights: dict[str, float]
    usual: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        # The steps from each node of the trie, and the word and the stem that it ends.
        self._steps: list[dict[str, int]] = [{}]
        self._ends: list[dict[bool, str]] = [{}]
        for entry in self.weights:
            node = 0
            for letter in entry.removesuffix("*"):
                if letter not in self._steps[node]:
                    self._steps[node][letter] = len(self._steps)
                    self._steps.append({})
                    self._ends.append({})
                node = self._steps[node][letter]
            self._ends[node][entry.endswith("*")] = entry
        self._letters = {letter for steps in self._steps for letter in steps}
        self._states: dict[frozenset, tuple[dict[str, frozenset], tuple[str, int] | None]] = {}
        self._start = self._closed({(0, 0)})

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """The places with those that a missing letter leads to.

        A place is a node of the trie with the edits so far. The negative of a node stands
        for its stem with any letters after it.
        """
        return frozenset(places | {(after, 1) for node, edits in places if edits == 0 and node >= 0
                                   for after in self._steps[node].values()})

    def _after(self, places: frozenset, letter: str) -> frozenset:
        found = set()
        for node, edits in places:
            if node < 0:
                found.add((node, edits))
                continue
            after = self._steps[node].get(letter)
            if after is not None:
                found.add((after, edits))
                if edits == 0 and True in self._ends[after]:
                    found.add((-after, 0))
            if edits == 0:
                found |= {(node, 1), *((other, 1) for other in self._steps[node].values())}
        return self._closed(found)

    def _accepted(self, places: frozenset) -> tuple[str, int] | None:
        """The best entry for a word that ends here, with its edits: exact, then longest."""
        found = []
        for node, edits in places:
            entry = self._ends[abs(node)].get(node < 0)
            if entry and (edits == 0 or len(entry) >= SHORTEST_MISSPELLED):
                found.append((edits, -len(entry), entry))
        return (min(found)[2], min(found)[0]) if found else None

    def _state(self, places: frozenset) -> tuple[dict[str, frozenset], tuple[str, int] | None]:
        state = self._states.get(places)
        if state is None:
            if len(self._states) >= _MOST_STATES:
                self._states.clear()
            state = self._states[places] = ({}, self._accepted(places))
        return state

    def match(self, word: str) -> tuple[str, int] | None:
        """The entry that a lower-case word is, with the number of edits, or null."""
        places = self._start
        for letter in word:
            steps = self._state(places)[0]
            letter = letter if letter in self._letters else ""
            after = steps.get(letter)
            if after is None:
                after = steps[letter] = self._after(places, letter)
            if not after:
                return None
            places = after
        found = self._state(places)[1]
        return None if found and found[1] and word in self.usual else found

    def weight(self, text: str) -> tuple[float, int]:
        """The weight of all matches in a text, each judged by its surroundings, and its words."""
        lower = text.lower()
        words = WORD.findall(lower)
        matched = {word: found for word in set(words) if (found := self.match(word))}
        if not matched:
            return 0.0, len(words)
        total = 0.0
        for place in WORD.finditer(lower):
            if found := matched.get(place.group()):
                entry, edits = found
                total += (self.weights[entry] * MISSPELLED_WEIGHT ** edits
                          * (QUOTED_WEIGHT if is_quoted(lower, *place.span()) else 1.0))
        return total, len(words)


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a word is quoted or reported, judged by the characters around it."""
    before = text[max(0, start - CONTEXT_CHARS):start].rpartition("\n")[2]
    after = text[end:end + CONTEXT_CHARS].partition("\n")[0]
    for opening, closing in _QUOTES.items():
        at = before.rfind(opening)
        if at >= 0 and not any(c in before[at + 1:] for c in closing) \
                and (opening not in closing or before.count(opening) % 2) \
                and any(c in after for c in closing):
            return True
    return any(word in REPORTING for word in WORD.findall(before)[-3:])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return _probability(_features([self.lexicon.weight(t) for t in texts]) @ self.coefficients)


def _features(weighed: list[tuple[float, int]]) -> np.ndarray:
    weight, words = np.array(weighed, dtype=float).reshape(-1, 2).T
    return np.column_stack([np.ones(len(weight)), np.log1p(weight),
                            np.log1p(100 * weight / (words + 50))])


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _fitted(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression with a slight pull towards zero, by Newton steps."""
    values, pull = np.zeros(features.shape[1]), 0.1 * np.eye(features.shape[1])
    for _ in range(50):
        chance = _probability(features @ values)
        slope = features.T @ (labels - chance) - pull @ values
        step = np.linalg.solve((features.T * (chance * (1 - chance))) @ features + pull, slope)
        values = values + step
        if np.abs(step).max() < 1e-8:
            break
    return values


def _word_table(sample: DataFrame) -> DataFrame:
    """In how many different surroundings toxic and clean texts use each word."""
    def places(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.xxhash64(
            F.get(words, i - 1), word, F.get(words, i + 1)).alias("around")))

    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    return (sample.select("label", F.explode(bound(words, places)).alias("place"))
            .select("label", "place.*").distinct()
            .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"),
                                 F.count_if(F.col("label") == 0).alias("clean")))


def _judged(counts: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """Add ``weight``: how much more toxic texts use an entry, less two standard errors."""
    rate = lambda name, total: F.log((F.col(name) + 0.5) / (total + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    return counts.withColumn("weight", rate("toxic", totals[0]) - rate("clean", totals[1])
                             - DOUBT * error)


def _entries(words: DataFrame, totals: tuple[int, int], most_entries: int) -> dict[str, float]:
    """The telling words and stems, without those that another entry makes needless."""
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.char_length("word"), F.lit(LONGEST_STEM)))
    stems = F.when(F.char_length("word") >= SHORTEST_STEM, F.transform(lengths, lambda n: F.concat(
        F.substring("word", F.lit(1), n), F.lit("*")))).otherwise(F.array().cast("array<string>"))
    counts = (words.select(F.explode(F.concat(F.array("word"), stems)).alias("entry"),
                           "toxic", "clean")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    found = (_judged(counts, totals).where(F.col("weight") >= float(np.log(LEAST_RATIO)))
             .orderBy(F.desc("weight"), "entry").limit(most_entries).collect())
    rows = {row["entry"]: row for row in found}
    stems_of = {entry: [stem for n in range(SHORTEST_STEM, len(entry) + 1)
                        if (stem := entry.removesuffix("*")[:n] + "*") in rows and stem != entry]
                for entry in rows}
    # A stem with a single continuation says no more than that one does.
    needless = {stem for entry, stems in stems_of.items() for stem in stems
                if rows[stem]["toxic"] == rows[entry]["toxic"]
                and rows[stem]["clean"] == rows[entry]["clean"]}
    return {entry: row["weight"] for entry, row in rows.items() if entry not in needless
            and not any(rows[stem]["weight"] >= row["weight"] for stem in stems_of[entry]
                        if stem not in needless)}


def train(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS,
          most_entries: int = MOST_ENTRIES) -> ToxicityModel:
    """Learn lexicon and score from documents (id, text) with labels (id, label), 1 being toxic.

    At most ``most_documents`` labels are used, drawn by a hash of the id. Null labels and
    texts are left out. Without any labelled document every text scores one half.
    """
    drawn = (labels.where("label IS NOT NULL").select("id", "label")
             .orderBy(F.xxhash64("id"), "label").limit(most_documents))
    sample = docs.select("id", "text").where("text IS NOT NULL") \
        .join(F.broadcast(drawn), "id").select("text", "label")
    words = _word_table(sample).checkpoint()
    totals = tuple(words.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                             F.coalesce(F.sum("clean"), F.lit(0))).first())
    lexicon = Lexicon(_entries(words, totals, most_entries))

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.match(word) for word in batch["word"]]
            yield batch[[bool(f and f[1]) for f in found]]

    usual = _judged(words.where("clean > 0"), totals).where("weight < 0").select("word")
    close = usual.mapInPandas(misspelled, "word string").collect()
    lexicon = Lexicon(lexicon.weights, frozenset(row["word"] for row in close))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.weight(text) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "weight": [w for w, _ in found],
                                "words": [n for _, n in found]})

    rows = sample.mapInPandas(weighed, "label int, weight double, words long").toPandas()
    features = _features(list(zip(rows["weight"], rows["words"])))
    return ToxicityModel(lexicon, _fitted(features, rows["label"].to_numpy(dtype=float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a whole text, from 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([text or "" for text in texts]), dtype=float)

    return score(text)
