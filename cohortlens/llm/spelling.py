"""Group spelling variants: words that one letter sets apart, each led to its usual form.

The vocabulary of the corpus is read as an automaton that accepts exactly its words, with
equal endings merged. Composed with a transducer that makes one edit, and with the automaton
again, it accepts exactly the pairs of words that one inserted, deleted or replaced letter
sets apart. Before the edit both copies of the automaton are in one state; after it they
must read the same letters, and what two states both accept is worked out once.

The composed machine is taken apart by where the edit lies. Each word is cut into pieces,
and words that agree in all but one piece start from one state of their own and are composed
in one task. Where too many words agree, that piece is cut again, down to two letters.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import broadcast_if_small

SHORTEST_WORD = 7
LEAST_COUNT = 2
# How much more often than a word its form must occur.
FORM_RATIO = 10
# One occurrence in so many is read with a letter missing.
SLIP_EVERY = 31
MOST_IN_GROUP = 20_000
LONGEST_PIECE = 64
_MOST_PIECES = 32
_FINE_PIECE = 2
_MOST_COUNTED = 500_000

# Latin-1 has one byte for each letter that a word may hold; all other characters become
# spaces, and only A to Z change case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32
                 for b in range(256))


def _slipped(run: str, start: int, every: int) -> str:
    """The run as it is read: with one letter missing if its checksum says so."""
    check = zlib.crc32(run.encode(), start)
    if check % every:
        return run
    at = check % len(run)
    return run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, shortest: int = SHORTEST_WORD,
                slip_every: int = SLIP_EVERY) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in texts of (id, text).

    Tasks count their own texts first and pass counts on whenever their table has grown to
    a stated size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                runs = Counter((text or "").encode("latin-1", "replace")
                               .translate(_LETTERS).split())
                start = zlib.crc32(f"{doc}:".encode())
                for run, n in runs.items():
                    if len(run) >= shortest:
                        word = _slipped(run.decode("latin-1"), start, slip_every)
                        if len(word) >= shortest:
                            found[word] += n
                if len(found) > _MOST_COUNTED:
                    yield table()
                    found.clear()
        yield table()

    return (docs.select(F.col("id").cast("string"), "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Acceptor:
    """The smallest automaton that accepts exactly the given words.

    A state is a number; ``steps`` holds its letters with the states they lead to, and
    ``final`` says whether a word may end there.
    """

    def __init__(self, words: list[str]) -> None:
        self.steps: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(words)

    def _state(self, words: list[str]) -> int:
        after = defaultdict(list)
        for word in words:
            if word:
                after[word[0]].append(word[1:])
        steps = {letter: self._state(rest) for letter, rest in after.items()}
        key = ("" in words, *sorted(steps.items()))
        if key not in self._known:
            self._known[key] = len(self.steps)
            self.steps.append(steps)
            self.final.append(key[0])
        return self._known[key]

    def shared(self, one: int, other: int) -> list[str]:
        """All endings that both states accept."""
        key = (one, other) if one < other else (other, one)
        if key not in self._shared:
            ends = [""] if self.final[one] and self.final[other] else []
            for letter in self.steps[one].keys() & self.steps[other].keys():
                ends += [letter + end for end in
                         self.shared(self.steps[one][letter], self.steps[other][letter])]
            self._shared[key] = ends
        return self._shared[key]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that one edit sets apart, once, the longer one first."""
        waiting = [("", self.start)]
        while waiting:
            before, state = waiting.pop()
            steps = sorted(self.steps[state].items())
            for i, (letter, after) in enumerate(steps):
                waiting.append((before + letter, after))
                for other, after_other in steps[i + 1:]:
                    for end in self.shared(after, after_other):
                        yield before + letter + end, before + other + end
                # Of a run of equal letters, the last one counts as the added one.
                for end in self.shared(after, state):
                    if not end.startswith(letter):
                        yield before + letter + end, before + end


def _grouped(words: DataFrame, shortest: int, most_in_group: int) -> DataFrame:
    """The words of (word, n) with each group in which they may meet a near word.

    Of two near words the shorter one has ``base`` letters. Its places are cut into pieces;
    from ``start`` to ``end`` the words of a group may differ.
    """
    def group(row: DataFrame) -> DataFrame:
        tail = F.col("base") - F.col("end")
        # The rest after the piece, counted from the end: the longer word has one more letter.
        return row.withColumn("group", F.xxhash64(
            "base", "start", "end", F.substring("word", F.lit(1), F.col("start")),
            F.when(tail > 0, F.right("word", tail)).otherwise("")))

    bases = F.filter(F.array(F.char_length("word"), F.char_length("word") - 1),
                     lambda base: base >= shortest)
    piece = F.greatest(F.least(F.ceil(F.col("base") / 2), F.lit(LONGEST_PIECE)),
                       F.ceil(F.col("base") / _MOST_PIECES)).cast("int")
    pieces = words.withColumn("base", F.explode(bases)).withColumn("piece", piece)
    cut = lambda first, last: F.explode(F.sequence(first, last - 1, F.col("piece")))
    coarse = group(pieces.withColumn("start", cut(F.lit(0), F.col("base")))
                   .withColumn("end", F.least(F.col("start") + F.col("piece"), F.col("base"))))
    large = (coarse.groupBy("group").count().where(F.col("count") > most_in_group)
             .select(F.col("group").alias("large")).checkpoint())
    marked = coarse.join(broadcast_if_small(large), F.col("group") == F.col("large"), "left")
    piece = F.when(F.col("large").isNull(), F.col("piece")).otherwise(_FINE_PIECE)
    last = F.col("last")
    return group(marked.withColumn("piece", piece).withColumnRenamed("end", "last")
                 .withColumn("start", cut(F.col("start"), last))
                 .withColumn("end", F.least(F.col("start") + F.col("piece"), last))) \
        .select("group", "word", "n", "base", "start", "end")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``group``, dealt out anew so that no group is divided."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch])
        if len(rows):
            groups = rows["group"].to_numpy()
            last = int(np.argmax(groups == groups[-1]))
            if last:
                yield rows[:last]
            waiting = rows[last:]
    if waiting is not None:
        yield waiting


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word: how many near words its group holds, and the most frequent one."""
    for rows in _whole_groups(batches):
        rows = rows[rows.duplicated("group", keep=False)]
        counts = dict(zip(rows["word"], rows["n"]))
        alike = defaultdict(list)
        for word, base, start, end in zip(rows["word"], rows["base"], rows["start"], rows["end"]):
            stop = len(word) - (base - end)
            alike[base, start, end, word[:start], word[stop:]].append(word[start:stop])
        near: Counter[str] = Counter()
        best: dict[str, tuple[int, str]] = {}
        for (base, start, end, before, after), middles in alike.items():
            if len(middles) < 2:
                continue
            # The automaton is followed one call a letter.
            sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * (end - start)))
            for pair in Acceptor(middles).near_pairs():
                # Two longer words meet in a group of their own length, and a letter added
                # at the end of a piece belongs to the next one.
                if len(pair[1]) > end - start or end < base and pair[0].startswith(pair[1]):
                    continue
                one, other = (before + middle + after for middle in pair)
                for word, neighbour in ((one, other), (other, one)):
                    near[word] += 1
                    rank = (-counts[neighbour], neighbour)
                    best[word] = min(best.get(word, rank), rank)
        if near:
            yield pd.DataFrame({"word": list(near), "near": list(near.values()),
                                "lead": [-best[w][0] for w in near],
                                "form": [best[w][1] for w in near]})


def near_words(words: DataFrame, shortest: int = SHORTEST_WORD,
               most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """The number of near words and the most frequent one, for words that have any.

    Takes distinct rows of (word, n) and returns ``word``, ``n_near``, ``best`` and
    ``best_n``; of equally frequent near words the first in code-point order is best.
    """
    grouped = _grouped(words, shortest, most_in_group)
    found = (grouped.repartition("group").sortWithinPartitions("group")
             .mapInPandas(_near_words, "word string, near long, lead long, form string"))
    return found.groupBy("word").agg(
        F.sum("near").alias("n_near"),
        F.min(F.struct((-F.col("lead")).alias("rank"), "form")).alias("first")) \
        .select("word", "n_near", F.col("first.form").alias("best"),
                (-F.col("first.rank")).alias("best_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the last word that the forms lead to.

    Counts grow at every step, so that no chain returns. Each pass doubles the steps taken.
    """
    led = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = led.join(onward, "root", "left")
        if longer.where("further IS NOT NULL").isEmpty():
            break
        led = longer.select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return forms.join(led, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shortest: int = SHORTEST_WORD, least_count: int = LEAST_COUNT,
                      form_ratio: int = FORM_RATIO, slip_every: int = SLIP_EVERY) -> DataFrame:
    """Every word of the texts with its usual form and the root that its forms lead to.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n``. A word's form is its most frequent near word if that occurs ``form_ratio``
    times as often; otherwise it is null and the word is its own root. Null and empty texts
    hold no words, repeated rows count as often as they occur, and an empty table gives no
    rows. A missing id counts as the id ``None``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = (word_counts(rows, shortest, slip_every).where(F.col("n") >= least_count)
             .checkpoint())
    near = near_words(words, shortest)
    usual: Column = F.col("best_n") >= F.col("n") * form_ratio
    forms = (words.join(near, "word", "left")
             .select("word", F.when(usual, F.col("best")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(usual, F.col("best_n")).alias("form_n")).checkpoint())
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
