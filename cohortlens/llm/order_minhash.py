"""Fingerprint texts by ordered minimum hashing, which reflects edit distance.

A text is seen as its runs of two words, each numbered by how often it has occurred so
far. A hash deals the numbered runs to 64 bins and ranks them. The two smallest of each
bin are taken in the order in which they stand in the text, and hashed together. Two texts
agree in a bin if they share both runs, in the same order; the share of such bins falls
with every insertion, deletion or move. A bin that was dealt fewer than two runs, as most
are in a short text, takes the two smallest of the whole text under a hash of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.columns import bound, words

RUN_WORDS = 2
BIN_BITS = 6
# A number holds a hash above and a place in the text below, up to 16 million words.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def _hash(value: Column) -> Column:
    return F.shiftright(value, _PLACE_BITS)


def _with_place(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("long"))


def _runs(tokens: Column) -> Column:
    """The hash and place of every run, in order of hash; few words make one run."""
    last = F.greatest(F.size(tokens) - RUN_WORDS, F.lit(0))
    return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: _with_place(
        F.xxhash64(*[F.get(tokens, i + j) for j in range(RUN_WORDS)]), i)))


def _numbered(runs: Column) -> Column:
    """Runs hashed anew with their occurrence number, in order of the new hash."""
    def numbered(run: Column, number: Column) -> Column:
        return _with_place(F.xxhash64(_hash(run), number.cast("long")),
                           run.bitwiseAND(F.lit(_PLACES)))

    def is_first(run: Column, i: Column) -> Column:
        return (i == 0) | (_hash(run) != _hash(F.get(runs, i - 1)))

    def later_ones(repeats: Column) -> Column:
        # The first of equal runs is no repeat, so neighbouring repeats are equal.
        starts = F.filter(repeats, lambda r, k: (k == 0) | (F.get(repeats, k - 1) != r - 1))
        ends = F.filter(repeats, lambda r, k: F.coalesce(F.get(repeats, k + 1) != r + 1, F.lit(True)))
        return F.flatten(F.zip_with(starts, ends, lambda start, end: F.transform(
            F.sequence(start, end), lambda i: numbered(F.get(runs, i), i - start + 2))))

    # Equal runs lie side by side, in the order of the text.
    firsts = F.transform(F.filter(runs, is_first), lambda run: numbered(run, F.lit(1)))
    repeats = F.filter(F.sequence(F.lit(0), F.size(runs) - 1),
                       lambda i: ~is_first(F.get(runs, i), i))
    return F.sort_array(F.concat(firsts, bound(repeats, later_ones)))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _smallest_two(runs: Column) -> Column:
    """The first two runs of each bin; bins lie side by side."""
    return F.filter(runs, lambda run, i: (i < 2) | (_bin(run) != _bin(F.get(runs, i - 2))))


def _entry(number: Column, run: Column, other: Column) -> Column:
    """A bin's number and the hash of its runs in text order; ``other`` may be null."""
    ahead = run.bitwiseAND(F.lit(_PLACES)) < other.bitwiseAND(F.lit(_PLACES))
    hashed = F.when(other.isNull(), F.xxhash64(_hash(run))) \
        .when(ahead, F.xxhash64(_hash(run), _hash(other))) \
        .otherwise(F.xxhash64(_hash(other), _hash(run)))
    return F.concat(F.lpad(F.hex(number), 2, "0"),
                    F.substring(F.lpad(F.hex(hashed), 16, "0"), 9, 8))


def _from_all(runs: Column, number: Column) -> Column:
    """The entry of a bin that chooses from all runs."""
    ranked = F.transform(runs, lambda run: _with_place(
        F.xxhash64(_hash(run), number), run.bitwiseAND(F.lit(_PLACES))))
    return bound(ranked, lambda every: bound(F.array_min(every), lambda least: _entry(
        number, least, F.array_min(F.filter(every, lambda run: run > least)))))


def _tuples(runs: Column) -> Column:
    """The entry of every bin, in order of their numbers."""
    def entries(dealt: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(1), F.size(dealt)), lambda i: F.coalesce(
            _bin(F.get(dealt, i)) == _bin(F.get(dealt, i - 1)), F.lit(False)))
        full = F.transform(pairs, lambda i: _bin(F.get(dealt, i)))
        every = F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long"))
        return F.array_sort(F.concat(
            F.transform(pairs, lambda i: _entry(
                _bin(F.get(dealt, i)), F.get(dealt, i - 1), F.get(dealt, i))),
            F.transform(F.array_except(every, full), lambda number: _from_all(runs, number))))

    return bound(_smallest_two(runs), entries)


def signature(text: Column) -> Column:
    """The signature of a whole text: an entry of ten hex digits for each bin.

    Equal texts have equal signatures. A text without words, or null, has no entries.
    """
    return bound(words(text), lambda tokens: F.when(
        F.size(tokens) > 0, bound(_runs(tokens), lambda runs: bound(
            _numbered(runs), _tuples)))
        .otherwise(F.array().cast("array<string>")))


def likeness(first: Column, second: Column) -> Column:
    """The share of bins, filled in either signature, that agree; two empty ones are alike."""
    bins = F.size(F.array_union(F.transform(first, lambda e: F.substring(e, 1, 2)),
                                F.transform(second, lambda e: F.substring(e, 1, 2))))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(first, second)) / bins)
