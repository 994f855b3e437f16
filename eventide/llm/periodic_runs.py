"""Passages that repeat themselves over and over, found in a grammar of the text.

A run is a stretch of words with a period: words that far apart are the same, at least four times over. Texts
are full of words and only few repeat, so runs are looked for where a grammar says that something does:

1. Re-Pair: pairs of neighbouring symbols that occur more than once in a text become a new symbol, the most
   frequent first, until no pair is left that occurs twice. What remains of the text is halved down to single
   symbols, so every place between two words is the seam of exactly one symbol, wherever it is used.
2. A run lies across the seam of the smallest symbol that holds it. On one side of the seam it spans two
   periods at least, so a period shows as a square that begins or ends at the seam. Each symbol's seam is
   searched once, however often the symbol is used.
3. A symbol's runs are those across its seam and those of its two parts. They are moved to every place where the
   symbol stands in the text, and stretches that lie in a longer one of the same period are merged into it.

The texts of an Arrow batch share these steps, as NumPy arrays over a few million characters at a time.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import mixed

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_CHARS = 2_000_000
CHUNK = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # period, start, end


class Grammar:
    """Symbols of several texts; ``words`` are numbers that no two texts share.

    Symbols from ``n_words`` on stand for two others each. ``rounds`` holds the first symbol of each round, and
    ``first`` a place where a symbol stands in the texts. ``sequence`` is what remains of them.
    """

    def __init__(self, words: np.ndarray, edges: np.ndarray, n_words: int) -> None:
        self.n_words, self.rounds = n_words, [n_words]
        self.left = self.right = self.first = np.zeros(0, dtype=np.int64)
        self.size = np.ones(n_words, dtype=np.int64)
        self.sequence, self.places = words, np.arange(len(words))
        last = np.zeros(len(words), dtype=bool)
        last[edges[1:][edges[1:] > edges[:-1]] - 1] = True
        open_pairs = ~last
        while open_pairs.any():
            open_pairs, last = self._replace(np.flatnonzero(open_pairs), last)
        self.last = last

    def _replace(self, at: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the pairs that begin ``at`` these places and are more frequent than those they overlap.

        Returns which pairs can still occur twice and which symbols end a text. A pair that occurs once
        can't come to occur twice unless one of its symbols changes.
        """
        n, sequence = len(self.size), self.sequence
        keys = sequence[at] * n + sequence[at + 1]
        _, own, times = np.unique(keys, return_inverse=True, return_counts=True)
        weight = np.zeros(len(sequence) + 2, dtype=np.uint64)
        usable = times[own] > 1
        # In a row of equal words every second pair overlaps the one before it.
        same = np.zeros(len(at), dtype=bool)
        same[1:] = (keys[1:] == keys[:-1]) & (at[1:] == at[:-1] + 1)
        if same.any():
            begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
            usable &= (np.arange(len(at)) - begin) % 2 == 0
            usable &= np.bincount(own, weights=usable)[own] > 1
        rank = (times[own].astype(np.uint64) << np.uint64(40)) | (mixed(keys.astype(np.uint64)) >> np.uint64(24))
        weight[at[usable] + 1] = rank[usable]
        here = weight[at + 1]
        chosen = usable & (here > weight[at]) & (here >= weight[at + 2])
        chosen &= np.bincount(own, weights=chosen)[own] > 1
        again = np.zeros(len(sequence), dtype=bool)
        again[at[usable]] = True
        if not chosen.any():
            return np.zeros(len(sequence), dtype=bool), last
        place = at[chosen]
        _, one, symbol = np.unique(own[chosen], return_index=True, return_inverse=True)
        left, right = sequence[place[one]], sequence[place[one] + 1]
        self.left, self.right = np.append(self.left, left), np.append(self.right, right)
        self.first = np.append(self.first, self.places[place[one]])
        self.size = np.append(self.size, self.size[left] + self.size[right])
        self.rounds.append(len(self.size))
        sequence[place] = n + symbol
        last[place] = last[place + 1]
        again[place] = True
        again[place[place > 0] - 1] = True
        keep = np.ones(len(sequence), dtype=bool)
        keep[place + 1] = False
        self.sequence, self.places, last = sequence[keep], self.places[keep], last[keep]
        return again[keep] & ~last, last

    def seams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Begin, seam and end of the symbols that halve what remains of each text, level by level."""
        begin = self.places
        end = begin + self.size[self.sequence]
        first = np.append(True, self.last[:-1]) if len(self.last) else self.last
        index = np.arange(len(begin)) - np.maximum.accumulate(np.where(first, np.arange(len(begin)), 0))
        while (odd := index % 2 == 1).any():
            right = np.flatnonzero(odd)
            yield begin[right - 1], begin[right], end[right]
            end[right - 1] = end[right]
            begin, end, index = begin[~odd], end[~odd], index[~odd] // 2


class SeamSearch:
    """Finds the runs across the seams of stretches of ``words``."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.powers = np.full(len(words) + 1, BASE, dtype=np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def __call__(self, begin: np.ndarray, seam: np.ndarray, end: np.ndarray) -> dict[int, list[Run]]:
        """Runs by the number of the stretch, each as far as the stretch goes."""
        most = (end - begin) // LEAST_PERIODS
        most[end - begin < LEAST_WORDS] = 0
        found: dict[int, list[Run]] = defaultdict(list)
        for after in (True, False):
            room = np.minimum(most, (end - seam if after else seam - begin) // 2)
            wide = np.flatnonzero(room)
            cuts = np.searchsorted(np.cumsum(room[wide]), np.arange(CHUNK, int(room.sum()) + 1, CHUNK))
            for part in np.split(wide, np.unique(cuts)):
                for i, periods in self._squares(part, seam, room, after):
                    self._extend(found[i], periods, int(begin[i]), int(seam[i]), int(end[i]), after)
        return {i: runs for i, own in found.items() if (runs := [
            run for run in own if run[2] - run[1] >= max(LEAST_WORDS, LEAST_PERIODS * run[0])])}

    def _squares(self, part: np.ndarray, seam: np.ndarray, room: np.ndarray,
                 after: bool) -> Iterator[tuple[int, np.ndarray]]:
        """The lengths at which the words beside the seam are followed (preceded) by the same words."""
        number = np.repeat(part, room[part])
        upto = np.cumsum(room[part])
        period = np.arange(1, len(number) + 1) - np.repeat(upto - room[part], room[part])
        at = seam[number]
        words = self.words
        like = words[at] == words[at + period] if after else words[at - 1] == words[at - 1 - period]
        number, period, at = number[like], period[like], at[like]
        low = at if after else at - 2 * period
        first = (self.sums[low + period] - self.sums[low]) * self.powers[period]
        equal = first == self.sums[low + 2 * period] - self.sums[low + period]
        number, period = number[equal], period[equal]
        if len(number):
            cuts = np.flatnonzero(np.diff(number)) + 1
            for i, own in zip(number[np.append(0, cuts)], np.split(period, cuts), strict=True):
                yield int(i), own

    def _extend(self, runs: list[Run], periods: np.ndarray, begin: int, seam: int, end: int, after: bool) -> None:
        """Add the run around each square; multiples of a period found already are passed over."""
        next_one = 0
        while next_one < len(periods):
            period = int(periods[next_one])
            low = seam if after else seam - 2 * period
            around = [run for run in runs if run[0] <= period and run[1] <= low and run[2] >= low + 2 * period]
            if not around:
                start = low - self._equal(low - 1, low + period - 1, -1, low - begin)
                stop = low + period + self._equal(low, low + period, 1, end - low - period)
                runs.append((period, start, stop))
                around = runs[-1:]
            reach = max(run[2] - seam if after else seam - run[1] for run in around) // 2
            next_one = max(next_one + 1, int(np.searchsorted(periods, reach, side="right")))

    def _equal(self, one: int, other: int, step: int, most: int) -> int:
        """How many words from ``one`` and ``other`` on are the same, going by ``step``."""
        done, width = 0, 32
        while done < most:
            width = min(2 * width, most - done)
            if step > 0:
                differ = self.words[one + done:one + done + width] != self.words[other + done:other + done + width]
            else:
                differ = (self.words[one - done - width + 1:one - done + 1]
                          != self.words[other - done - width + 1:other - done + 1])[::-1]
            if differ.any():
                return done + int(differ.argmax())
            done += width
        return done


def merged(runs: list[Run]) -> list[Run]:
    """Runs without those that lie in a longer one of the same period."""
    out: list[Run] = []
    for run in sorted(set(runs), key=lambda r: (r[0], r[1], -r[2])):
        if not out or out[-1][0] != run[0] or out[-1][2] < run[2]:
            out.append(run)
    return out


def word_runs(texts: list[list]) -> dict[int, list[Run]]:
    """The runs of each text (a list of words) that has any, by its number and in order of start and period."""
    edges = np.cumsum([0, *map(len, texts)])
    numbers, n_words = [], 0
    for text in texts:
        own = dict(zip(set(text), count(n_words), strict=False))
        n_words += len(own)
        numbers.append(map(own.__getitem__, text))
    words = np.fromiter(chain.from_iterable(numbers), dtype=np.int64, count=int(edges[-1]))
    search, grammar = SeamSearch(words), Grammar(words.copy(), edges, n_words)
    left, right, size = grammar.left, grammar.right, grammar.size

    seam = grammar.first + size[left]
    across = search(grammar.first, seam, grammar.first + size[n_words:])
    holds = np.zeros(len(size), dtype=bool)
    holds[n_words + np.fromiter(across, dtype=np.int64, count=len(across))] = True
    for low, high in zip(grammar.rounds, grammar.rounds[1:], strict=False):
        holds[low:high] |= holds[left[low - n_words:high - n_words]] | holds[right[low - n_words:high - n_words]]
    inside: dict[int, list[Run]] = {}
    for symbol in np.flatnonzero(holds).tolist():
        rule = symbol - n_words
        one, other, begin = int(left[rule]), int(right[rule]), int(grammar.first[rule])
        inside[symbol] = merged(
            [(p, a - begin, b - begin) for p, a, b in across.get(rule, ())] + inside.get(one, [])
            + [(p, a + int(size[one]), b + int(size[one])) for p, a, b in inside.get(other, ())])

    found = []
    for at in np.flatnonzero(holds[grammar.sequence]).tolist():
        place = int(grammar.places[at])
        found += [(p, a + place, b + place) for p, a, b in inside[int(grammar.sequence[at])]]
    for level in grammar.seams():
        found += chain.from_iterable(search(*level).values())
    by_text: dict[int, list[Run]] = defaultdict(list)
    for p, a, b in merged(found):
        text = int(np.searchsorted(edges, a, side="right")) - 1
        by_text[text].append((p, a - int(edges[text]), b - int(edges[text])))
    return {text: sorted(runs, key=lambda r: (r[1], r[0])) for text, runs in by_text.items()}


def _described(words: list[bytes], runs: list[Run]) -> tuple:
    """n_runs, start, length, period and thousandths of periods of the strongest run, and both hashes."""
    listed = "".join(f"{a},{b - a},{p}\n" for p, a, b in runs)
    best: tuple = (None,) * 4
    if runs:
        p, a, b = max(runs, key=lambda r: (Fraction(r[2] - r[1], r[0]), -r[1], -r[0]))
        best = (a, b - a, p, 1000 * (b - a) // p)
        keep = np.ones(len(words), dtype=bool)
        for p, a, b in runs:
            keep[a + p:b] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    text = b" ".join(words)
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text).hexdigest(), text


COLUMNS = {"n_runs": pa.int64(), "start": pa.int64(), "length": pa.int64(), "period": pa.int64(),
           "exponent_milli": pa.int64(), "runs_sha256": pa.string(), "collapsed_sha256": pa.string(),
           "collapsed": pa.string()}


def _run_finder(with_text: bool):
    names = list(COLUMNS)[:None if with_text else -1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, begin = batch.column(0), batch.column(1), 0
            while begin < batch.num_rows:
                end, chars, rows = begin, 0, []
                while end < batch.num_rows and (chars < SLICE_CHARS or end == begin):
                    text = (texts[end].as_py() or "").encode()
                    rows.append(text.split())
                    chars, end = chars + len(text), end + 1
                runs = word_runs(rows)
                described = zip(*(_described(words, runs.get(i, [])) for i, words in enumerate(rows)), strict=True)
                found = dict(zip(COLUMNS, described, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(begin, end - begin), *(pa.array(found[x], pa.binary() if x == "collapsed" else COLUMNS[x])
                                                       .cast(COLUMNS[x]) for x in names)], names=["id", *names])
                begin = end
    return find


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  with_text: bool = True) -> DataFrame:
    """Periodic runs of each row's text, and the text with every run cut down to one period.

    Words are separated by spaces and U+0009 to U+000D and compared as they are. A run has a smallest period and
    at least four times its length, and at least six words. Returns the id, ``n_runs``; ``start`` (word number
    from 0), ``length``, ``period`` and ``exponent_milli`` (thousandths of periods) of the run with the most
    periods, else null; ``runs_sha256`` (all runs as lines ``start,length,period``), ``collapsed_sha256`` and,
    unless switched off, ``collapsed``: the words left, joined by one space.

    A null text counts as empty and has no words. One result per row, repeated or not, with or without an
    id. Other columns are ignored. An empty table gives an empty result.
    """
    id_type = dict(docs.dtypes)[id_col]
    types = {pa.int64(): "long", pa.string(): "string"}
    schema = ", ".join(f"{name} {types[kind]}" for name, kind in list(COLUMNS.items())[:None if with_text else -1])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _run_finder(with_text), f"id {id_type}, {schema}").withColumnRenamed("id", id_col)
