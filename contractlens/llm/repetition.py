"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with a period `q`: words `q` apart are the same. It is
maximal, so no neighbouring word continues it. All runs of at least `least_words`
words and two periods are found, and all but their first period can be cut.

For each period `p`, a run of two periods or more covers two neighbouring points of
the grid 0, `p`, 2`p`, ... So only pairs of grid points are looked at, a harmonic sum
of them. From a pair with equal words, the longest common extensions onwards and
back give the run. They come from the suffixes at the positions of a difference
cover alone: any two positions reach two of these by the same few steps, over which
words are compared. The covered suffixes are sorted, and a sparse table gives the
least common prefix between any two.

Texts are handled in batches, concatenated, each on its own terms.

Defined cases: null and empty texts have no runs and keep their text; of all periods
of a run the smallest counts; repeated rows get equal results; an empty table gives
an empty result."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Every difference modulo COVER_OF occurs between two members of COVER.
COVER_OF, COVER = 7, (0, 1, 3)
BATCH_WORDS = 400_000
MOST_PAIRS = 4_000_000
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _steps_to_cover() -> np.ndarray:
    """Steps that take positions with residues `a` and `b` both into the cover."""
    return np.array([[min(s for s in range(COVER_OF) if {(a + s) % COVER_OF, (b + s) % COVER_OF} <= set(COVER))
                      for b in range(COVER_OF)] for a in range(COVER_OF)])


STEPS = _steps_to_cover()


class CommonExtensions:
    """Longest common extensions within the texts of `words`: word numbers from 1, with
    `COVER_OF` zeros after each text. `texts` numbers the text of each position."""

    def __init__(self, words: np.ndarray, texts: np.ndarray) -> None:
        self.words = words
        at = np.flatnonzero(np.isin(np.arange(len(words)) % COVER_OF, COVER) & (words > 0))
        self.place = np.full(len(words) + COVER_OF, -1, np.int64)
        self.place[at] = np.arange(len(at))
        levels = self._sort(at, texts[at])
        order = np.empty(len(at), np.int64)
        order[levels[-1]] = np.arange(len(at))
        self.rank = levels[-1]
        self.table = [self._common_prefixes(at, order, levels)]
        while (half := 1 << (len(self.table) - 1)) * 2 <= len(at):
            row = self.table[-1]
            self.table.append(np.minimum(row[:-half], row[half:]))

    def _sort(self, at: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
        """Ranks of the covered suffixes by their first 7, 14, 28, ... words, until no
        two are equal. Equal ones share the rank of the first of them."""
        bits = max(1, int(self.words.max(initial=0)).bit_length())
        fit, keys = max(1, 62 // bits), []
        for first in range(0, COVER_OF, fit):
            key = np.zeros(len(at), np.int64)
            for i in range(first, min(COVER_OF, first + fit)):
                key = key << bits | self.words[at + i]
            keys.append(key)
        keys = [texts, *keys]
        order = np.lexsort(keys[::-1])
        new = np.ones(len(at), bool)
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        rank = np.empty(len(at), np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        levels, reach = [rank], COVER_OF
        while True:
            tied = np.flatnonzero(np.bincount(rank, minlength=len(at))[rank] > 1)
            if not len(tied):
                return levels
            later = self.place[np.minimum(at[tied] + reach, len(self.place) - 1)]
            key = rank[tied] * (len(at) + 1) + np.where(later >= 0, rank[later] + 1, 0)
            by = np.argsort(key, kind="stable")
            key, tied = key[by], tied[by]
            new = np.append(True, key[1:] != key[:-1])
            group = np.append(True, rank[tied[1:]] != rank[tied[:-1]])
            i = np.arange(len(tied))
            first, start = np.maximum.accumulate(np.where(new, i, 0)), np.maximum.accumulate(np.where(group, i, 0))
            old, rank = rank, rank.copy()
            rank[tied] = old[tied] + first - start
            levels.append(rank)
            reach *= 2

    def _common_prefixes(self, at: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The common prefix of each suffix in sorted order and the one before it."""
        a, b = at[order[:-1]], at[order[1:]]
        found = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 2, -1, -1):
            x, y = self.place[a + found], self.place[b + found]
            same = (x >= 0) & (y >= 0)
            same[same] = levels[level][x[same]] == levels[level][y[same]]
            found[same] += COVER_OF << level
        found += self._compare(a + found, b + found, np.full(len(a), COVER_OF))
        return np.append(0, found)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from `a` and `b` are equal, up to `most`."""
        found, live = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            live = live[most[live] > step]
            left = self.words[a[live] + step]
            live = live[(left == self.words[b[live] + step]) & (left > 0)]
            found[live] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from positions `a` and `b` on are equal. The two are different
        positions of one text."""
        steps = STEPS[a % COVER_OF, b % COVER_OF]
        found = self._compare(a, b, steps)
        x, y = self.place[a + steps], self.place[b + steps]
        on = np.flatnonzero((found == steps) & (x >= 0) & (y >= 0))
        x, y = self.rank[x[on]], self.rank[y[on]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        for k in np.unique(level):
            mine = level == k
            row = self.table[k]
            found[on[mine]] += np.minimum(row[low[mine]], row[high[mine] + 1 - (1 << int(k))])
        return found


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its number in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _stretches(part: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end of each stretch of equal numbers, which are 0 or more."""
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    return zip(edges[:-1], edges[1:])


def grid_pairs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods of neighbouring grid points with equal words, in parts of
    about `MOST_PAIRS` pairs looked at."""
    text, period = _spread(sizes // 2)
    period += 1
    points = (sizes[text] - 1) // period
    for first, end in _stretches(np.cumsum(points) // MOST_PAIRS):
        of, k = _spread(points[first:end])
        of += first
        at = starts[text[of]] + k * period[of]
        same = np.flatnonzero(words[at] == words[at + period[of]])
        yield at[same], period[of[same]]


def find_runs(texts: list[np.ndarray], least_words: int = 12) -> list[np.ndarray]:
    """For each text, given as word numbers from 1, its runs as rows (start, length,
    period), by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    gap = np.zeros(COVER_OF, np.int64)
    words = np.concatenate([gap, *(part for t in texts for part in (t, gap))])
    starts = COVER_OF + np.cumsum(sizes + COVER_OF) - sizes - COVER_OF
    number = np.zeros(len(words), np.int64)
    number[starts] = 1
    number = np.cumsum(number)
    onwards, back, last = CommonExtensions(words, number), CommonExtensions(words[::-1].copy(), number[::-1]), len(words) - 1
    found = [np.zeros((0, 3), np.int64)]
    for at, period in grid_pairs(words, starts, sizes):
        ahead = onwards(at, at + period)
        behind = back(last - at + 1, last - at - period + 1)
        kept = ahead + behind >= np.maximum(period, least_words - period)
        at, period, ahead, behind = at[kept], period[kept], ahead[kept], behind[kept]
        found.append(np.unique(np.column_stack([at - behind, ahead + behind + period, period]), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also shows at multiples of its period; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    # An empty text starts where no word is, so it never holds a run.
    runs[:, 0] -= starts[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, each run cut to its first period."""
    if len(runs):
        cut = np.zeros(len(words) + 1, np.int64)
        np.add.at(cut, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cut, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(cut)[:-1] == 0).tolist()]
    return b" ".join(words)


def collapse_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = 12) -> DataFrame:
    """One row per document: its id, `n_words`, `runs` (start and length in words, and
    period) by start and period, and `collapsed`, its text with every run cut to its
    first period and words parted by single spaces."""

    def found(texts: list[bytes | None]) -> tuple[list, list, list]:
        numbers = defaultdict(count(1).__next__)
        words = [(t or b"").split() for t in texts]
        runs = find_runs([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in words], least_words)
        collapsed = [t if t is None else without_repeats(w, r) for t, w, r in zip(texts, words, runs)]
        return [len(w) for w in words], runs, collapsed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch):
                sizes, runs, texts = found(part.column(1).to_pylist())
                rows = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(rows[:, i].copy()) for i in range(3)], fields=list(RUN_TYPE))
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), spans)]
                yield pa.record_batch([*columns, pa.array(texts, pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr(f"`{id_col}`", f"cast(`{text_col}` as binary)").mapInArrow(run, schema)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts that hold about `BATCH_WORDS` words of six bytes."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)])
    for first, end in _stretches(np.cumsum(sizes) // (6 * BATCH_WORDS)):
        yield batch.slice(first, end - first)
