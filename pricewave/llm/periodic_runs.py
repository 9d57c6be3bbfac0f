"""Stretches of words that repeat with a period, found while the words are read.

The words of a text are appended one after another to a ``SquareCatcher``. For
every power of two it keeps catchers: fingerprints of completed blocks of that
many words. Each appended word completes one suffix per block size, which is
compared with the two catchers that may still wait for it. The first suffix
equal to a block, ``d`` words after it, shows a square: a stretch of at least
``2 * d`` words with period ``d``. Squares of one period that overlap belong to
one run, whose ends the words themselves then settle.

A text of n words takes about n log n comparisons, done for many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.llm.ngram_features import IS_SPACE, Words
from pricewave.llm.text_arrays import padded, text_blocks, with_text_columns

MIN_WORDS = 6
# A run holds its period at least this many times.
MIN_REPEATS = 4
# Words appended to the catchers at a time.
APPENDED = 1 << 16

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of blocks from those of their two halves."""
    code = left * _LEFT + right
    return (code ^ (code >> np.uint64(32))) * _RIGHT


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    done, step, most = 0, 16, min(len(a), len(b))
    while done < most:
        differ = np.flatnonzero(a[done : min(done + step, most)] != b[done : min(done + step, most)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, most), 2 * step
    return most


@dataclass
class Catchers:
    """The catchers of one block size, 2 * ``stride``, which see periods above ``stride`` and up to its double.

    A block starts at every multiple of ``stride``. It is settled by its first
    recurrence; one at most ``stride`` words away is the smaller catchers' business.
    """

    stride: int
    # Fingerprint of the suffix that starts at word ``first`` + i.
    prints: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first: int = 0
    # Settled blocks that suffixes still to come would be compared with.
    settled: frozenset[int] = frozenset()

    def compare(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare new suffixes with the blocks before them: starts and periods of the squares found."""
        stride, at = self.stride, self.first + len(self.prints)
        self.prints = np.concatenate([self.prints, new])
        starts = np.arange(max(at, 1), at + len(new))
        block = (starts - 1) // stride
        own = self.prints[starts - self.first]
        near = own == self.prints[block * stride - self.first]
        behind = np.maximum(block - 1, 0)
        far = (own == self.prints[behind * stride - self.first]) & (block > 0)
        low = int(block[0]) - 1 if len(block) else 0
        settled = np.zeros((int(block[-1]) - low + 1) if len(block) else 0, bool)
        settled[[b - low for b in self.settled if b >= low]] = True
        settled[block[near] - low] = True
        hits = np.flatnonzero(far)
        hits = hits[~settled[behind[hits] - low]]
        found, once = np.unique(behind[hits], return_index=True)
        periods = starts[hits[once]] - found * stride
        settled[found - low] = True
        if len(block):
            self.settled = frozenset((np.flatnonzero(settled[-2:]) + low + max(len(settled) - 2, 0)).tolist())
        return found * stride, periods

    def forget(self) -> None:
        """Drop fingerprints that nothing will be compared with any more."""
        keep = 4 * self.stride + 2
        if len(self.prints) > 2 * keep:
            self.first += len(self.prints) - keep
            self.prints = self.prints[-keep:]


class SquareCatcher:
    """Finds the runs of a growing sequence of word codes; periods up to ``longest_period`` are looked for."""

    def __init__(self, longest_period: int) -> None:
        self.size = 0
        self._words: list[np.ndarray] = []
        self._singles = np.zeros(0, np.uint64)
        self._levels: list[Catchers] = []
        while not self._levels or 2 * self._levels[-1].stride < longest_period:
            self._levels.append(Catchers(1 << len(self._levels)))
        self._squares: list[tuple[int, np.ndarray, np.ndarray]] = []

    def append(self, words: np.ndarray) -> int:
        """Take in the next words; returns how many squares they completed, those of period 1 aside."""
        self._words.append(words)
        self.size += len(words)
        found = 0
        halves, first = np.concatenate([self._singles, words]), self.size - len(words) - len(self._singles)
        self._singles = halves[-2:]
        for level in self._levels:
            half = level.stride
            at = level.first + len(level.prints)
            ready = halves[at - first :]
            level_new = _joined(ready[:-half], ready[half:]) if len(ready) > half else ready[:0]
            starts, periods = level.compare(level_new)
            if len(starts):
                self._squares.append((half, starts, periods))
                found += len(starts)
            halves, first = level.prints, level.first
        for level in self._levels:
            level.forget()
        return found

    def _stretches(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and period of the longest stretches that hold the squares."""
        same = np.concatenate([[False], words[1:] == words[:-1], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        yield from ((int(a), int(b) + 1, 1) for a, b in zip(edges[::2], edges[1::2], strict=True) if b + 1 - a >= MIN_REPEATS)
        for half in {half for half, _, _ in self._squares}:
            starts = np.concatenate([s for h, s, _ in self._squares if h == half])
            periods = np.concatenate([p for h, _, p in self._squares if h == half])
            order = np.lexsort((starts, periods))
            starts, periods = starts[order], periods[order]
            # Squares of one period from neighbouring blocks overlap by a period: one run.
            new = np.concatenate([[True], (periods[1:] != periods[:-1]) | (starts[1:] - starts[:-1] > 2 * half)])
            firsts = np.flatnonzero(new)
            lasts = np.concatenate([firsts[1:], [len(starts)]]) - 1
            for a, b, period in zip(starts[firsts].tolist(), starts[lasts].tolist(), periods[firsts].tolist(), strict=True):
                end = b + 2 * half + period
                end += _agreeing(words[end:], words[end - period :])
                a -= _agreeing(words[:a][::-1], words[: a + period][::-1])
                yield a, end, period

    def runs(self) -> np.ndarray:
        """The runs in all words so far: rows of start, length and period, by start, then period."""
        words = np.concatenate([*self._words, np.zeros(0, np.uint64)])
        found = {
            (start, end - start, period)
            for start, end, period in self._stretches(words)
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period)
        }
        return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def runs_of_texts(flat: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The runs of each text of a block of UTF-8 texts; words are separated by ASCII white space."""
    n_texts = len(bounds) - 1
    words = Words.of(*padded(flat, bounds, 1), ~IS_SPACE)
    first = np.searchsorted(words.owner, np.arange(n_texts + 1))
    # A code of its own before every text: no run crosses from one text into the next.
    codes = np.insert(words.hashes(), first[:-1], np.arange(1, n_texts + 1, dtype=np.uint64) * _RIGHT)
    catcher = SquareCatcher(int(np.diff(first).max(initial=0)) // MIN_REPEATS)
    for at in range(0, len(codes), APPENDED):
        catcher.append(codes[at : at + APPENDED])
    runs = catcher.runs()
    text_starts = first[:-1] + np.arange(1, n_texts + 1)
    cuts = np.searchsorted(runs[:, 0], text_starts)
    parts = np.split(runs, cuts[1:]) if n_texts else []
    return [part - [start, 0, 0] for part, start in zip(parts, text_starts, strict=True)]


def collapse(text: bytes, runs: np.ndarray) -> str:
    """The words joined by one space, each run cut down to its first period."""
    words = text.split()
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode()


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FIELDS = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    A run is a stretch of at least MIN_WORDS words whose smallest period fits
    into it MIN_REPEATS times and which no neighbouring word extends. Runs may
    overlap. ``runs`` lists start (counted in words from 0), length and period,
    by start, then period. ``collapsed`` is the text with every run cut down to
    its first period and white space between words replaced by one space.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Texts
    are taken whole, however long. Repeated rows are treated alike, an empty
    table gives an empty one, and columns of the two names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        runs = [r for flat, bounds in text_blocks(texts) for r in runs_of_texts(flat, bounds)]
        collapsed = [collapse((t.as_py() or "").encode(), r) for t, r in zip(texts, runs, strict=True)]
        table = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
        ends = np.cumsum([0, *map(len, runs)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields), pa.array(collapsed, pa.string())]

    return with_text_columns(docs, FIELDS, compute)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of all runs and of the collapsed text."""
    lines = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", *[r[n].cast("string") for n in ("start", "length", "period")]), F.lit("\n"))
    )
    found = find_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = -F.col("top.shorter"), F.col("top.period")
    return found.select(
        "doc_id",
        "n_runs",
        F.col("top.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
