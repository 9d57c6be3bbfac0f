"""Find license wording in texts with templates of mandatory, optional and replaceable words.

All templates are compiled into one automaton over words. Its states are sets
of places in the templates: a mandatory word leads to the next place, an
optional region may be skipped, and a replaceable region takes up to a given
number of words of any kind. A text matches where the automaton reaches a
template's end, so every mandatory word stands exactly as written.

Hashes of word pairs tell where a template can begin at all; from there on the
automaton reads the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.llm.ngram_features import LOWER, WORD, Words
from pricewave.llm.text_arrays import flat_bytes, padded, text_blocks, with_text_columns

TEMPLATES = Path(__file__).with_name("license_templates.txt")
# Plain phrases that name a license; each place where one stands is counted.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_MARKUP = re.compile(r"\[|\]|\{(\d+)\}|([0-9a-z\u0080-\U0010ffff]+)")
# Stands for all words that no template mentions.
_OTHER = b""


@dataclass(frozen=True)
class Template:
    """A label and its wording in the template markup; ``phrase`` marks a plain phrase."""

    label: str
    wording: str
    phrase: bool = False


def read_templates(text: str) -> list[Template]:
    """Templates of a file: a ``== label`` line before each wording, comment lines start with #."""
    lines = [line for line in text.splitlines() if not line.startswith("#")]
    parts = re.split(r"^== (.+)$", "\n".join(lines), flags=re.MULTILINE)
    return [Template(label.strip(), wording) for label, wording in zip(parts[1::2], parts[2::2], strict=True)]


@lru_cache(maxsize=1)
def default_templates() -> tuple[Template, ...]:
    """The plain phrases and the templates that come with the library."""
    phrases = [Template(label, phrase, phrase=True) for phrase, label in PHRASES.items()]
    return (*phrases, *read_templates(TEMPLATES.read_text("utf-8")))


@dataclass
class TemplateAutomaton:
    """Templates compiled into places with three kinds of steps: on a word, on any word, and for free."""

    templates: list[Template]
    on_word: list[dict[bytes, int]] = field(default_factory=list)
    on_any: list[int | None] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)
    openings: list[tuple[bytes, bytes]] = field(default_factory=list)
    _known: set[bytes] = field(default_factory=set)
    _steps: dict[tuple[frozenset[int], bytes], frozenset[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for number, template in enumerate(self.templates):
            self._compile(number, template)
        self._begin = self._reachable(self.starts)

    def _place(self) -> int:
        self.on_word.append({})
        self.on_any.append(None)
        self.free.append([])
        return len(self.free) - 1

    def _compile(self, number: int, template: Template) -> None:
        at = self._place()
        self.starts.append(at)
        opened: list[int] = []
        opening: list[bytes] = []
        for mark in _MARKUP.finditer(template.wording.translate(_ASCII_LOWER)):
            if mark[2]:
                word, new = mark[2].encode(), self._place()
                self.on_word[at][word] = new
                self._known.add(word)
                if len(opening) < 2:
                    if opened:
                        raise ValueError(f"a template begins with two mandatory words: {template.label}")
                    opening.append(word)
                at = new
                continue
            if len(opening) < 2:
                raise ValueError(f"a template begins with two mandatory words: {template.label}")
            if mark[1]:
                last = self._place()
                for _ in range(int(mark[1])):
                    self.free[at].append(last)
                    new = self._place()
                    self.on_any[at] = new
                    at = new
                self.free[at].append(last)
                at = last
            elif mark[0] == "[":
                new = self._place()
                self.free[at].append(new)
                opened.append(at)
                at = new
            else:
                new = self._place()
                self.free[at].append(new)
                self.free[opened.pop()].append(new)
                at = new
        if opened or len(opening) < 2:
            raise ValueError(f"unfinished template: {template.label}")
        self.ends[at] = number
        self.openings.append((opening[0], opening[1]))

    def _reachable(self, places: Iterable[int]) -> frozenset[int]:
        """The places and all that free steps lead to."""
        found, todo = set(), list(places)
        while todo:
            place = todo.pop()
            if place not in found:
                found.add(place)
                todo += self.free[place]
        return frozenset(found)

    def _step(self, state: frozenset[int], word: bytes) -> frozenset[int]:
        key = (state, word if word in self._known else _OTHER)
        if key not in self._steps:
            after = [self.on_word[p].get(key[1]) for p in state] + [self.on_any[p] for p in state]
            self._steps[key] = self._reachable(p for p in after if p is not None)
        return self._steps[key]

    def matches(self, words: Iterator[bytes]) -> dict[int, int]:
        """Templates that match from the first word on, with the most words that each can take in."""
        state, found = self._begin, {}
        for read, word in enumerate(words, 1):
            state = self._step(state, word)
            if not state:
                break
            found.update((self.ends[place], read) for place in state if place in self.ends)
        return found


_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}

MATCH = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("phrase", T.BooleanType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("license_words", T.LongType()),
    T.StructField("license_matches", T.ArrayType(MATCH)),
]


def _covered(places: list[tuple[int, int]]) -> int:
    """How many words lie in at least one of the (start, length) places."""
    total = end = 0
    for start, length in sorted(places):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def scan_licenses(docs: DataFrame, templates: Iterable[Template] | None = None) -> DataFrame:
    """Add ``n_words``, ``license_words`` and ``license_matches`` to every document.

    Words are runs of digits, ASCII letters in lower case and characters above
    ASCII. ``license_matches`` lists label, phrase (whether it is a plain phrase),
    start and length in words of every match, by start; of one template's matches
    from one start the longest counts. ``license_words`` counts the words inside
    matches once each. ``templates`` replaces the library's own templates.

    Null and empty texts have no words and no matches. Texts are taken whole,
    however long. Repeated rows are treated alike, an empty table gives an
    empty one, and columns of the three names are replaced.
    """
    wanted = list(default_templates() if templates is None else templates)
    # Compiled here once, so that a faulty template fails before any task runs.
    TemplateAutomaton(wanted)

    def compute(texts: pa.Array) -> list[pa.Array]:
        automaton = TemplateAutomaton(wanted)
        pairs = np.unique(np.concatenate([_pair_codes(" ".join(map(bytes.decode, o)).encode()) for o in automaton.openings]))
        n_words, covered, matches, ends = [], [], [], [0]
        for flat, bounds in text_blocks(texts):
            data, owner = padded(flat, bounds, 1)
            data = LOWER[data]
            words = Words.of(data, owner, WORD)
            first = np.searchsorted(words.owner, np.arange(len(bounds)))
            n_words += np.diff(first).tolist()
            candidates = np.flatnonzero(np.isin(words.pair_codes(), pairs))
            cuts = np.searchsorted(candidates, first)
            for text in range(len(bounds) - 1):
                places = []
                for at in candidates[cuts[text] : cuts[text + 1]].tolist():
                    spans = zip(words.starts[at : first[text + 1]], words.ends[at : first[text + 1]])
                    found = automaton.matches(data[a:b].tobytes() for a, b in spans)
                    for number, length in sorted(found.items()):
                        matches.append((wanted[number].label, wanted[number].phrase, at - int(first[text]), length))
                        places.append((at, length))
                covered.append(_covered(places))
                ends.append(len(matches))
        columns = list(zip(*matches, strict=True)) or [()] * 4
        structs = pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64(), pa.int64()), strict=True)],
            MATCH.names,
        )
        return [pa.array(n_words, pa.int64()), pa.array(covered, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)]

    return with_text_columns(docs, FIELDS, compute)


def _pair_codes(text: bytes) -> np.ndarray:
    """Hashes of the neighbouring word pairs of one text."""
    data, owner = padded(*flat_bytes(pa.array([text], pa.binary())), 1)
    return Words.of(LOWER[data], owner, WORD).pair_codes()


def _joined_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document the places of plain license phrases, the labels found, and the share of license wording in it."""
    phrases = F.filter("license_matches", lambda m: m["phrase"])
    starts = F.transform("phrases", lambda m: m["start"])
    return (
        scan_licenses(docs.select("doc_id", "text"))
        .withColumn("phrases", phrases)
        .select(
            "doc_id",
            "n_words",
            F.size("phrases").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            _joined_labels(F.col("phrases")).alias("base_labels"),
            _joined_labels(F.col("license_matches")).alias("labels"),
            (F.col("license_words") / F.greatest("n_words", F.lit(1))).alias("score"),
        )
    )
