"""Language identification by prediction by partial matching.

For every language a context tree over bytes counts which byte follows each
context of up to ORDER bytes. The counts are frozen after training. A text is
coded with each tree: a byte seen in the longest known context costs
``-log2(count / (total + distinct))`` bits; otherwise an escape costs
``-log2(distinct / (total + distinct))`` and the next shorter context is tried,
down to a uniform choice of 256 bytes. The language with the shortest code wins.

The trees of all languages share one set of nodes, and each node stores its
code lengths with escapes already added up. Coding a byte is then a few table
lookups for all languages together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewave.llm.text_arrays import bounded_sample, padded, text_blocks, with_text_columns

ORDER = 3
UNDETERMINED = "und"
# Documents per language that the trees are grown from.
TRAINING_DOCUMENTS = 1_000
# Contexts of one length that may have children; rarer ones are leaves.
MAX_CONTEXTS = 40_000


def _grams(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every byte of every text, the byte with the ORDER bytes before it, packed into an integer."""
    data, _ = padded(flat, bounds, ORDER)
    packed = np.zeros(len(data), np.uint32)
    for back in range(ORDER + 1):
        packed[back:] |= data[: len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    lengths = np.diff(bounds)
    return packed[np.arange(len(flat)) + ORDER * (np.repeat(np.arange(len(lengths)), lengths) + 1)]


def count_grams(samples: DataFrame) -> pd.DataFrame:
    """How often each (ORDER + 1)-byte string occurs per language, over texts with their lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column(0).to_pylist()):
                texts = batch.column(1).filter(pa.compute.equal(batch.column(0), lang))
                for flat, bounds in text_blocks(texts):
                    grams, counts = np.unique(_grams(flat, bounds), return_counts=True)
                    columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counted = samples.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


@dataclass
class ContextTrees:
    """Shared nodes of all languages' trees; row 0 of every table stands for "not seen"."""

    languages: list[str]
    # children[k]: node of a (k + 1)-byte string, by the node of its first k bytes and its last byte.
    children: list[np.ndarray]
    # bits[k]: code length of a node's last byte in each language, escapes included.
    bits: list[np.ndarray]
    # escapes[k]: what leaving a context of k bytes costs in each language.
    escapes: list[np.ndarray]

    @classmethod
    def grow(cls, counted: pd.DataFrame) -> ContextTrees:
        languages = sorted(counted["lang"].unique())
        column = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
        grams, weight = counted["gram"].to_numpy(np.int64), counted["n"].to_numpy(np.float64)
        children, bits, escapes = [], [], []
        contexts = np.zeros(1, np.int64)
        for k in range(ORDER + 1):
            mask = (1 << 8 * (k + 1)) - 1
            # Strings that only precede others, such as the pads before a text, are contexts too.
            strings = np.union1d(grams & mask, grams >> 8 & mask if k < ORDER else [])
            strings = strings.astype(np.int64)
            at = np.searchsorted(strings, grams & mask)
            counts = np.zeros((len(strings), len(languages)))
            np.add.at(counts, (at, column), weight)
            # ``contexts`` are the strings of k bytes that may have children.
            parent = np.searchsorted(contexts, strings >> 8)
            known = (parent < len(contexts)) & (contexts[np.minimum(parent, len(contexts) - 1)] == strings >> 8)
            strings, counts, parent = strings[known], counts[known], parent[known]
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, parent, counts)
            np.add.at(distinct, parent, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                seen = -np.log2(counts / (total + distinct)[parent])
            # The same last byte after one byte less; a uniform choice if that string was pruned.
            shorter = cls._find(children, strings, k) if k else np.zeros(len(strings), np.int64)
            suffix = np.where(shorter[:, None] > 0, bits[-1][shorter] if k else 0.0, 8.0)
            length = np.where(counts > 0, seen, escape[parent] + suffix)
            table = np.zeros((len(contexts) + 1, 256), np.int32)
            table[parent + 1, strings & 255] = np.arange(1, len(strings) + 1)
            children.append(table)
            bits.append(np.vstack([np.zeros(len(languages)), length]).astype(np.float32))
            escapes.append(np.vstack([np.zeros(len(languages)), escape]).astype(np.float32))
            often = counts.sum(1)
            if len(strings) > MAX_CONTEXTS:
                # Only frequent strings stay contexts: renumber so that they come first.
                order = np.argsort(-often, kind="stable")
                keep = np.sort(order[:MAX_CONTEXTS])
                rest = np.sort(order[MAX_CONTEXTS:])
                new = np.concatenate([keep, rest])
                rank = np.empty(len(new) + 1, np.int32)
                rank[0] = 0
                rank[new + 1] = np.arange(1, len(new) + 1)
                children[-1] = rank[table]
                bits[-1] = bits[-1][np.concatenate([[0], new + 1])]
                contexts = strings[keep]
            else:
                contexts = strings
        return cls(languages, children, bits, escapes)

    @staticmethod
    def _find(children: list[np.ndarray], strings: np.ndarray, k: int) -> np.ndarray:
        """Nodes of the last k bytes of each string."""
        node = np.ones(len(strings), np.int64)
        for back in range(k - 1, -1, -1):
            table = children[k - 1 - back]
            node = np.where(node < len(table), table[np.minimum(node, len(table) - 1), strings >> 8 * back & 255], 0)
        return node

    def code_lengths(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language."""
        data, owner = padded(flat, bounds, ORDER)
        node = self.children[0][1][data]
        nodes = [node]
        for table in self.children[1:]:
            before = np.concatenate([np.zeros(1, np.int32), node[:-1]])
            # Nodes beyond the table are leaves.
            node = table[np.where(before < len(table), before, 0), data]
            nodes.append(node)
        cost = self.bits[ORDER][nodes[ORDER]]
        missing = np.flatnonzero(nodes[ORDER] == 0)
        for k in range(ORDER, 0, -1):
            # Leave the context of k bytes and try the byte after k - 1 bytes.
            context = nodes[k - 1][missing - 1]
            context[context >= len(self.escapes[k])] = 0
            cost[missing] += self.escapes[k][context] + self.bits[k - 1][nodes[k - 1][missing]]
            missing = missing[nodes[k - 1][missing] == 0]
        cost[missing] += self.escapes[0][1] + 8.0
        starts = bounds[:-1] + ORDER * np.arange(len(bounds) - 1)
        # The pads before each text carry no information.
        for pad in range(ORDER):
            cost[starts + pad] = 0.0
        return np.add.reduceat(cost, starts, axis=0, dtype=np.float64) if len(cost) else cost


def train_language_model(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Grow the trees from about ``per_language`` whole texts of each lang value.

    ``labelled`` has doc_id, lang and text; rows without a lang or text don't
    take part. The sample bounds what reaches the driver: counts of short
    strings, not texts.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = F.broadcast(bounded_sample(usable.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct())
    return ContextTrees.grow(count_grams(usable.join(chosen, "doc_id", "left_semi")))


def identify_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add lang_pred, score (the language's probability if all were equally likely before) and bits_per_byte.

    bits_per_byte is the text's code length in that language; a text in none of
    the languages takes about as many bits as its plain bytes, 8, or more.

    Only the text is looked at. A null text or one without a letter is
    UNDETERMINED with score 0 and no bits_per_byte, and so is every text if no language was
    learned. Ties go to the first language in code-point order. All other
    columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(texts: pa.Array) -> list[pa.Array]:
        model, names, scores, bits = shared.value, [], [], []
        lettered = pa.compute.fill_null(pa.compute.match_substring_regex(texts, r"\p{L}"), False).to_numpy(False)
        if not model.languages:
            lettered[:] = False
        else:
            for flat, bounds in text_blocks(texts):
                lengths = model.code_lengths(flat, bounds)
                names.append(lengths.argmin(1))
                bits.append(lengths.min(1) / np.maximum(np.diff(bounds), 1))
                scores.append(1 / np.exp2(lengths.min(1, keepdims=True) - lengths).sum(1))
        best = np.concatenate(names) if names else np.zeros(len(texts), np.int64)
        score = np.where(lettered, np.concatenate(scores) if scores else 0.0, 0.0)
        spent = pa.array(np.concatenate(bits) if bits else np.zeros(len(texts)), pa.float64(), mask=~lettered)
        known = np.array([*model.languages, UNDETERMINED], object)
        return [pa.array(known[np.where(lettered, best, len(known) - 1)], pa.string()), pa.array(score, pa.float64()), spent]

    fields = [T.StructField("lang_pred", T.StringType())]
    fields += [T.StructField(name, T.DoubleType()) for name in ("score", "bits_per_byte")]
    return with_text_columns(docs, fields, compute)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents that no model is trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on documents that aren't held out and predict the language of every text, however long.

    An empty table gives an empty one.
    """
    rows = docs.select("doc_id", "text", "lang").withColumn("held_out", held_out())
    trees = train_language_model(rows.where(~F.col("held_out")))
    return identify_language(rows.select("doc_id", "held_out", "text"), trees).drop("text")
