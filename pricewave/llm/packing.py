"""Pack tokenised documents into power-of-two sequences that never cross documents.

A document of n tokens is cut into full sequences of MAX_TOKENS and, for the
rest, one piece per set bit of its length (512, 256, ... 1). Every piece is a
sequence of its own whose length is a power of two, so nothing is padded and
attention never reaches into another document. Trainers batch sequences of one
length; ``write_buckets`` lays them out that way.

All work happens in the stage that reads the texts: no shuffle, and a lost task
only repeats its own documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_TOKENS = 1024
END_OF_DOCUMENT = 0

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Token ids gathered before a batch of pieces is handed over.
BATCH_TOKENS = 2_000_000


@lru_cache(maxsize=1)
def load_encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of 50,257 ids, read once per Python worker."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_dir: str) -> Tokenizer:
    """The same vocabulary in a slower form that takes any text."""
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def encode(tokenizer_dir: str, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers; special tokens count as such.

    The fast encoder gives up on white space that runs on for about a million
    characters. Such texts go through the slower one, which gives equal ids.
    """
    try:
        ids = load_encoding(tokenizer_dir).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = np.array(load_tokenizer(tokenizer_dir).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


def piece_lengths(n_tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Full sequences, then the powers of two that make up the rest, longest first."""
    full, rest = divmod(n_tokens, max_tokens)
    return [max_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    document's last one being END_OF_DOCUMENT. ``start`` counts the document's
    tokens before the piece, and ``offset``, the place within the sequence, is
    always 0. ``tokenizer_dir`` is a folder on every machine that holds the
    vocabulary; it defaults to the environment variable TOKENIZER_DIR.
    ``max_tokens`` is a power of two.

    Null and empty texts are one END_OF_DOCUMENT token. Repeated rows give
    sequences of their own, an empty table gives none, and extra columns are
    ignored.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows: list[int] = []
            starts: list[int] = []
            lengths: list[int] = []
            totals: list[int] = []
            ids: list[bytes] = []
            held = 0

            def table() -> pa.RecordBatch:
                columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
                columns += [pa.array(x, pa.int64()) for x in (starts, lengths, totals)] + [pa.array(ids, pa.binary())]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

            for row, text in enumerate(batch.column(1)):
                tokens = encode(folder, text.as_py() or "") + end
                total, at = len(tokens) // 4, 0
                for length in piece_lengths(total, max_tokens):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(tokens[4 * at : 4 * (at + length)])
                    at += length
                held += total
                if held >= BATCH_TOKENS:
                    yield table()
                    rows, starts, lengths, totals, ids, held = [], [], [], [], [], 0
            if rows:
                yield table()

    pieces = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    )
    # Every piece is a sequence; its number holds the task's and counts on within it.
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new folder, one subfolder per sequence length."""
    sequences.write.partitionBy("length").parquet(path)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids instead of the ids."""
    return pack_documents(docs, tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
