"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full ones.  What remains is packed by best
fit, longest piece first: a segment tree indexed by remaining capacity finds the open sequence
that a piece fills most tightly.

Each task packs the documents that it reads, in groups of at most ``GROUP_TOKENS`` tokens, so
memory is bounded, no text is shuffled, and the share of padding does not depend on the size
of the corpus.  Sequence numbers are unique over all tasks.

Defined results: a null text counts as empty and gives just the end token; repeated rows are
packed like any others; a null ``doc_id`` is kept; other columns are ignored; an empty table
gives no sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Tokens that a task holds before it packs them.
GROUP_TOKENS = 8 << 20
#: Text of a task at least, in bytes, as far as the documents go: small tasks leave more padding.
TASK_BYTES = 8 << 20
#: Text that stands for one token, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces of text whose tokens a worker remembers.
CACHED_CHUNKS = 400_000

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")

#: Bytes after which a text may be cut in front of white space: ASCII that is not white space,
#: and bytes that end no non-ASCII white-space character.
_CUT_AFTER = np.array([0x20 < b < 0x7F or b > 0x7F for b in range(256)])
_CUT_AFTER[[c.encode()[-1] for c in map(chr, range(0x80, 0x3001)) if c.isspace()]] = False


class ChunkTokenizer:
    """Tokenizes many texts at once, each distinct chunk only once.

    A chunk is a run of white space with the word behind it.  Byte-level BPE never joins a
    word and the white space that follows it, so the tokens of a text are those of its chunks.
    """

    def __init__(self, ranks: bytes):
        """``ranks``: lines of a token in base64 and its id, lower ids merged first."""
        ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=SPECIAL_TOKENS)
        ids |= {text.encode(): i for text, i in SPECIAL_TOKENS.items()}
        self.token_bytes = np.zeros(max(ids.values()) + 1, np.int64)
        self.token_bytes[list(ids.values())] = [len(x) for x in ids]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.begins, self.sizes, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def _encode(self, data: np.ndarray) -> list[int]:
        return self.encoding.encode(data.tobytes().decode(), allowed_special="all")

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenize new chunks: those between two words as one text, those at an end alone."""
        inner = arrays.WHITE_SPACE[data[starts]] & _CUT_AFTER[data[ends - 1]]
        ids = np.array(self._encode(data[arrays.ranges(starts[inner], (ends - starts)[inner])]), np.int64)
        until = np.cumsum((ends - starts)[inner])
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), until) + 1
        sizes = np.empty(len(starts), np.int64)
        sizes[inner] = np.diff(last, prepend=0)
        alone = [self._encode(data[s:e]) for s, e in zip(starts[~inner], ends[~inner])]
        sizes[~inner] = [len(x) for x in alone]
        begins = np.empty(len(starts), np.int64)
        begins[inner] = last - sizes[inner]
        begins[~inner] = len(ids) + np.cumsum(sizes[~inner]) - sizes[~inner]
        self.begins = np.append(self.begins, begins + len(self.ids))
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, ids, np.array([i for x in alone for i in x], np.int64)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and how many each has."""
        data, at = arrays.utf8(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = arrays.WHITE_SPACE[data[1:]] & _CUT_AFTER[data[:-1]]
        cut[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        chunks = arrays.Words(data, starts, ends, np.searchsorted(starts, at), at)
        codes, distinct = pd.factorize(arrays.hash_words(chunks))
        if len(self.known) > CACHED_CHUNKS:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self.known.update(zip((keys[i] for i in new), range(len(self.begins), len(self.begins) + len(new))))
            self._learn(data, starts[first[new]], ends[first[new]])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[codes]
        sizes = self.sizes[rows]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[arrays.ranges(self.begins[rows], sizes)], np.diff(total[chunks.offsets])


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> ChunkTokenizer:
    """A worker keeps its tokenizer, and the chunks that it knows, from one task to the next."""
    return ChunkTokenizer(ranks)


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child has no larger capacities beside it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.tree[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece, none longer than ``capacity``."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, number = OpenSequences(capacity), count()
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence, room = tree.take_tightest(length) or (next(number), capacity)
        sequences[piece], offsets[piece] = sequence, capacity - room
        if room > length:
            tree.add(sequence, room - length)
    return sequences, offsets


def _packed(ids: list[int | None], tokens: np.ndarray, counts: np.ndarray, capacity: int,
            first: int) -> tuple[pa.RecordBatch, int]:
    """Cut and pack a group of documents; also returns the next free sequence number."""
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    starts = arrays.ranges(np.zeros(len(counts), np.int64), pieces) * capacity
    lengths = np.minimum(counts[doc] - starts, capacity)
    sequences, offsets = best_fit(lengths, capacity)
    ends = np.concatenate([[0], np.cumsum(lengths)])  # pieces lie in the order of the tokens
    binary = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(4 * ends), pa.py_buffer(tokens.astype("<u4"))]).cast(pa.binary())
    columns = {"doc_id": pa.array(ids, pa.int64()).take(pa.array(doc)), "start": starts,
               "length": lengths, "doc_tokens": counts[doc], "sequence_id": first + sequences,
               "offset": offsets, "ids": binary}
    return (pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64())
                                        for x in columns.values()], list(columns)),
            first + int(sequences.max()) + 1)


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies, and its token ids as little-endian uint32.

    ``ranks_file`` holds the vocabulary of a byte-level BPE in tiktoken's format.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _tokenizer(ranks)
        free = TaskContext.get().partitionId() << 40
        ids, tokens, counts, held = [], [], [], 0
        for part in arrays.slices(batches, "text"):
            found, sizes = tokenize(part.column(1))
            ids += part.column(0).to_pylist()
            tokens.append(np.insert(found.astype(np.int32), np.cumsum(sizes), end_token))
            counts.append(sizes + 1)
            held += len(tokens[-1])
            if held >= group_tokens:
                rows, free = _packed(ids, np.concatenate(tokens), np.concatenate(counts), capacity, free)
                yield rows
                ids, tokens, counts, held = [], [], [], 0
        if ids:
            yield _packed(ids, np.concatenate(tokens), np.concatenate(counts), capacity, free)[0]

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select("doc_id", "text").coalesce(1 + size // TASK_BYTES).mapInArrow(pack, PIECES)


def token_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return packing_digest(pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


def packing_digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their tokens."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
