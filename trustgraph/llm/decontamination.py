"""Benchmark passages in training documents, found with suffix arrays.

Every task looks up the windows of the documents it reads among those of the benchmark.  Where some
occur, it sorts the word suffixes of these documents and finds the place of each benchmark suffix
among them by binary search.  Neighbours in that order have the longest common beginnings, so they
give the longest verbatim match from each word on, and where it lies.  A document is contaminated
when at least one word in twenty lies in a matched window.

A window is 13 words, or the whole item if that is shorter.  Letters A-Z count as lower case;
words are runs of ASCII letters, digits and non-ASCII characters.

The benchmark goes to every task in blocks of at most ``BLOCK_BYTES`` of text, one pass over
the documents for each block, so neither its size nor the corpus is limited by memory.
Documents are never shuffled.  Memory grows with the words of a text, however often they repeat.

Defined results: a null or empty document has no words and is clean; items that are null or
hold no word match nothing; repeated documents are judged row by row; items with the same id
count as one, and a null id is left out of the list; other columns are ignored, or carried
along unchanged by ``remove_contaminated``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved, unused_name
from trustgraph.llm.quality_rules import suffix_array

WINDOW = 13
#: Benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 4 << 20

MATCHES = "array<struct<item:string,start:int,length:int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


@dataclass
class Texts:
    """The word hashes of many texts in a row, with an end mark after each that equals no other."""

    hashes: np.ndarray
    begins: np.ndarray  # where each text begins; one more than there are texts
    depth: int  # common beginnings are shorter than 2 ** depth words

    @classmethod
    def of(cls, words: arrays.Words, first_mark: int, depth: int) -> Texts:
        n = len(words.counts)
        marks = arrays.mix(np.arange(first_mark, first_mark + n, dtype=np.uint64))
        return cls(np.insert(arrays.hash_words(words, arrays.LOWER), words.offsets[1:], marks),
                   words.offsets + np.arange(n + 1), depth)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``length`` words begin, and their hashes."""
        at = arrays.ranges(self.begins[:-1], np.maximum(np.diff(self.begins) - length, 0))
        return at, arrays.hash_windows(self.hashes, length)[at]

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, at, "right") - 1

    @cached_property
    def blocks(self) -> list[np.ndarray]:
        """Hashes of all runs of 1, 2, 4 and so on words."""
        return [arrays.hash_windows(self.hashes, 1 << i) for i in range(self.depth)]


def common_words(a: Texts, i: np.ndarray, b: Texts, j: np.ndarray) -> np.ndarray:
    """How many words from ``i`` on in ``a`` are those from ``j`` on in ``b``."""
    common = np.zeros(len(i), np.int64)
    for power in reversed(range(b.depth)):
        left, right = a.blocks[power], b.blocks[power]
        fits = np.flatnonzero((i + common < len(left)) & (j + common < len(right)))
        common[fits[left[(i + common)[fits]] == right[(j + common)[fits]]]] += 1 << power
    return common


@dataclass
class Windows:
    """The different windows of one length in the benchmark, sorted by hash, and the items of each."""

    length: int
    hashes: np.ndarray
    begins: np.ndarray
    items: np.ndarray


@dataclass
class Benchmark:
    """A block of benchmark items."""

    window: int
    texts: Texts
    windows: list[Windows]  # full windows, and those of short items
    suffixes: np.ndarray  # where full windows begin, sorted by the words from there on
    keys: np.ndarray  # hashes of these windows

    @classmethod
    def of(cls, items: list[str | None], window: int = WINDOW) -> Benchmark:
        words = arrays.find_words(pa.array(items, pa.string()), arrays.NOT_ALPHANUMERIC)
        texts = Texts.of(words, 1 << 62, int(words.counts.max(initial=0)).bit_length())
        sizes = np.minimum(words.counts, window)
        found = []
        for length in np.unique(sizes[sizes > 0]).tolist():
            at, keys = texts.windows(length)
            items_at = texts.text_of(at)
            chosen = np.lexsort((items_at, keys))
            chosen = chosen[sizes[items_at[chosen]] == length]
            keys, items_at = keys[chosen], items_at[chosen]
            new = np.ones(len(keys), bool)  # an item counts once for equal windows
            new[1:] = (keys[1:] != keys[:-1]) | (items_at[1:] != items_at[:-1])
            hashes, begins = np.unique(keys[new], return_index=True)
            found.append(Windows(length, hashes, np.append(begins, new.sum()), items_at[new]))
        at, keys = texts.windows(window)
        full = np.full(len(texts.hashes), -1)
        full[at] = np.arange(len(at))
        suffixes = suffix_array(texts.hashes)[0]
        suffixes = suffixes[full[suffixes] >= 0]
        return cls(window, texts, found, suffixes, keys[full[suffixes]])


def _longest(docs: Texts, hits: np.ndarray, keys: np.ndarray, tests: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """The longest match from each word of ``hits`` on, and an item that holds it.

    A benchmark window begins at each of them; ``keys`` are the hashes of these windows.
    """
    some = np.unique(docs.text_of(hits))
    part = arrays.ranges(docs.begins[some], (docs.begins[some + 1] - docs.begins[some]))
    shard = Texts(docs.hashes[part], np.zeros(0, np.int64), tests.texts.depth)
    hits = np.searchsorted(part, hits)
    suffixes = suffix_array(shard.hashes)[0]
    wanted = tests.suffixes[np.isin(tests.keys, keys)]
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(suffixes))
    while len(still := np.flatnonzero(low < high)):
        middle = (low[still] + high[still]) // 2
        i, j = suffixes[middle], wanted[still]
        common = common_words(shard, i, tests.texts, j)
        less = shard.hashes[i + common] < tests.texts.hashes[j + common]
        low[still[less]] = middle[less] + 1
        high[still[~less]] = middle[~less]
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    after = np.searchsorted(low, rank[hits], "right")
    near = [wanted[np.clip(after - i, 0, len(wanted) - 1)] for i in (0, 1)]
    sizes = [common_words(shard, hits, tests.texts, j) for j in near]
    return np.maximum(*sizes), tests.texts.text_of(np.where(sizes[0] >= sizes[1], *near))


def search(words: arrays.Words, tests: Benchmark) -> tuple[np.ndarray, ...]:
    """Longest matches (document, item, first word, words), and each document's items (both)."""
    docs = Texts.of(words, 1 << 61, tests.texts.depth)
    matches, pairs = [np.zeros((4, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    for windows in tests.windows:
        at, keys = docs.windows(windows.length)
        which = np.minimum(np.searchsorted(windows.hashes, keys), len(windows.hashes) - 1)
        same = windows.hashes[which] == keys
        hits, which, keys = at[same], which[same], keys[same]
        if not len(hits):
            continue
        owner = docs.text_of(hits)
        doc, window = np.divmod(np.unique(owner * len(windows.hashes) + which), len(windows.hashes))
        sizes = windows.begins[window + 1] - windows.begins[window]
        pairs.append(np.unique([np.repeat(doc, sizes), windows.items[arrays.ranges(windows.begins[window], sizes)]], axis=1))
        if windows.length == tests.window:
            lengths, items = _longest(docs, hits, keys, tests)
        else:
            lengths, items = np.full(len(hits), windows.length), windows.items[windows.begins[which]]
        new = np.ones(len(hits), bool)  # else it is the rest of the match one word before
        new[1:] = (np.diff(hits) != 1) | (np.diff(lengths) != -1)
        matches.append(np.array([owner, items, hits - docs.begins[owner], lengths])[:, new])
    return *np.concatenate(matches, axis=1), *np.unique(np.concatenate(pairs, axis=1), axis=1)


def _lists(docs: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list of ``values`` for each of ``n`` documents, from rows in any order."""
    order = np.argsort(docs, kind="stable")
    ends = np.searchsorted(docs[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(pa.array(order)))


def _searcher(ids: list[str | None], tests: Benchmark, text: str, found: tuple[str, str],
              n_words: str, keep: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(ids, pa.string())
        for part in arrays.slices(batches, text):
            words = arrays.find_words(part.column(part.schema.get_field_index(text)),
                                      arrays.NOT_ALPHANUMERIC)
            docs, items, starts, lengths, owners, held = search(words, tests)
            rows = pa.StructArray.from_arrays([names.take(pa.array(items)), pa.array(starts, pa.int32()),
                                               pa.array(lengths, pa.int32())], ["item", "start", "length"])
            lists = [_lists(docs, rows, len(part)).cast(_MATCH_TYPE),
                     _lists(owners, names.take(pa.array(held)), len(part))]
            for i, name in enumerate(found):
                if name in part.schema.names:  # found by earlier passes
                    before = part.column(part.schema.get_field_index(name)).to_pylist()
                    lists[i] = pa.array([a + b for a, b in zip(before, lists[i].to_pylist())], lists[i].type)
            columns = [part.column(part.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), *lists], [*keep, n_words, *found])
    return run


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], found: tuple[str, str], n_words: str,
                 text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns ``keep`` of every document, and its number of words.

    ``found`` names two more columns: its longest matches, and the items that it holds windows of.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = docs.select(*dict.fromkeys([*keep, text]))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        kept = keep if last else list(dict.fromkeys([*keep, text]))
        fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
        out = out.mapInArrow(
            _searcher([r[0] for r in rows], Benchmark.of([r[1] for r in rows], window), text, found, n_words, kept),
            f"{fields}, `{n_words}` bigint, `{found[0]}` {MATCHES}, `{found[1]}` array<string>")
        if not last:
            out = saved(out, "benchmark-matches")
    return out


def words_hit(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        (seen["total"] + F.greatest(s["end"] - F.greatest(s["start"], seen["reach"]), F.lit(0))).alias("total"),
        F.greatest(seen["reach"], s["end"]).alias("reach")))["total"].cast("long")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: words hit, items found, the longest match, and the verdict."""
    items = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))
    return (find_matches(docs, benchmark, ["doc_id"], ("matches", "items"), "n_words", window=window,
                         block_bytes=block_bytes)
            .withColumns({"n_hit": words_hit(F.col("matches")), "items": items,
                          "longest_match": F.coalesce(F.array_max(F.col("matches")["length"]), F.lit(0))})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                    is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
                    "longest_match", "matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    matches, items, n_words = (unused_name(docs, name) for name in ("matches", "items", "n_words"))
    found = find_matches(docs, benchmark, docs.columns, (matches, items), n_words)
    return found.where(~is_contaminated(words_hit(F.col(matches)), F.col(n_words))).select(docs.columns)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """The contamination report of the whole ``documents`` table against ``benchmark``."""
    report = contamination_report(spark.read.parquet(f"{base}/documents.parquet"),
                                  spark.read.parquet(f"{base}/benchmark.parquet"))
    return report.drop("matches")
