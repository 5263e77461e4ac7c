"""Repetition rules for document quality, from suffix arrays.

The suffixes of a document that share their first words are sorted; neighbours in that order
have the longest common prefixes, and each prefix of ``min_repeat`` words or more is a repeated
passage at both places.  The union of those passages and the longest of them decide whether a
document is kept.

Each document is judged alone inside the task that reads it: nothing is shuffled, and hot
sources or copied documents cost no more than others.

Defined results: a null, empty or white-space text has no words and is rejected as too short;
repeated rows are judged row by row; null ids pass through; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trustgraph.llm import arrays

#: A repeated passage has at least this many words.
MIN_REPEAT = 8
MIN_WORDS = 20
#: Largest share of the words that may lie in repeated passages.
MAX_REPEATED = 0.3
#: Longest passage, in words, that a document may repeat.
MAX_LONGEST = 200

REPORT = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, longest_repeat bigint, base_failed boolean, kept boolean")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def suffix_array(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a row of words in sorted order, and the common words of neighbours.

    Each round sorts the suffixes that are still tied by twice as many words as the last one.
    """
    n = len(hashes)
    order, begins = arrays.group_equal(hashes)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(begins, np.diff(np.append(begins, n)))
    sizes = np.bincount(rank, minlength=n)
    tied, length = np.flatnonzero(sizes[rank] > 1), 1
    while len(tied):
        follows = np.zeros(len(tied), np.int64)
        inside = tied + length < n
        follows[inside] = rank[tied[inside] + length] + 1
        order, begins = arrays.group_equal(rank[tied] * (n + 1) + follows)
        tied = tied[order]
        old = rank[tied]
        old_begins = np.flatnonzero(np.insert(old[1:] != old[:-1], 0, True))
        in_old = begins - old_begins[np.searchsorted(old_begins, begins, "right") - 1]
        sizes = np.diff(np.append(begins, len(tied)))
        rank[tied] = np.repeat(old[begins] + in_old, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Common prefixes: take blocks of words while they agree, the largest blocks first.
    a, b, common = suffixes[:-1], suffixes[1:], np.zeros(max(n - 1, 0), np.int64)
    while length:
        blocks = arrays.hash_windows(hashes, length)
        i, j = a + common, b + common
        fits = np.maximum(i, j) < len(blocks)
        fits[fits] = blocks[i[fits]] == blocks[j[fits]]
        common[fits] += length
        length //= 2
    return suffixes, common


def repeated_passages(words: arrays.Words, least: int = MIN_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """The words at which repeated passages of ``least`` words or more begin, and their lengths.

    A passage repeats within its own text; the length is that of the longest one at the word.
    """
    text = words.text_of_word()
    # Words of different texts never match, so no common prefix runs over the end of a text.
    own = arrays.mix(arrays.hash_words(words) ^ arrays.mix(text.astype(np.uint64) + np.uint64(1)))
    again = arrays.repeated(arrays.hash_windows(own, least))
    with_repeats = np.zeros(len(words.counts), bool)
    with_repeats[text[:len(again)][again]] = True
    at = np.flatnonzero(with_repeats[text])
    suffixes, common = suffix_array(own[at])
    longest = np.maximum(np.append(common, 0), np.insert(common, 0, 0))[:len(at)]
    return at[suffixes[longest >= least]], longest[longest >= least]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for every text: words, their characters, symbols, repeated lines and passages."""
    words = arrays.find_words(texts)
    n = len(texts)
    starts, lengths = repeated_passages(words)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, np.searchsorted(words.offsets, starts, "right") - 1, lengths)

    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        return total[words.bytes_at[1:]] - total[words.bytes_at[:-1]]

    lines = arrays.find_words(texts, arrays.NEWLINE)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = lines.text_of_word()
    keys = arrays.mix(arrays.hash_words(lines) ^ arrays.mix(line_text.astype(np.uint64)))[with_word]
    order, first = arrays.group_equal(keys)
    later = np.ones(len(keys), bool)
    later[order[first]] = False
    return {
        "n_words": words.counts,
        "word_chars": bytes_in(~arrays.WHITE_SPACE & ~_CONTINUES),
        "n_symbols": bytes_in(_SYMBOLS),
        "n_dup_lines": np.bincount(line_text[with_word][later], minlength=n),
        "n_repeat_words": arrays.per_text(words, arrays.cover(len(words.starts), starts, lengths)),
        "longest_repeat": longest,
    }


def verdict(found: dict[str, np.ndarray], max_repeated: float = MAX_REPEATED,
            max_longest: int = MAX_LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the plain limits, and which are kept."""
    n, repeated = found["n_words"], found["n_repeat_words"]
    failed = (n < MIN_WORDS) | (100 * repeated > 30 * n)
    return failed, ~failed & (repeated <= max_repeated * n) & (found["longest_repeat"] <= max_longest)


def quality_report(docs: DataFrame, max_repeated: float = MAX_REPEATED,
                   max_longest: int = MAX_LONGEST) -> DataFrame:
    """One row per document with its counts and whether it is kept."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            found = measure(part.column(1))
            failed, kept = verdict(found, max_repeated, max_longest)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, found.values()), pa.array(failed), pa.array(kept)],
                ["doc_id", *found, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(judge, REPORT)


def keep_good_documents(docs: DataFrame, max_repeated: float = MAX_REPEATED,
                        max_longest: int = MAX_LONGEST) -> DataFrame:
    """The documents that pass the rules, with all their columns."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            texts = part.column(part.schema.get_field_index("text"))
            yield part.filter(pa.array(verdict(measure(texts), max_repeated, max_longest)[1]))

    return docs.mapInArrow(judge, docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality report of the whole ``documents`` table."""
    return quality_report(spark.read.parquet(f"{base}/documents.parquet"))
