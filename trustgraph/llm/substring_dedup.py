"""Removal of passages that an earlier document, or an earlier part of the same one, holds.

Documents are parsed relative to an index of all documents, in the manner of relative
Lempel-Ziv: each is cut into factors, and factors that occur earlier become duplicate spans.

* Factors are cut at anchors, six-word runs chosen by their hash, so that equal passages are cut
  alike wherever they lie.  Every window of 20 words belongs to one anchor.
* The index is spread over the tasks by anchor; each holds one reference block, and a factor is
  looked up only in the block of its anchor.
* At its boundaries a factor may agree with an earlier one only in part.  Each carries a tag for
  every window in it, so those windows are checked one by one.
* A phrase that very many different passages share would make one block large, and its short tags
  unreliable.  Such anchors are counted first, and their windows are looked up one by one by their
  full hash, so they spread over all blocks.

A window is duplicate if its words also start earlier: in a document with a smaller id, or earlier
in the same one.  All its words are removed.  Windows are judged on the input, whatever is removed.

Repeats within the slice of text that a task works on are settled there, so a passage that a third
of all documents share costs one row for each slice, not for each document.

Defined results: a null or empty text has no words; texts of fewer than 20 words stay whole;
documents with a null id stay whole and are no reference; rows equal in id and text get equal
results; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved

WINDOW = 20
ANCHOR = 6
#: An anchor is busy with this many factors, as far as they lie in slices that hold several of them;
#: or with one in ``BUSY_SHARE`` of all factors, if that is more, so that the list stays short.
BUSY_FACTORS, BUSY_SHARE, _BUSY_IN_SLICE = 4096, 1_000_000, 8
_SLICE = 4 << 20
_FACTORS = "anchor bigint, doc_id bigint, version bigint, start int, lead int, words int, tags binary"
_SPANS = "doc_id bigint, version bigint, start int, words int"


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, where its anchor begins; and the hashes of all anchor runs.

    The anchor is the run in the window with the least hash, the leftmost of equal ones.
    """
    runs = arrays.hash_windows(hashes, anchor)
    low = np.uint64((1 << len(runs).bit_length()) - 1)
    least, size, width = (runs & ~low) | np.arange(len(runs), dtype=np.uint64), 1, window - anchor + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    return (least & low).astype(np.int64), runs


def _later(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which keys occur at an earlier place; the input is in order of document and start."""
    out = np.zeros(len(keys), bool)
    again = np.flatnonzero(arrays.repeated(keys))
    order, begins = arrays.group_equal(keys[again])
    at = again[order]
    first = np.repeat(at[begins], np.diff(np.append(begins, len(at))))
    out[at] = (docs[at] != docs[first]) | (starts[at] != starts[first])
    return out


def _factors(part: pa.RecordBatch, window: int, anchor: int, busy: np.ndarray) -> pa.RecordBatch:
    """Factors of a slice of documents that are new in it, and spans that repeat within it.

    Windows whose anchor is ``busy`` are factors of their own.
    """
    part = part.filter(part.column(0).is_valid())
    part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
    words = arrays.find_words(part.column(1))
    hashes = arrays.hash_words(words)
    at = arrays.window_starts(words, window)
    if len(at):
        anchors, runs = _anchors(hashes, window, anchor)
        anchors = anchors[at]
    else:
        anchors, runs = at, np.zeros(1, np.uint64)
    windows = arrays.hash_windows(hashes, window)[at]
    text = np.searchsorted(words.offsets, at, "right") - 1
    ids, starts = part.column(0).to_numpy()[text], at - words.offsets[text]
    later = _later(windows, ids, starts)
    alone = ~later & np.isin(runs[anchors], busy)
    anchors = np.where(later, -1, anchors)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(anchors) != 0) | (np.diff(text) != 0) | alone[1:]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(at)))
    done = later[first]
    data = words.data
    versions = np.array([zlib.crc32(data[a:b]) for a, b in zip(words.bytes_at, words.bytes_at[1:])], np.int64)
    tags = (windows >> np.uint64(32)).astype("<u4")[~later]
    ends = np.cumsum(np.where(done, 0, 4 * sizes))
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(done | alone[first], windows[first], runs[anchors[first]]).astype(np.int64)), pa.array(ids[first]),
        pa.array(versions[text[first]]), pa.array(starts[first], pa.int32()),
        pa.array(np.where(done | alone[first], 0, anchors[first] - at[first]), pa.int32()),
        pa.array(np.where(done, sizes + window - 1, 0), pa.int32()),
        pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(np.insert(ends, 0, 0).astype(np.int32)), pa.py_buffer(tags)])],
        ["anchor", "doc_id", "version", "start", "lead", "words", "tags"])


def _resolve(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of the factors whose windows occur earlier.  Rows come by anchor, id and start."""
    seen = [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)]  # first windows of the last anchor
    for batch in batches:
        anchor, ids, versions, start, lead, done = (batch.column(i).to_numpy() for i in range(6))
        ends = np.frombuffer(batch.column(6).buffers()[1], np.int32)[batch.column(6).offset:][:len(batch) + 1]
        sizes = np.diff(ends).astype(np.int64) // 4
        tags = np.frombuffer(batch.column(6).buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].view("<u4")
        row = np.repeat(np.arange(len(batch)), sizes)
        place = arrays.ranges(np.zeros(len(batch), np.int64), sizes)
        # Equal windows have the same anchor, at the same distance from their start.
        keys = arrays.mix(arrays.mix(anchor.astype(np.uint64))[row] + (lead[row] - place).astype(np.uint64))
        keys = arrays.mix(keys + tags)
        where = [keys, ids[row], start[row] + place]
        keys, docs, starts = (np.concatenate(x) for x in zip(seen, where))
        later = _later(keys, docs, starts)
        if len(row):
            last = np.append(np.ones(len(seen[0]), bool) & (anchor[0] == anchor[-1]), anchor[row] == anchor[-1])
            seen = [x[last & ~later] for x in (keys, docs, starts)]
        later = np.flatnonzero(later[len(later) - len(row):])
        new = np.ones(len(later), bool)
        new[1:] = (np.diff(later) != 1) | (np.diff(row[later]) != 0)
        first = np.flatnonzero(new)
        words = np.diff(np.append(first, len(later))) + window - 1
        at, whole = row[later[first]], np.flatnonzero(done)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(ids[whole], ids[at])), pa.array(np.append(versions[whole], versions[at])),
            pa.array(np.append(start[whole], start[at] + place[later[first]]), pa.int32()),
            pa.array(np.append(done[whole], words), pa.int32())], ["doc_id", "version", "start", "words"])


def busy_anchors(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> np.ndarray:
    """Anchors that very many different factors have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text", _SLICE):
            rows = _factors(part, window, anchor, np.zeros(0, np.uint64))
            anchors, n = np.unique(rows.column(0).to_numpy()[rows.column(5).to_numpy() == 0], return_counts=True)
            often = n >= _BUSY_IN_SLICE
            yield pa.RecordBatch.from_arrays([pa.array([None, *anchors[often].tolist()], pa.int64()),
                                              pa.array([n.sum(), *n[often]], pa.int64())], ["anchor", "n"])

    counts = saved(docs.select("doc_id", "text").mapInArrow(count, "anchor bigint, n bigint")
                   .groupBy("anchor").agg(F.sum("n").alias("n")), "passage-anchors")
    total = counts.where("anchor IS NULL").agg(F.sum("n")).first()[0] or 0
    least = max(BUSY_FACTORS, total / BUSY_SHARE)
    rows = counts.where(F.col("anchor").isNotNull() & (F.col("n") >= least)).collect()
    return np.array([r.anchor for r in rows], np.int64).astype(np.uint64)


def duplicate_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id``, ``version`` (CRC-32 of its text), and the first word and length of each span."""

    busy = busy_anchors(docs, window, anchor)

    def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_factors(part, window, anchor, busy) for part in arrays.slices(batches, "text", _SLICE))

    return (docs.select("doc_id", "text").mapInArrow(factorize, _FACTORS)
            .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(lambda batches: _resolve(batches, window), _SPANS))


def remove_duplicates(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and the ``kept`` words, single-spaced."""
    spans = duplicate_spans(docs, window).groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("words").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            words = arrays.find_words(part.column(1))
            lists = [part.column(i).fill_null([]) for i in (2, 3)]
            sizes = lists[0].value_lengths().to_numpy()
            starts, lengths = (x.flatten().to_numpy() for x in lists)
            removed = arrays.cover(len(words.starts), np.repeat(words.offsets[:-1], sizes) + starts, lengths)
            spaced = np.append(words.data, np.uint8(0x20))
            sizes = np.where(removed, 0, words.ends - words.starts + 1)
            kept = spaced[arrays.ranges(words.starts, sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            kept[ends[1:][~removed] - 1] = 0x20
            bounds = ends[words.offsets]
            texts = [kept[a:max(a, b - 1)].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words.counts), pa.array(arrays.per_text(words, removed)),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    version = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return (docs.select("doc_id", "text", version.alias("version")).join(spans, ["doc_id", "version"], "left")
            .select("doc_id", "text", "starts", "lengths")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document loses, and a digest of those that it keeps."""
    return (remove_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
