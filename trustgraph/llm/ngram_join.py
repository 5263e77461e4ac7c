"""Near-duplicate documents: a similarity join on five-word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets is 0.8 or more.

1. Each document gets a MinHash signature.  Documents with equal n-gram sets become one class,
   and only classes are compared.
2. Signatures are cut into bands; classes that share a band are candidates.  The number of
   bands and of rows in each follows from the wanted recall.
3. Candidates are verified on their full n-gram sets.  The members of a large bucket are split
   into blocks, and each task compares two blocks, so no task holds a whole bucket.  A pair that
   shares several buckets counts in the first.
4. Tasks return, for each class, its number of links and one link towards the rest of its group,
   never all pairs.  Connected components join those into groups.

Defined results: a text of fewer than five words, but not none, is one n-gram; documents
without words, and those with a null id, are linked to nothing; rows that repeat an id share
its group only if their texts are similar; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved, unused_name
from trustgraph.operators.components import connected_components

NGRAM = 5
THRESHOLD = 0.8
#: Share of the pairs at exactly the threshold that become candidates; more of any closer pair.
RECALL = 0.9999
MAX_HASHES = 128
BLOCK_MEMBERS = 256


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that reach the recall with so many hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")
    return best


def ngram_sets(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every text in a row, and how many each text has."""
    words = arrays.find_words(texts)
    hashes = arrays.hash_words(words)
    grams, owners = [], []
    for length in range(1, n + 1):  # texts shorter than n words are one n-gram
        chosen = np.minimum(words.counts, n) == length
        at = arrays.window_starts(words, length)
        owner = np.searchsorted(words.offsets, at, "right") - 1
        at, owner = at[chosen[owner]], owner[chosen[owner]]
        if len(at):
            grams.append(arrays.hash_windows(hashes, length)[at])
            owners.append(owner)
    if not grams:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    grams, owners = grams[order], owners[order]
    keys = arrays.mix(grams ^ arrays.mix(owners.astype(np.uint64) + np.uint64(1)))
    again = np.flatnonzero(arrays.repeated(keys))
    order, first = arrays.group_equal(keys[again])
    keep = np.ones(len(grams), bool)
    keep[again] = False
    keep[again[order[first]]] = True
    return grams[keep], np.bincount(owners[keep], minlength=len(texts))


def _set_keys(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for each whole set, whatever the order of its members."""
    return arrays.mix(np.add.reduceat(arrays.mix(grams + np.uint64(1)), begins)).astype(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a hash of its n-gram set, and its band hashes; both null without words or id."""
    draws = arrays.mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(2, bands, rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            grams, sizes = ngram_sets(part.column(1))
            some = (sizes > 0) & part.column(0).is_valid().to_numpy(zero_copy_only=False)
            begins = (np.cumsum(sizes) - sizes)[sizes > 0]
            out = np.zeros((len(part), bands), np.uint64)
            keys = np.zeros(len(part), np.int64)
            if len(begins):
                keys[sizes > 0] = _set_keys(grams, begins)
            for band in range(bands if len(begins) else 0):
                key = np.full(len(begins), band, np.uint64)
                for row in range(rows):
                    drawn = (grams ^ draws[0, band, row]) * (draws[1, band, row] | np.uint64(1))
                    key = arrays.mix(key * np.uint64(31) + np.minimum.reduceat(drawn, begins))
                out[sizes > 0, band] = key
            ends = np.cumsum(np.where(some, bands, 0))
            lists = pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()),
                                             pa.array(out[some].reshape(-1).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys, mask=~some), lists],
                                             ["doc_id", "class", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, class bigint, bands array<bigint>")


def _candidate_buckets(classes: DataFrame) -> DataFrame:
    """``class``, ``bucket`` and the ``size`` of every bucket that holds several classes.

    Close documents share many bands; of buckets with the same members, one is enough.
    """
    members = classes.select("class", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("size"), F.min("class").alias("least"),
                    F.bit_xor(F.xxhash64("class")).alias("all")).where("size > 1")
               .groupBy("size", "least", "all").agg(F.min("bucket").alias("bucket")))
    return members.join(saved(buckets.select("bucket", "size"), "ngram-buckets"), "bucket")


def _sets_of(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` with the n-gram set of each class, as 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            grams, sizes = ngram_sets(part.column(0))
            begins = np.cumsum(sizes) - sizes
            some = sizes > 0
            keys = np.zeros(len(part), np.int64)
            if some.any():
                keys[some] = _set_keys(grams, begins[some])
            low = (grams >> np.uint64(32)).astype(np.uint32)
            sets = pa.array([low[b:b + n].tobytes() for b, n in zip(begins, sizes)], pa.binary())
            same = pa.array(some & (keys == part.column(1).to_numpy()))  # another row may have the id
            yield pa.RecordBatch.from_arrays([*part.columns[1:], sets],
                                             [*part.schema.names[1:], "grams"]).filter(same)

    joined = docs.select("doc_id", "text").join(candidates.withColumnRenamed("first_doc", "doc_id"), "doc_id")
    return joined.select("text", "class", "copies", "buckets").mapInArrow(
        collect, "class bigint, copies bigint, buckets array<struct<bucket:bigint,size:bigint>>, grams binary")


def overlaps(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """How many values each two sets share, in a square matrix."""
    codes, distinct = pd.factorize(np.concatenate(sets)) if sets else (np.zeros(0, int), [])
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, len(distinct), columns):
        part = slice(*np.searchsorted(codes, (begin, begin + columns)))
        block = np.zeros((len(sets), min(columns, len(distinct) - begin)), np.float32)
        block[rows[part], codes[part] - begin] = 1
        total += block @ block.T
    return total


def _verifier(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().drop_duplicates("class").sort_values("class")
        bucket, i, j = (int(frame[c].iloc[0]) for c in ("bucket", "i", "j"))
        sets = [np.frombuffer(g, np.uint32) for g in frame["grams"]]
        sizes = np.array([len(s) for s in sets])
        shared = overlaps(sets).astype(np.float64)
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(linked, False)
        block = frame["block"].to_numpy()
        if i != j:
            linked &= block[:, None] != block[None, :]
        if linked.any():  # a pair counts in the first bucket that it shares
            linked &= overlaps([np.array([x["bucket"] for x in b if x["bucket"] < bucket], np.int64)
                                for b in frame["buckets"]]) == 0
        classes, root = frame["class"].to_numpy(), np.arange(len(frame))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(1))
            if (least == root).all():
                break
            root = least
        some = linked.any(1)
        links = linked.astype(np.int64) @ frame["copies"].to_numpy()
        return pa.table({"class": classes[some], "root": classes[root][some], "links": links[some]})
    return verify


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                    block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """One row per document: ``class_id``, the least id in its group, and ``n_links``.

    ``n_links`` counts the other documents that are linked to it, copies included.
    """
    signed = saved(signatures(docs, *choose_bands(threshold, recall)), "ngram-signatures")
    classes = signed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"),
                                          F.first("bands").alias("bands"))
    candidates = (_candidate_buckets(classes).groupBy("class")
                  .agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))
                  .join(classes.select("class", "first_doc", "copies"), "class"))
    members = (_sets_of(docs, candidates).withColumn("of", F.explode("buckets"))
               .withColumn("blocks", F.ceil(F.col("of.size") / block_members).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("class", "copies", "buckets", "grams", "block", F.col("of.bucket").alias("bucket"),
                       F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    verified = saved(members.groupBy("bucket", "i", "j").applyInArrow(
        _verifier(threshold), "class bigint, root bigint, links bigint"), "ngram-links")
    roots = connected_components(verified.select("class", "root"))
    links = verified.groupBy("class").agg(F.sum("links").alias("links"))
    found = (classes.select("class", "first_doc", "copies").join(links, "class", "left")
             .where("copies > 1 OR links IS NOT NULL")
             .join(roots.withColumnRenamed("vertex", "class"), "class", "left")
             .withColumn("root", F.coalesce("root", "class")))
    least = found.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    groups = saved(found.join(saved(least, "ngram-groups"), "root").select(
        "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "ngram-groups")
    return (signed.join(groups, "class", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with only one row of each group: the first of those with the least id.

    Rows are told apart by a number of their own, since several may have the same id.
    """
    row = unused_name(docs, "row_number")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "ngram-rows")
    keyed = numbered.select(F.when(F.col("doc_id").isNotNull(), F.col(row)).alias("doc_id"), "text")
    grouped = saved(near_duplicates(keyed).where("n_links > 0").withColumnRenamed("doc_id", row)
                    .join(numbered.select(row, "doc_id"), row), "ngram-grouped")
    first = grouped.groupBy("class_id").agg(F.min(F.struct("doc_id", row))[row].alias(row))
    others = saved(grouped.select(row).join(first, row, "left_anti"), "ngram-others")
    return numbered.join(others, row, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
