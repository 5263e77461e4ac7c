"""How the vocabulary of each source differs from that of the other sources of its language.

Every source has a smoothed share of each word, in whole billionths, and two sources are compared by
the chi-square distance of their shares over all words of the language.  Most words are missing from
most sources, so nearly all summands of a pair of sources are those of a word that neither has.  The
sum is taken as if this held for all words, and then corrected:

* for words that one of the two has, from counts of how many words have each share in a source;
* for words that both have, by a frequent-pattern tree (Han, Pei and Yin, *Mining Frequent Patterns
  without Candidate Generation*, SIGMOD 2000).  Each word is a path of the sources that have it, with
  their shares.  Words with equal beginnings share nodes, and a node and an ancestor are corrected
  once for all words below them.

Words are counted within tasks before they are shuffled, so a hot source or word costs no more than
others.  Paths are spread over tasks by range, and each task builds the trees of its own range.  All
numbers are whole, and exact while a language has fewer than a billion words.  The report grows with
the square of the number of sources of a language.

Defined results: null texts, languages and sources count as empty ones; repeated rows are documents of
their own; other columns are ignored; an empty table gives no rows.  A language without frequent words
still compares its sources, with a distance of 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved

#: Documents of a language that must hold a word.
MIN_DOCUMENTS = 3
#: Length of the list of words that a source uses more than its language does.
TOP_WORDS = 200
SCALE = 1_000_000_000

_NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_COUNTS = "lang string, source string, term string, n bigint, n_docs bigint"


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each word, for each language and source of a slice of texts."""
    lang, source, text = batch.columns
    words = arrays.find_words(text, _NOT_LETTER)
    at = words.text_of_word()
    groups = pa.chunked_array([pc.binary_join_element_wise(lang, source, "\0")]).combine_chunks()
    group = groups.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    keys = arrays.hash_words(words, arrays.LOWER) ^ arrays.mix(group + np.uint64(1))[at]
    order, first = arrays.group_equal(keys)
    new = np.ones(len(order), bool)  # the first time that a text has the word
    new[1:] = at[order][1:] != at[order][:-1]
    new[first] = True
    some = order[first]
    n_docs = np.add.reduceat(new.astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    return pa.record_batch([lang.take(at[some]), source.take(at[some]), arrays.spell(words, some, arrays.LOWER),
                            np.diff(np.append(first, len(order))), n_docs],
                           ["lang", "source", "term", "n", "n_docs"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_count_slice, arrays.slices(batches, "text", 8 * arrays.SLICE_BYTES))


def frequent_words(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n, lang_n, leads``: words in enough documents, with their occurrences.

    ``leads`` is true for one source of each word.  ``docs`` has the columns ``lang``, ``source`` and
    ``text``, the first two without nulls.
    """
    of_word = Window.partitionBy("lang", "term")
    return (docs.select("lang", "source", "text").mapInArrow(_count_batches, _COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
            .select("lang", "source", "term", "n", F.sum("n").over(of_word).alias("lang_n"),
                    (F.min("source").over(of_word) == F.col("source")).alias("leads"),
                    F.sum("n_docs").over(of_word).alias("lang_docs"))
            .where(F.col("lang_docs") >= min_documents).drop("lang_docs"))


def _share(n: Column, total: str) -> Column:
    """Smoothed share of a word that occurs ``n`` times; null in a language without words."""
    above = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = F.nullif(F.col(total) + F.col("n_words"), F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _groups(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Every source of every language, with the share ``rest`` of a word that it does not have."""
    totals = words.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("led"))
    of_lang = Window.partitionBy("lang")
    return (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
            .fillna(0, ["total", "led"])
            .select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
                    F.sum("led").over(of_lang).alias("n_words"))
            .withColumn("rest", _share(F.lit(0), "total")))


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _tree_corrections(batch: pa.RecordBatch) -> pa.RecordBatch:
    """What pairs of sources differ by for the words that both have.  Rows are sorted paths."""
    langs = batch.column("lang").dictionary_encode()
    lang, times = langs.indices.to_numpy(), batch.column("n").to_numpy()
    paths = batch.column("path")
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(paths).to_numpy())])
    items = paths.flatten()
    names = items.field("source").dictionary_encode()
    source = names.indices.to_numpy().astype(np.int64)
    share, rest = (items.field(name).to_numpy() for name in ("share", "rest"))
    sizes, label = np.diff(at), source << 31 | share
    shared = np.zeros(len(batch), np.int64)  # nodes that a path shares with the one before it
    rows = np.flatnonzero(lang[1:] == lang[:-1]) + 1
    while len(rows):
        rows = rows[(sizes[rows] > shared[rows]) & (sizes[rows - 1] > shared[rows])]
        rows = rows[label[at[rows] + shared[rows]] == label[at[rows - 1] + shared[rows]]]
        shared[rows] += 1
    keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for depth in range(1, int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > depth)
        begins = np.flatnonzero(shared[rows] <= depth)
        n = np.add.reduceat(times[rows], begins)[:, None]
        above = at[rows[begins]][:, None] + np.arange(depth)
        node = np.repeat(at[rows[begins]][:, None] + depth, depth, axis=1)
        for a, b in ((node, above), (above, node)):
            correction = (_distances(share[a], share[b]) - _distances(share[a], rest[b])
                          - _distances(rest[a], share[b]) + _distances(rest[a], rest[b]))
            pair = (lang[rows[begins]][:, None] * len(names.dictionary) + source[a]) * len(names.dictionary) + source[b]
            key, place = np.unique(pair, return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, place.ravel(), (n * correction).ravel())
            keys.append(key)
            values.append(total)
    key, value = np.concatenate(keys), np.concatenate(values)
    rest_of, item = np.divmod(key, max(1, len(names.dictionary)))
    of_lang, of_source = np.divmod(rest_of, max(1, len(names.dictionary)))
    return pa.record_batch([langs.dictionary.take(pa.array(of_lang)), names.dictionary.take(pa.array(of_source)),
                            names.dictionary.take(pa.array(item)), value], ["lang", "source", "item", "value"])


def _correct_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_tree_corrections, batches)


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of each source from every other of its language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = groups.join(other, "lang").where("source != item").select(
        "lang", "source", "item",
        F.coalesce(F.col("n_words") * _distance(F.col("rest"), F.col("item_rest")), F.lit(0)).alias("value"))

    sides = shares.groupBy("lang", "source", "share", "rest").agg(F.count(F.lit(1)).alias("n"))
    share, rest, item_rest = F.col("share"), F.col("rest"), F.col("item_rest")
    one = sides.join(other, "lang").where("source != item").select("lang", F.inline(F.array(
        F.struct("source", "item", (F.col("n") * (_distance(share, item_rest) - _distance(rest, item_rest))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("n") * (_distance(item_rest, share) - _distance(item_rest, rest))).alias("value")))))

    paths = (shares.groupBy("lang", "term")
             .agg(F.sort_array(F.collect_list(F.struct("source", "share", "rest"))).alias("path"))
             .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n")))
    both = (saved(paths.where(F.size("path") > 1), "source-paths")
            .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_correct_batches, "lang string, source string, item string, value bigint"))
    return (pairs.union(one).union(both).groupBy("lang", "source", "item")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_WORDS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart, largest first.

    Part ``pair`` has its distance from every other source of the language, part ``term`` the ``top``
    words that it uses more than the language does, by their summand of its distance from the language.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    words = saved(frequent_words(docs, min_documents), "frequent-words")
    groups = saved(_groups(docs, words), "source-groups")
    shares = words.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), "total").alias("share"), "rest",
        _share(F.col("lang_n"), "lang_total").alias("lang_share"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("share > lang_share")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _distance(F.col("share"), F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    pairs = _source_distances(shares, groups).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.union(terms)


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """What sets the sources of all documents apart."""
    return compare_sources(spark.read.parquet(f"{base}/documents.parquet"))
