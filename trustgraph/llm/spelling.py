"""Spelling variants: words that differ by one letter, led back to the common spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the other: then the
common beginning and the common ending together reach all but one letter of the longer word.  A word
that has a much more frequent word near it is taken for a variant of that word.

Comparing all words with each other would take time with the square of the vocabulary.  The places at
which two words can differ are therefore cut into tiles of a few letters.  Words that agree before and
after a tile meet under that key, and only these are compared, as padded matrices of code points.  A
pair counts in the one tile that holds its first difference.  A word takes part in at most 18 tiles,
and the words under one key differ in a single tile, so no beginning, ending or word is a hot key.

Defined results: a null or empty text has no words; repeated rows are counted as often as they occur;
other columns are ignored; an empty table gives no rows; very long words are compared like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved

#: Shorter words have too many others near them by chance.
MIN_LETTERS = 6
MIN_COUNT = 5
#: A variant is at least this many times rarer than its form.
RATIO = 5
#: Letters in a tile, and the most tiles that a word is cut into.
TILE, MOST_TILES = 3, 8
#: Letters of the words that are compared by one task at a time, and in one matrix.
BUCKET_LETTERS = 8_000_000
MATRIX_CELLS = 1 << 20

_ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])


def _count_slice(texts: pa.Array) -> pa.RecordBatch:
    data, at = arrays.utf8(texts)
    lead = data == 0xC3  # U+00C0 to U+00FF are this byte and one more
    chosen = _ASCII_LETTER[data] | lead
    chosen[1:] |= lead[:-1]
    words = arrays.find_runs(data, at, chosen)
    order, first = arrays.group_equal(arrays.hash_words(words, arrays.LOWER))
    return pa.record_batch([arrays.spell(words, order[first], arrays.LOWER), np.diff(np.append(first, len(order)))],
                           ["word", "n"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches, "text", 8 * arrays.SLICE_BYTES):
        yield _count_slice(batch.column("text"))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters, with A-Z in lower case, and how often each occurs."""
    return (docs.select(F.col(text).alias("text")).mapInArrow(_count_batches, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _code_points(words: pa.Array, width: int, right: bool) -> np.ndarray:
    """One row of code points for each word, padded with zeros on one side."""
    pad = pc.utf8_lpad if right else pc.utf8_rpad
    padded = pad(words, width=width, padding="\0")
    text = "".join(padded.to_pylist()).encode("utf-32-le")
    return np.frombuffer(text, np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many cells two rows have in common at their beginning, at most ``most``."""
    differ = np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1)
    return np.minimum(differ.argmax(axis=1), most)


def _near(words: pa.Array, sizes: np.ndarray, longer: np.ndarray, tile: np.ndarray, width: np.ndarray,
          a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows are one edit apart, with their first difference in the tile they share."""
    out = np.zeros(len(a), bool)
    begin = 0
    while begin < len(a):
        letters = int(longer[a[begin]])  # pairs are sorted by this length
        end = int(np.searchsorted(longer[a], letters, "right"))
        end = min(end, begin + max(1, MATRIX_CELLS // letters))
        i, j = a[begin:end], b[begin:end]
        shorter = np.minimum(sizes[i], sizes[j])
        left, right = (_common(*(_code_points(words.take(pa.array(k)), letters, side)[:, ::-1 if side else 1]
                                 for k in (i, j)), shorter) for side in (False, True))
        out[begin:end] = ((left + right >= letters - 1) & (np.maximum(sizes[i], sizes[j]) == letters)
                          & (left // width[i] * width[i] == tile[i]))
        begin = end
    return out


def compare_bucket(table: pa.Table) -> pa.Table:
    """Near words among rows of equal ``key``: each pair in both directions."""
    table = table.combine_chunks().sort_by([("longer", "ascending"), ("key", "ascending")])
    words = table.column("word").combine_chunks()
    key, n, longer, tile, width = (table.column(c).to_numpy() for c in ("key", "n", "longer", "tile", "width"))
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    found = [(np.zeros(0, np.int64),) * 2]
    shift, rows = 1, np.arange(len(key))
    while len(rows := rows[rows + shift < len(key)]):  # rows whose key reaches ``shift`` rows further
        rows = rows[(key[rows] == key[rows + shift]) & (longer[rows] == longer[rows + shift])]
        near = _near(words, sizes, longer, tile, width, rows, rows + shift)
        found.append((rows[near], rows[near] + shift))
        shift += 1
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "near_n": n[b]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct words that are one edit apart."""
    letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    buckets = math.ceil(letters * 2 * MOST_TILES / BUCKET_LETTERS) + 1
    width = F.greatest(F.lit(TILE), F.ceil(F.col("longer") / MOST_TILES)).cast("int")
    tiles = (vocabulary.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
             .withColumn("width", width)
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("longer") - 1, F.col("width")))))
    after = F.greatest(F.col("longer") - F.col("tile") - F.col("width"), F.lit(0))
    key = F.xxhash64("longer", "tile", F.expr("left(word, tile)"), F.call_function("right", F.col("word"), after))
    return (tiles.select("word", "n", "longer", "tile", "width", key.alias("key"))
            .groupBy(F.pmod("key", F.lit(buckets)).alias("bucket"))
            .applyInArrow(compare_bucket, "word string, near string, near_n bigint"))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that ``forms`` (word, form) lead to.

    Each form is more frequent than its word, so there are no circles; every round doubles the steps.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("far"))
        roots = saved(roots.join(further, "root", "left").select("word", "root", "far"), "spelling-roots")
        if roots.where("far is not null").isEmpty():
            return roots.drop("far")
        roots = roots.select("word", F.coalesce("far", "root").alias("root"))


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each long and frequent enough row of ``word, n``.

    ``form`` is the most frequent word near it, if that is ``ratio`` times as frequent; of equally
    frequent ones, the first in code-point order.  ``root`` follows the forms to the last.
    """
    vocabulary = saved(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = saved(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best")).alias("best")), "near-words")
    found = found.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.rank")).alias("form_n"))
    return (found.join(_follow(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all documents, grouped by their common spelling."""
    return group_variants(count_words(docs))
