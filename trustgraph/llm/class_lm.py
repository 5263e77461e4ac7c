"""Scoring documents with a Brown class-based bigram model.

A word's probability is that of its class after the class before it, times that of the word
within its class.  Exchange clustering assigns a class to every word of the training text: words
move to the class that most raises the likelihood of the text until hardly any gain by moving.

1. A start: frequent words, and groups of the others by their ending, are clustered on one machine
   from the counts of pairs of them.
2. Spark counts how often each word stands beside each class, and moves every word by these counts,
   over and over, since each move changes what the classes stand for.
3. Neighbours are counted again by the new classes, until the text hardly becomes more likely.

The classes and counts of the ``COMMON_WORDS`` most frequent words are held by every task.  Those of
all other words are joined by a shuffle that no single word dominates.  As the class *before* a token,
such a word counts by its ending, which each task can tell alone; so does a word unseen in training.

Tokens are words between ASCII white space, letters A-Z in lower case, and one end token after
each text.  Counts are smoothed by adding one, with room for one unknown word in each class.

Defined results: a null or empty text is just an end token; a null id trains and is scored like
any other; repeated rows count as often as they occur; other columns are ignored; without any
training text, every document gets the probabilities of an empty model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgraph.llm import arrays
from trustgraph.llm.frames import saved

CLASSES = 48
#: What the clustering starts from: words on their own, and groups of endings for the others.
FREQUENT_WORDS = 512
ENDINGS = 255
#: Most words whose counts every task holds.
COMMON_WORDS = 1 << 18
ROUNDS = 6
#: Words stop moving when that makes a token less than this more likely, in natural logarithms;
#: and neighbours are counted again only if the last count has gained as much as the second.
LEAST_GAIN, LEAST_GAIN_OF_COUNT = 0.01, 0.1
_END = np.uint64(1)
#: Neighbours of a word are packed: a class and a side, then how often the word stands there, in so
#: many bits.  The first form holds the counts of a slice of texts, the second those of all texts.
_IN_SLICE, _IN_ALL = ("<u4", 25), ("<u8", 56)


@dataclass
class Tokens:
    """The tokens of a slice of texts: hash, group of endings, and the text they belong to."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = arrays.find_words(texts)
    last = arrays.LOWER[words.data[words.ends - 1]].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, arrays.LOWER[words.data[words.ends - 2]], 0)
    at = words.offsets[1:]
    return Tokens(np.insert(arrays.hash_words(words, arrays.LOWER), at, _END),
                  np.insert((last * 37 + before) % ENDINGS, at, ENDINGS),
                  words.offsets + np.arange(len(words.offsets)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash), its group of endings, and how often it occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text", 4 * arrays.SLICE_BYTES):
            tokens = tokenize(part.column(0))
            codes, words = pd.factorize(tokens.hashes)
            endings = np.empty(len(words), np.int64)
            endings[codes] = tokens.endings
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.astype(np.int64)), pa.array(endings, pa.int32()), pa.array(np.bincount(codes))],
                ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word bigint, ending int, n bigint")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


class Lookup:
    """Values of some hashes; others have a default."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, hashes: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(default, hashes.shape).copy()
        codes, distinct = pd.factorize(hashes)
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        known = self.keys[at] == distinct
        return np.where(known[codes], self.values[at][codes], default)


def _units(tokens: Tokens, frequent: Lookup) -> np.ndarray:
    """What is clustered: the groups of endings, the end token, then the frequent words."""
    return frequent.find(tokens.hashes, tokens.endings)


def _before(units: np.ndarray, tokens: Tokens) -> np.ndarray:
    """The unit before each token; a text begins after an end token."""
    before = np.roll(units, 1)
    before[tokens.offsets[:-1]] = ENDINGS
    return before


def pair_counts(docs: DataFrame, frequent: Lookup, units: int) -> np.ndarray:
    """How often each unit follows each other one in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for part in arrays.slices(batches, "text"):
            tokens = tokenize(part.column(0))
            found = _units(tokens, frequent)
            total += np.bincount(_before(found, tokens) * units + found, minlength=units * units)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(total[pairs])], ["pair", "n"])

    sums = docs.select("text").mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table = sums.toPandas()  # at most units * units rows
    out = np.zeros(units * units, np.int64)
    out[table["pair"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return out.reshape(units, units)


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for every unit, from the counts of pairs of units.

    The likelihood is, up to a constant, the sum of n log n over pairs of classes less twice
    that over classes.
    """
    def weigh(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    units, sizes = len(pairs), pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-sizes, kind="stable")
    assigned = np.empty(units, np.int64)
    assigned[order] = np.arange(units) % classes
    member = np.eye(classes)[assigned]
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for unit in order[sizes[order] > 0]:
            own = assigned[unit]
            member[unit] = 0
            after, before, self_pair = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            between[own] -= after
            between[:, own] -= before
            between[own, own] -= self_pair
            rows, columns = between.sum(1) + before, between.sum(0) + after  # sizes of the classes without the unit
            # Gain of adding the unit to each class: its row and column change, and where they cross.
            gain = (weigh(between + after) - weigh(between)).sum(1) + (weigh(between.T + before) - weigh(between.T)).sum(1)
            cross = np.diag(between)
            gain += weigh(cross + after + before + self_pair) - weigh(cross + after) - weigh(cross + before) + weigh(cross)
            gain -= weigh(rows + after.sum() + self_pair) - weigh(rows) + weigh(columns + before.sum() + self_pair) - weigh(columns)
            best = int(np.argmax(gain))
            best = own if gain[best] <= gain[own] + 1e-6 else best
            moved += best != own
            assigned[unit] = best
            member[unit, best] = 1
            between[best] += after
            between[:, best] += before
            between[best, best] += self_pair
        if not moved:
            break
    return assigned


@dataclass
class Classes:
    """What every task knows about words: the classes and counts of common ones, and of endings."""

    keys: np.ndarray  # hashes of the common words, sorted
    n: np.ndarray
    own: np.ndarray
    before: np.ndarray  # their classes as neighbours: those of the last count
    endings: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each common word in ``keys``; -1 for others."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def as_neighbours(self, tokens: Tokens, at: np.ndarray) -> np.ndarray:
        by_ending = self.endings[tokens.endings]
        return np.where(at >= 0, self.before[at], by_ending) if len(self.keys) else by_ending

    def preceding(self, tokens: Tokens, neighbours: np.ndarray) -> np.ndarray:
        """The class before each token; a text begins after an end token."""
        before = np.roll(neighbours, 1)
        before[tokens.offsets[:-1]] = neighbours[tokens.offsets[1:] - 1]
        return before


def _pack(sides: np.ndarray, n: np.ndarray, ends: np.ndarray, form: tuple[str, int]) -> pa.Array:
    """Neighbours of words as bytes; ``ends`` tells where those of each word begin and end."""
    kind, bits = form
    packed = (sides.astype(np.uint64) << np.uint64(bits) | n.astype(np.uint64)).astype(kind)
    ends = (ends * packed.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(packed)])


def _unpack(beside: pa.Array, form: tuple[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word, by its place, that each neighbour belongs to; its class and side; and how often."""
    kind, bits = form
    packed = np.frombuffer(b"".join(beside.to_pylist()), kind).astype(np.int64)
    sizes = pc.binary_length(beside).to_numpy() // np.dtype(kind).itemsize
    return np.repeat(np.arange(len(beside)), sizes), packed >> bits, packed & (1 << bits) - 1


def neighbour_counts(docs: DataFrame, classes: Classes) -> DataFrame:
    """``word`` and its ``beside``: how often it follows each class, and is followed by each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text", 4 * arrays.SLICE_BYTES):
            tokens = tokenize(part.column(0))
            codes, words = pd.factorize(tokens.hashes)
            neighbours = classes.as_neighbours(tokens, classes.find(words)[codes])
            inner = np.ones(len(codes), bool)
            inner[tokens.offsets[1:] - 1] = False  # nothing follows the end of a text
            sides = [codes * (2 * CLASSES) + classes.preceding(tokens, neighbours),
                     codes[inner] * (2 * CLASSES) + CLASSES + np.roll(neighbours, -1)[inner]]
            found, n = np.unique(np.concatenate(sides), return_counts=True)
            ends = np.searchsorted(found, np.arange(len(words) + 1) * (2 * CLASSES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.astype(np.int64)), _pack(found % (2 * CLASSES), n, ends, _IN_SLICE)], ["word", "beside"])

    return (docs.select("text").mapInArrow(count, "word bigint, beside binary")
            .repartition("word").sortWithinPartitions("word")
            .mapInArrow(_add_neighbours, "word bigint, beside binary"))


def _add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal words, which come one after another, maybe over several batches."""

    def rows(words: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        at, side = np.nonzero(table)
        ends = np.searchsorted(at, np.arange(len(words) + 1))
        return pa.RecordBatch.from_arrays([pa.array(words), _pack(side, table[at, side], ends, _IN_ALL)], ["word", "beside"])

    last, held = np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))
    for batch in batches:
        words = np.append(last, batch.column(0).to_numpy())
        owner, side, n = _unpack(batch.column(1), _IN_SLICE)
        new = np.ones(len(words), bool)
        new[1:] = words[1:] != words[:-1]
        group = np.cumsum(new) - 1
        table = np.bincount(group[len(last):][owner] * (2 * CLASSES) + side, n,
                            (group[-1] + 1) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
        table[:len(held)] += held
        words = words[new]
        yield rows(words[:-1], table[:-1])
        last, held = words[-1:], table[-1:]
    yield rows(last, held)


def _beside(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``beside`` as a matrix: classes before, then classes after."""
    word, side, n = _unpack(batch.column(batch.schema.get_field_index("beside")), _IN_ALL)
    out = np.zeros((len(batch), 2 * CLASSES))
    out[word, side] = n
    return out


def _log_shares(beside: np.ndarray) -> np.ndarray:
    """What one neighbour of each class, before or after, says for a word being of each class.

    ``beside`` has a row for each class, with the counts of its words.  A class is worth less the
    more words share it, once for each side.
    """
    shares = [np.log((side + 1) / (side.sum(1, keepdims=True) + CLASSES)) for side in np.hsplit(beside, 2)]
    return np.hstack(shares).T


def _likelihood(beside: np.ndarray) -> float:
    """Log-likelihood of the classes of a text, up to what no class can change."""
    before = beside[:, :CLASSES]
    return float((before * (np.log((before + 1) / (before.sum(1, keepdims=True) + CLASSES)))).sum())


def move_words(words: DataFrame, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move every word to its best class until hardly any gains by it.

    Takes and returns the neighbours of each class; also returns what to choose classes by.
    """
    best = _likelihood(beside)
    while True:
        shares = _log_shares(beside)

        def add_up(batches: Iterator[pa.RecordBatch], shares: np.ndarray = shares) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, 2 * CLASSES))
            for batch in batches:
                rows = _beside(batch)
                total += np.eye(CLASSES)[(rows @ shares).argmax(1)].T @ rows
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["at", "n"])

        sums = words.select("beside").mapInArrow(add_up, "at int, n double").groupBy("at").agg(F.sum("n")).collect()
        moved = np.zeros(beside.size)
        for at, n in sums:  # one for each pair of a class and a neighbour
            moved[at] = n
        beside = moved.reshape(beside.shape)
        found = _likelihood(beside)
        if found - best <= LEAST_GAIN * beside[:, :CLASSES].sum():
            return beside, shares
        best = found


def _with_classes(words: DataFrame, shares: np.ndarray) -> DataFrame:
    """``word, class, n`` for every word of the training text."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _beside(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((rows @ shares).argmax(1), pa.int32()),
                 pa.array(rows[:, :CLASSES].sum(1).astype(np.int64))], ["word", "class", "n"])

    return words.mapInArrow(choose, "word bigint, class int, n bigint")


def _most_common(counts: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` words, and all above some count, the most frequent first.

    A histogram of the counts, in steps of 4 percent, shows where to cut, so only the words
    that are wanted leave the tasks.
    """
    step = F.floor(F.log2("n") * 16)
    histogram = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    chosen = [s for (s, _), total in zip(histogram, np.cumsum([n for _, n in histogram])) if total <= most]
    top = counts.where(step >= min(chosen)) if chosen else counts.limit(0)
    return top.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def _start(docs: DataFrame, counts: DataFrame) -> tuple[Classes, np.ndarray]:
    """Classes of frequent words and of endings, and the neighbours of each class."""
    top = _most_common(counts.where(F.col("word") != int(_END)), COMMON_WORDS)
    keys = top["word"].to_numpy(np.int64).astype(np.uint64)
    chosen = min(FREQUENT_WORDS, len(keys))
    pairs = pair_counts(docs, Lookup(keys[:chosen], ENDINGS + 1 + np.arange(chosen)), ENDINGS + 1 + chosen)
    assigned = exchange_clusters(pairs)
    own = assigned[top["ending"].to_numpy(np.int64)]
    own[:chosen] = assigned[ENDINGS + 1:]
    order = np.argsort(keys)
    member = np.eye(CLASSES)[assigned]
    between = member.T @ pairs @ member
    classes = Classes(keys[order], top["n"].to_numpy(np.int64)[order], own[order], own[order], assigned[:ENDINGS + 1])
    return classes, np.hstack([between.T, between])


@dataclass
class ClassModel:
    """The model, but for the classes and counts of rare words, which are in ``words``."""

    classes: Classes
    words: DataFrame  # word, class, n
    steps: np.ndarray  # log10 of a class after another, less that of the class's size
    train_tokens: int
    vocabulary: int


def train(docs: DataFrame) -> ClassModel:
    """Cluster all words of ``docs``."""
    counts = saved(word_counts(docs), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    classes, beside = _start(docs, counts)
    likelihood = _likelihood(beside)
    while True:
        table = saved(neighbour_counts(docs, classes), "word-neighbours")
        beside, shares = move_words(table, beside)
        words = saved(_with_classes(table, shares), "word-classes")
        top = _most_common(words.where(F.col("word") != int(_END)), COMMON_WORDS).sort_values("word", key=lambda x: x.astype(np.uint64))
        keys = top["word"].to_numpy(np.int64).astype(np.uint64)
        at = classes.find(keys)  # the same words, unless there are none
        classes = replace(classes, keys=keys, n=top["n"].to_numpy(np.int64), own=top["class"].to_numpy(np.int64),
                          before=classes.before[at])
        found = _likelihood(beside)
        if found - likelihood <= LEAST_GAIN_OF_COUNT * total:
            break
        likelihood = found
        classes = replace(classes, before=classes.own)
    sizes, different = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, n, n_words in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[number], different[number] = n, n_words
    after = beside[:, :CLASSES].T  # class before, class
    follows = np.log10((after + 1) / (after.sum(1, keepdims=True) + CLASSES))
    return ClassModel(classes, words, follows - np.log10(sizes + different + 1), total, vocabulary)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document, scored by a model of those that the condition ``training`` selects.

    ``log_counts`` sums log10(count + 1) over the tokens: with the number of training tokens and
    of different ones, that gives the score of a plain unigram model too.
    """
    model = train(docs.where(training))
    classes, steps = model.classes, model.steps

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            tokens = tokenize(part.column(part.schema.get_field_index("text")))
            codes, words = pd.factorize(tokens.hashes)
            at = classes.find(words)[codes]
            known, begins = at >= 0, tokens.offsets[:-1]
            before = classes.preceding(tokens, classes.as_neighbours(tokens, at))
            own = np.zeros((2, len(at)))  # step and count of the common words
            own[:, known] = steps[before[known], classes.own[at[known]]], np.log10(classes.n[at[known]] + 1.0)
            rare = np.concatenate([[0], np.cumsum(~known)])[tokens.offsets]
            rows = pa.StructArray.from_arrays(
                [pa.array(tokens.hashes[~known].astype(np.int64)), pa.array(before[~known], pa.int32()),
                 pa.array(classes.endings[tokens.endings[~known]], pa.int32())], ["word", "before", "by_ending"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.diff(tokens.offsets)), *map(pa.array, np.add.reduceat(own, begins, axis=1)),
                 pa.ListArray.from_arrays(pa.array(rare - rare[0], pa.int32()), rows)],
                ["row", "doc_id", "n_tokens", "steps", "logs", "rare"])

    scored = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, steps double, logs double, "
               "rare array<struct<word:bigint,before:int,by_ending:int>>"), "lm-scores")
    table = docs.sparkSession.createDataFrame(
        [(i, j, float(steps[i, j])) for i in range(CLASSES) for j in range(CLASSES)], "before int, class int, step double")
    rare = (scored.select("row", F.inline("rare")).join(model.words, "word", "left")
            .withColumn("class", F.coalesce("class", "by_ending")).join(F.broadcast(table), ["before", "class"])
            .groupBy("row").agg(F.sum("step").alias("rare_steps"), F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), F.lit(model.vocabulary).cast("long").alias("vocabulary"),
        logs.alias("log_counts"), (F.col("steps") + F.coalesce("rare_steps", F.lit(0.0)) + logs).alias("score"))
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(spark.read.parquet(f"{base}/documents.parquet"), ~F.coalesce(held_out, F.lit(False)))
    unigram = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("vocabulary") + 1)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", unigram.alias("base_score"), "score", "perplexity")
