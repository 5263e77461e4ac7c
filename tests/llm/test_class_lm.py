import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import odd_documents, words
from trustgraph.llm import class_lm


def tokens(text):
    return [*words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_plain_score_are_exact_and_classes_beat_it(spark, data_dir, monkeypatch):
    monkeypatch.setattr(class_lm, "COMMON_WORDS", 2000)  # so that most words are joined as rare ones
    docs = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    held_out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in docs}
    counts = Counter(t for d, text in docs.items() if not held_out[d] for t in text)
    total = sum(counts.values())
    rows = class_lm.document_scores(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(text), sum(counts[t] > 0 for t in text), total)
        plain = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in text)
        assert math.isclose(r.base_score, plain, rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_exchange_finds_the_classes_that_made_the_pairs():
    rng = np.random.default_rng(0)
    own = rng.integers(0, 4, 40)
    likely = (own[:, None] + 1) % 4 == own[None, :]
    pairs = rng.poisson(np.where(likely, 9, 1) * rng.integers(1, 9, 40)[:, None])
    found = class_lm.exchange_clusters(pairs, classes=4)
    assert len(set(zip(found.tolist(), own.tolist()))) == 4


def test_odd_rows_and_no_training_text(spark):
    docs = odd_documents(spark, ["some more words"])
    rows = class_lm.score_documents(docs, F.lit(False)).collect()
    assert len(rows) == docs.count() and all(r.n_known == 0 and r.score < 0 for r in rows)
    scored = class_lm.score_documents(docs, F.lit(True))
    assert {r.doc_id: r.n_tokens for r in scored.collect()}[1] == 1
    assert class_lm.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_common_words_are_all_above_one_count_and_bounded(spark):
    counts = spark.range(1, 1001).selectExpr("id AS word", "1000 DIV id AS n")
    top = class_lm._most_common(counts, 50)
    assert 40 <= len(top) <= 50 and top["word"].tolist() == list(range(1, len(top) + 1))
    assert len(class_lm._most_common(counts.where("n = 1"), 50)) == 0


def test_scores_equal_those_of_the_model_written_out(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "COMMON_WORDS", 30)
    rng = random.Random(1)
    nouns, verbs = [f"noun{i}a" for i in range(60)], [f"verb{i}b" for i in range(60)]
    texts = [" ".join(rng.choice(kind) for _ in range(rng.randrange(9)) for kind in (nouns, verbs)) for _ in range(300)]
    texts += ["unseen noun1a other", "verb2b verb3b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(class_lm, "train", lambda rows, plain=class_lm.train: model.append(plain(rows)) or model[0])
    model = []
    scores = {r.doc_id: r.score for r in class_lm.score_documents(docs, F.col("doc_id") < 300).collect()}
    classes, C = model[0].classes, class_lm.CLASSES
    known = {r.word: (r["class"], r.n) for r in model[0].words.collect()}
    assert sum(n for _, n in known.values()) == model[0].train_tokens and len(known) == model[0].vocabulary
    assert {known[int(np.int64(class_lm.tokenize(pa.array([w])).hashes[0].astype(np.int64)))][0] for w in nouns}.isdisjoint(
        known[int(np.int64(class_lm.tokenize(pa.array([w])).hashes[0].astype(np.int64)))][0] for w in verbs)

    def rows(text):
        """Word, its class as a neighbour, and its class by ending."""
        found = class_lm.tokenize(pa.array([text]))
        near = classes.as_neighbours(found, classes.find(found.hashes)).tolist()
        return list(zip(found.hashes.astype(np.int64).tolist(), near, classes.endings[found.endings].tolist(), strict=True))

    pairs = Counter()
    for text in texts[:300]:
        row = rows(text)
        pairs.update((before[1], known[word][0]) for before, (word, _, _) in zip([row[-1], *row], row))
    for i, text in enumerate(texts):
        want, row = 0.0, rows(text)
        for before, (word, _, by_ending) in zip([row[-1], *row], row):
            own, n = known.get(word, (by_ending, 0))
            want += math.log10((pairs[before[1], own] + 1) / (sum(pairs[before[1], c] for c in range(C)) + C))
            want += math.log10((n + 1) / (sum(m + 1 for c, m in known.values() if c == own) + 1))
        assert math.isclose(scores[i], want, rel_tol=1e-9)
