import random

import pyarrow as pa

from tests.llm.rows import odd_documents, words
from trustgraph.llm import arrays, substring_dedup


def kept_words(rows):
    """What is left of each document, judged window by window."""
    first = {}
    for doc, text in sorted(rows):
        w = words(text)
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i:i + 20]), (doc, i))
    out = {}
    for doc, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] != (doc, i) for j in range(i, i + 20)}
        out[doc] = len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)
    return out


def documents(rng):
    vocabulary = [f"w{i}" for i in range(2000)]
    passages = [rng.choices(vocabulary, k=rng.choice([19, 20, 25, 60])) for _ in range(12)]
    for i in range(250):
        text = []
        for _ in range(rng.choice([0, 1, 2, 4])):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edit"
            text += rng.choices(vocabulary, k=rng.choice([0, 5, 50])) + passage[rng.choice([0, rng.randrange(15)]):]
        if rng.random() < 0.05:
            text += ["x"] * 70
        yield 3 * i + 1, " \n".join(text)


def test_removed_words_equal_those_of_a_plain_search(spark):
    rows = list(documents(random.Random(4)))
    want = kept_words(rows)
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sum(removed for _, removed, _ in want.values()) > 5000
    found = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_duplicates(docs).collect()}
    assert found == want


def test_repeats_across_slices_and_batches(spark):
    rows = list(documents(random.Random(9)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        found = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_duplicates(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == kept_words(rows)


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    docs = odd_documents(spark, [passage, passage + " more"]).union(
        odd_documents(spark).limit(1).selectExpr("NULL", f"'{passage}'", "lang", "source", "matches", "n_words", "secret_hash")
    ).union(odd_documents(spark, [passage]).where("doc_id = 10"))
    rows = sorted((str(r[0]), r[1], r[2]) for r in substring_dedup.remove_duplicates(docs).collect())
    assert rows.count(("10", 25, 0)) == 2  # equal rows: neither is earlier
    assert ("11", 26, 25) in rows and ("None", 25, 0) in rows and ("7", 3000, 2999) in rows and ("2", 0, 0) in rows
    assert substring_dedup.remove_duplicates(docs.limit(0)).count() == 0


def test_a_phrase_that_very_many_texts_share_removes_nothing(spark):
    def draw(phrase):
        return arrays.hash_windows(arrays.hash_words(arrays.find_words(pa.array([phrase]))), 6)[0]

    phrase = min((f"number{i} is what all texts share" for i in range(300)), key=draw)  # sure to be an anchor
    part = "transform(sequence({}, {}), i -> hex(xxhash64(id, i)))"
    docs = spark.range(200_000).selectExpr("id doc_id", f"array_join(concat({part.format(1, 9)}, array('{phrase}'), {part.format(10, 18)}), ' ') text")
    assert draw(phrase) in substring_dedup.busy_anchors(docs)
    assert substring_dedup.duplicate_spans(docs).count() == 0


def test_passages_with_busy_anchors_are_still_found(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUSY_FACTORS", 2)
    monkeypatch.setattr(substring_dedup, "_BUSY_IN_SLICE", 1)
    rows = list(documents(random.Random(5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert len(substring_dedup.busy_anchors(docs)) > 50
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_duplicates(docs).collect()} == kept_words(rows)
