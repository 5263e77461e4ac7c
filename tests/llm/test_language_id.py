import random

from pyspark.sql import functions as F

from tests.llm.rows import odd_documents
from trustgraph.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(
        docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rng = random.Random(1)
    texts = {"xx": "abcdefgh", "yy": "rstuvwxyz"}
    labelled = spark.createDataFrame(
        [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(50))) for lang, letters in texts.items()
         for _ in range(20)] + [(None, "no language"), ("zz", None)], "lang string, text string")
    learned = language_id.learn_dictionaries(labelled)
    assert list(learned) == ["xx", "yy"]
    docs = odd_documents(spark, ["12 - 34", "ABCDE fghab", "zyxwv é"])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, learned).collect()}
    assert [found[i] for i in (1, 2, 3, 10, 11)] == ["und"] * 4 + ["xx"]
    assert set(found.values()) <= {"xx", "yy", "und"}
    assert language_id.learn_dictionaries(labelled.limit(0)) == {}
    nothing = language_id.identify_languages(docs, {}).where(F.col("lang_pred") != "und")
    assert nothing.count() == 0


def test_repeated_rows_do_not_remove_a_language(spark):
    rows = [(lang, f"{lang} {lang * 3} {lang * 5}") for lang in ("ab", "cd", "ef", "gh") for _ in range(3000)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"), rows=2)
    assert set(learned) == {"ab", "cd", "ef", "gh"}
