# The secret in this file is made up for the test.
import corpus_pipeline
from tests.llm.rows import odd_documents


def test_each_stage_takes_effect(spark, workdir):
    clean = [" ".join(f"{w}{i}" for i in range(120)) for w in ("red", "blue", "green")]
    passage = " ".join(f"test{i}" for i in range(30))
    secret = "password=" + "5e" * 12
    docs = odd_documents(spark, [clean[0], clean[0] + " end", f"{clean[1]} {passage}", f"{clean[2]} {secret}", "same again " * 90])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == odd_documents(spark).columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[10, 11, 12, 13], [10, 12, 13], [10, 13], [10, 13]]
    assert docs.where("doc_id = 13").first().text == f"{clean[2]} [SECRET]"
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, workdir).collect()
    assert {r.doc_id for r in pieces} == {10, 13}


def test_run_on_an_empty_table(spark, workdir):
    odd_documents(spark).limit(0).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
