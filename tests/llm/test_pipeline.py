import corpus_pipeline
from equisift.llm.quality import quality_report
from texts import no_documents, odd_documents, sentence


def test_stages_pass_whole_documents_on(spark):
    docs = odd_documents(spark).union(spark.createDataFrame(
        [(100 + i, sentence(200 + i % 50, 60), "a", "", "", 0, 0, 0, 0) for i in range(200)], odd_documents(spark).schema))
    good = quality_report(docs).where("kept")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
        docs = kept
    # 50 texts in four copies each, and the good ones of the odd documents.
    assert docs.where("doc_id >= 100").count() == 50
    assert docs.select("doc_id").subtract(good.select("doc_id")).count() == 0
    mixed = corpus_pipeline.source_mix(spark, docs, "")
    packed = corpus_pipeline.packing(spark, mixed, "")
    assert packed.where("start = 0").count() == mixed.count()


def test_stages_take_an_empty_table(spark):
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_the_pipeline_runs_on_a_stored_table(spark, tmp_path):
    docs = odd_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("start = 0").count() > 0
