"""The pipeline keeps the columns of documents, drops what it should and encodes the rest."""

import corpus_pipeline


def test_stages_and_run(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert 0.6 * docs.count() < len(result) < docs.select("text").distinct().count()
    assert all(n > 0 for n in result.values())
    first = docs.limit(50)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, first, folder).columns == docs.columns
