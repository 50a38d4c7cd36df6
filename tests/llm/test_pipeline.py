"""The corpus pipeline from raw documents to packed sequences."""

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        seen.append(docs.count())
    assert seen == sorted(seen, reverse=True) and seen[-1] > 0.6 * seen[0]
    assert seen[-1] == seen[-2]


def test_run_returns_every_piece(spark, odd):
    packed = pipeline.run(spark, odd)
    assert {"doc_id", "sequence_id", "offset", "length", "ids"} <= set(packed.columns)
    assert packed.where("length > 2048 OR length < 1").count() == 0 and packed.count() > 0


def test_near_duplicates_are_compared_by_five_words(spark, make_docs):
    words = [f"w{i}" for i in range(45)]
    changed = [*words[:22], "other", *words[23:]]
    docs = make_docs([" ".join(words), " ".join(changed)])
    assert pipeline.distinct_documents(spark, docs, "").count() == 2
