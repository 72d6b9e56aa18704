import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, data_dir)
        assert left.columns == docs.columns
    pieces = corpus_pipeline.run(spark, data_dir)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
    # Training needs the tokens themselves, four bytes each.
    assert pieces.where("length > 0 AND octet_length(ids) = 4 * length").count() == pieces.count()
