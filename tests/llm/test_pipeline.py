import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert docs.where("text like '%AKIA%'").count() == 0


def test_odd_tables_pass_the_whole_pipeline(spark, odd_dir):
    encoded = corpus_pipeline.run(spark, odd_dir)
    assert encoded.columns == ["doc_id", "lang", "source", "ids"] and encoded.count() > 0
    assert encoded.where("element_at(ids, -1) != 2").count() == 0
