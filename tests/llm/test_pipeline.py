import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, odd):
    docs = corpus_pipeline.documents(spark, odd)
    done = corpus_pipeline.run(spark, odd)
    assert done.columns == [*docs.columns, "token_ids"]
    assert 0 < done.count() < docs.count()


def test_removing_lines_keeps_columns_of_any_name(spark, odd):
    docs = spark.createDataFrame([(i, f"own {i}\na line that three documents share", 7, "kept") for i in range(3)], "doc_id long, text string, n_lines int, new_text_ string")
    found = sorted(map(tuple, corpus_pipeline.drop_shared_lines(spark, docs, odd).collect()))
    assert found == [(0, "own 0", 7, "kept"), (1, "own 1", 7, "kept"), (2, "own 2\na line that three documents share", 7, "kept")]
