import corpus_pipeline


def test_each_stage_takes_effect(spark, make_text, tmp_path):
    notice, leak, text = make_text(12), make_text(30), make_text(60)
    texts = [f"{make_text(40)}\n{notice}" for _ in range(8)] + [text, text + " end", "12 34", None, f"{make_text(20)} {leak}."]
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id: r for r in docs.collect()})
        if stage is not corpus_pipeline.token_ids:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
    assert set(left[0]) == set(left[1]) == {*range(10), 12}
    assert [notice in left[1][i].text for i in range(8)] == [False] * 7 + [True]
    assert set(left[2]) == {*range(9), 12} and set(left[3]) == set(left[4]) == {*range(9)}
    assert all(left[4][i].n_bytes == len(left[3][i].text.encode()) for i in left[4])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left[4])


def test_rows_that_share_an_id_lose_no_text_of_their_own(documents, make_text, spark):
    a, b, c = (make_text(40) for _ in range(3))
    docs = documents([(5, a), (5, b), (3, b), (4, c), (4, c), (None, a), (6, None), (6, None)])
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted((r.text or "" for r in kept.collect() if r.doc_id), key=str)
    assert texts == sorted(["", a, b, c], key=str)


def test_a_task_of_the_last_stage_has_one_python_process(documents, spark):
    """Each process of an executor keeps its memory for a while, also when other stages run."""
    found = corpus_pipeline.token_ids(spark, documents([(1, "a word"), (2, None)]), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.n_bytes) for r in found.collect()) == [(1, 6), (2, 0)]
