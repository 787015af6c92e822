import corpus_pipeline
from corpus_pipeline import drop_near_duplicates, encode_tokens


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(7, a, "x"), (3, a + " end", "x"), (3, a + " end", "x"), (None, a, "x"),  # one group, a row of it repeated
            (3, b, "x"),  # another text under an id
            (None, c, "x"), (None, c + " end", "x"), (None, d, "x"),  # no ids
            (8, None, "x"), (9, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    got = sorted((str(r.doc_id), (r.text or "-")[0]) for r in kept.collect())
    assert got == [("3", "a"), ("3", "b"), ("8", "-"), ("9", "-"), ("None", "c"), ("None", "d")]


def test_tokens_are_stored_before_they_are_decoded(spark, monkeypatch):
    given, real = [], corpus_pipeline.decode_tokens

    def steps(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")

    monkeypatch.setattr(corpus_pipeline, "decode_tokens", lambda df, *args: given.append(steps(df)) or real(df, *args))
    df = spark.createDataFrame([(1, "x", "don't  stop é漢😀"), (2, None, None), (2, "y", "")], "doc_id long, source string, text string")
    out = encode_tokens(spark, df, "")
    assert out.columns == ["doc_id", "source", "token_ids", "n_tokens", "decodes"]
    assert sorted((r.doc_id, r.source or "", r.n_tokens > 0, r.decodes) for r in out.collect()) == [(1, "x", True, True), (2, "", False, True), (2, "y", False, True)]
    assert given == [0] and steps(out) == 0


def test_split_texts_go_to_python_in_small_batches(spark, monkeypatch):
    setting, seen, real = "spark.sql.execution.arrow.maxBytesPerBatch", [], corpus_pipeline.encode_texts
    before = spark.conf.get(setting)

    def spy(*args, **kw):
        seen.append(spark.conf.get(setting))
        return real(*args, **kw)

    monkeypatch.setattr(corpus_pipeline, "encode_texts", spy)
    encode_tokens(spark, spark.createDataFrame([(1, "x", "a b")], "doc_id long, source string, text string"), "")
    assert seen == ["4m"] and spark.conf.get(setting) == before


def test_token_ids_go_to_python_in_small_batches(spark, monkeypatch):
    real, rows = corpus_pipeline.decode_tokens, 6000

    def spy(encoded, ranks):
        def sizes(batches):
            for batch in batches:
                assert batch.nbytes < 8 << 20, f"{batch.nbytes} bytes at once"
                yield batch

        return real(encoded.mapInArrow(sizes, encoded.schema), ranks)

    monkeypatch.setattr(corpus_pipeline, "decode_tokens", spy)
    df = spark.range(0, rows, 1, 1).selectExpr("id AS doc_id", "'x' AS source", "repeat('a b ', 250) AS text")
    assert encode_tokens(spark, df, "").where("decodes").count() == rows
