import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == documents.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(kept["near_copies"]) < len(kept["quality"]) < documents.count()
    assert kept["personal_data"] == kept["near_copies"] >= kept["mixing"]
    encoded = corpus_pipeline.encode_texts(spark, docs, small_dir)
    assert encoded.count() == docs.count() and encoded.where("n_tokens < 1").isEmpty()


def test_an_empty_table_passes_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.isEmpty()


def test_one_row_of_each_group_of_copies_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b + " end"), (None, c), (None, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)
