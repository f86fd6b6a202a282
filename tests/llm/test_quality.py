import numpy as np

from pitlane.llm import quality


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 50
    assert (rows.predicted == rows.quality).mean() > 0.9
    chance = min(max(rows.quality.mean(), 0.01), 0.99)
    loss = lambda p: -np.where(rows.quality == 1, np.log(p), np.log(1 - p)).mean()
    assert loss(rows.score.clip(1e-6, 1 - 1e-6)) < 0.7 * loss(np.full(len(rows), chance))


def test_odd_rows_all_get_a_score(spark, odd_documents):
    labels = spark.createDataFrame([(k, k % 2) for k in range(10)] + [(3, 0), (4, None)], "doc_id bigint, quality int")
    model = quality.learn(odd_documents, labels)
    scored = quality.score_quality(odd_documents, model)
    assert scored.columns == [*odd_documents.columns, "score"]
    rows = scored.collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(odd_documents.limit(0), model).collect() == []


def test_without_labels_every_text_passes(spark, odd_documents):
    assert quality.learn(odd_documents, spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert {r.score for r in quality.score_quality(odd_documents, None).collect()} == {1.0}
