"""The whole pipeline over small odd tables; all texts are made up for the tests."""

import random

import corpus_pipeline
from tests.llm.helpers import documents, odd_texts, sentence


def test_pipeline_over_odd_and_empty_tables(spark, tmp_path):
    rng = random.Random(8)
    good = [sentence(rng, 60) for _ in range(60)]
    bad = [" ".join([sentence(rng, 1) + "%%%"] * 60) for _ in range(60)]
    texts = good + bad + odd_texts() + [good[50], good[51] + " end"]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 9 = 0, null, 'xx') lang", "row source", "n n_chars", "id score")
    for name, rows in (("full", docs), ("empty", docs.filter("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = [(i, int(i < 60)) for i in [*range(40), *range(60, 100)]] + [(110, None)]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    kept = {r.doc_id for r in packed.collect()}
    assert set(range(60)) <= kept and not kept & {*range(60, 120), len(texts) - 2, len(texts) - 1}
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
