"""The corpus pipeline on a small table built here, with null, empty and repeated rows and columns of the caller's own."""

import datetime

from pyspark.sql import functions as F

import corpus_pipeline
from courier.llm import personal_data


def test_stages_keep_columns_ids_and_clean_rows(spark, out_dir):
    big = (1 << 53) + 1
    # Made-up texts and addresses.
    rows = [(big + 2 * i, f"plain words number {i} " + " ".join(f"w{i}x{j}" for j in range(40)) + f" a{i}@example.com") for i in range(30)]
    rows += [(big + 100 + 2 * i, "you filthy vermin scum " * 3 + f"t{i}") for i in range(10)]
    rows += [(None, "no id but words"), (big + 201, None), (big + 203, ""), rows[0]]
    early = datetime.datetime(1, 1, 2)
    table = [(i, text, "en", "src", len(text or ""), 0.25, early) for i, text in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, score double, day timestamp")
    docs.coalesce(1).write.parquet(f"{out_dir}/documents.parquet")
    labels = [(i, 1, int("vermin" in text)) for i, text in rows[:40]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, out_dir)
    masked = corpus_pipeline.mask_personal_data(spark, kept, out_dir)
    assert masked.columns == docs.columns
    same = masked.agg(F.min("score"), F.max("score"), F.count_if(F.year("day") == 1), F.count("*"), F.count_if(F.col("text").contains("@"))).first()
    assert same[0] == same[1] == 0.25 and same[2] == same[3] >= 33 and same[4] == 0
    ids = {row.doc_id for row in masked.select("doc_id").collect()}
    assert {i for i, _ in rows[:30]} <= ids <= {i for i, _ in rows}
    spans = personal_data.find_personal_data(docs, personal_data.train_classifier(docs)).collect()
    assert {row.doc_id for row in spans} == {i for i, _ in rows} and sum(len(row.spans) for row in spans) >= 31
    assert corpus_pipeline.run(spark, out_dir).count() > 20
