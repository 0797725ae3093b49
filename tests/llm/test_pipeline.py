"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_copies_that_share_four_fifths_of_their_shingles_go(spark):
    words = [f"w{i}" for i in range(104)]
    near, far = list(words), list(words)
    near[20] = near[60] = "other"  # 90 of 110 shingles are shared
    far[20] = far[50] = far[80] = "other"  # 85 of 115
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, near, far])], "doc_id int, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {0, 2}
