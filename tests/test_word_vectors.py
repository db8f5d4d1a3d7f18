"""Word vectors that are learned in groups of documents."""

from __future__ import annotations

import numpy as np
from quarry.plans import ml


def test_no_word_vectors_are_gathered_in_the_driver(spark, monkeypatch):
    # Made-up documents. Other partitions must not change the result either.
    docs = spark.createDataFrame([(k, [f"w{k % 50}", "all"] * 5) for k in range(200)], "doc_id long, tokens array<string>")
    monkeypatch.setattr("pyspark.ml.feature.Word2Vec.fit", lambda *_: (_ for _ in ()).throw(AssertionError("fits in the driver")))
    again = [sorted((r.doc_id, tuple(r.vector)) for r in ml.word_vectors(ml_rows).collect()) for ml_rows in (docs, docs.repartition(7))]
    assert again[0] == again[1] and len(again[0]) == 200
