"""The corpus pipeline on few invented documents. The key in them is made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, start int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    words = {"en": "the house stands near a river where people walk every morning with their dogs and children".split(),
             "de": "das Haus steht nahe einem Fluss wo Leute jeden Morgen mit ihren Hunden und Kindern spazieren".split()}
    texts = [(lang, " ".join(rng.choices(words[lang], k=80))) for lang in ("en", "de") * 40]
    item = "A train leaves the old station at noon and travels 60 miles in 2 hours before it stops for good"
    docs = [(k, text, lang, "web", len(text), "extra", k) for k, (lang, text) in enumerate(texts)]
    docs += [(200, texts[0][1], "en", "web", 1, None, None), (3, texts[3][1], "de", "web", 1, None, None),
             (201, texts[1][1] + " " + item, "de", "web", 1, None, None),
             (202, texts[2][1][::-1] + " password=Zq8vK2mX9pL4 " + texts[4][1], None, None, None, None, None),
             (203, None, None, None, None, None, None), (204, "", None, None, 0, None, None), (None, texts[5][1] + " unlike the others", "de", None, None, None, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark")
    return path


def test_every_stage_takes_effect(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: r.text for r in rows}
    assert set(range(80)) <= kept.keys() and len(rows) == len(kept)
    assert not {200, 201, 203, 204} & kept.keys()
    assert "Zq8vK2mX9pL4" not in kept.get(202, "")
    assert all(r.n_tokens > 20 for r in rows)


def test_columns_stay_and_empty_tables_pass(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, folder).columns == docs.columns, name
    docs.limit(0).write.parquet(f"{tmp_path}/documents")
    spark.read.parquet(f"{folder}/benchmark").limit(0).write.parquet(f"{tmp_path}/benchmark")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
