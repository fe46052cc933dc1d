"""The stages run one after the other, keep clean documents and pass on all columns.

The documents are made up for the test.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    path = str(tmp_path_factory.mktemp("corpus"))
    calm = lambda: ". ".join(" ".join(f"word{rng.randrange(900)}" for _ in range(12)) for _ in range(6))
    item = calm()
    docs = [(i, calm() + ".", "en", f"s{i % 3}") for i in range(90)]
    docs += [(100 + i, calm().upper().replace(" ", "%%% "), "en", "s0") for i in range(30)]
    docs += [(200, docs[0][1], "en", "s1"), (201, calm() + " " + item, "en", "s1"),
             (202, None, None, None), (203, "", "en", "s2")]
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in docs[:120]], "doc_id long, quality int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns + (["shard", "slot"] if name == "sharding" else [])
    clean = set(range(90))
    assert clean | {200, 201} <= ids["quality"] and not ids["quality"] & set(range(100, 130))
    assert clean | {201} <= ids["near duplicates"] and 200 not in ids["near duplicates"]
    assert clean <= ids["decontamination"] and 201 not in ids["decontamination"]
    assert ids["sharding"] == ids["mixing"] <= ids["decontamination"]


def test_run_writes_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-2:] == ["shard", "slot"] and result.count() > 60


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() == 0
