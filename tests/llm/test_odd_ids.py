"""Rows that share a doc_id or have none, and columns whose names the jobs use themselves."""

from __future__ import annotations

import pytest
from corpus_rows import near, prose

import corpus_pipeline
from buyerlens.llm import decontamination, licenses, mixing, near_copies, personal_data, repeated_passages, secrets

CLASHING = ["toxicity", "rate", "live", "row", "words", "spans", "n", "node", "copies"]
# Invented address and key.
TEXTS = [f"{prose(i, 60)} mail a{i}@b.example token = 9f8e7d6c5b4a3928170{i}" for i in range(8)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-ids"))
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, TEXTS[3]), (None, TEXTS[0]), (None, None), (20, near(TEXTS[5], 1, 1))]
    extra = ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), *CLASHING) for i, t in rows],
                          f"doc_id long, text string, lang string, source string, n_chars long, {extra}"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, i % 2) for i in range(6)] + [(None, None, None), (2, 0, 0)],
                          "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(4, 60)), (1, prose(4, 60)), (None, None), (None, "so few")],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("job", [
    near_copies.near_copies, repeated_passages.repeated_passages, secrets.leaked_secrets, personal_data.personal_data,
    licenses.license_mentions], ids=lambda job: job.__name__)
def test_rows_with_one_id_get_one_result(spark, folder, job):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {}
    for row in job(docs).collect():
        assert found.setdefault(row.doc_id, row) == row or row.doc_id is None
    assert found.keys() - {None} == {*range(8), 20}
    alone = {r.doc_id: r for r in job(docs.distinct()).collect()}
    assert all(found[i] == alone[i] for i in (*range(8), 20))


def test_benchmark_hits_and_rates_of_repeated_rows(spark, folder):
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = {r.doc_id: r["items"] for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert hits[4] == ["1"] and hits[3] == []
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "if(quality = 1, 'a', 'b') as domain")
    assert {r.doc_id for r in mixing.mixing_rates(docs, labels, {"a": 0.5, "b": 0.5}).collect()} == {None, *range(8), 20}


def test_stages_keep_columns_and_one_row_of_each_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns, name
        assert all([r[c] for c in CLASHING] == CLASHING for r in done.collect()), name
    kept = [(r.doc_id, r.text is None) for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(kept, key=str) == [*((i, False) for i in range(8)), (None, True)]


def test_pipeline_keeps_texts_without_an_id_or_with_a_shared_one(spark, tmp_path):
    # Invented keys.
    texts = [f"{prose(i, 60)} token = 9f8e7d6c5b4a3928170{i}" for i in range(9)]
    rows = [(i // 3 and 7 if i < 6 else None, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, texts[8])]
    spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0, 1), (7, 0, 0)], "doc_id long, toxic int, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = sorted((str(r.doc_id), r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert kept == sorted((str(i), f"{t[:t.index('token')]}[secret]") for i, t in rows[:9])
