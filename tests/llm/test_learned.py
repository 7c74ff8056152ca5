"""Toxicity and mixing on invented texts with a known answer, and the pipeline of all stages."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from corpus_rows import documents, near, odd_texts, prose

import corpus_pipeline
from buyerlens.llm import toxicity
from buyerlens.llm.mixing import fit_domains, mixing_rates
from buyerlens.llm.queries import tokenizer_definition
from buyerlens.llm.storage import shared_path
from buyerlens.llm.token_counts import token_counts
from buyerlens.llm.toxicity import fit_positive_unlabelled, fit_toxicity, score_toxicity
from buyerlens.llm.word_features import matrix, sample_fraction, telling_words


def test_positive_unlabelled_learning_finds_hidden_positives():
    chance = np.random.default_rng(1)
    truth = np.r_[np.ones(1000, bool), chance.random(8000) < 0.2]
    x = (chance.random((len(truth), 20)) < np.where(truth[:, None], 0.6, 0.2)).astype(float)
    weights, bias = fit_positive_unlabelled(x, np.arange(len(truth)) < 1000, 0.2)
    # Knowing the true shares of every feature, one gets 0.98.
    assert np.mean((x @ weights + bias > 0)[1000:] == truth[1000:]) > 0.96


def test_learning_takes_little_memory_beside_the_sample():
    chance = np.random.default_rng(2)
    sets = [np.unique(chance.integers(0, 2000, 30)).astype(np.uint32) for _ in range(4000)]
    group, words = np.arange(4000) % 2, np.arange(1000, dtype=np.uint32)
    tracemalloc.start()
    try:
        telling_words(sets, group, 2, 1000)
        x = matrix(sets, words)
        fit_positive_unlabelled(x, group == 1, 0.2, steps=3)
        fit_domains(x, group, 2, steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < x.size * 4  # less than all entries in single precision


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(3)
    toxic = [i % 6 == 0 for i in range(600)]
    texts = [prose(i, 60) + (" " + " ".join(chance.sample(["grubface", "dolt", "vermin"], 2)) if t else "")
             for i, t in enumerate(toxic)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t), 0) for i, t in enumerate(toxic)], "doc_id long, toxic int, quality int")
    model = fit_toxicity(docs.where("doc_id < 450"), labels.where("doc_id < 450"))
    rows = score_toxicity(documents(spark, texts + odd_texts()), model).collect()
    assert len(rows) == len(texts) + len(odd_texts()) and all(0 <= r.toxicity <= 1 for r in rows)
    scores = {r.doc_id: r.toxicity for r in rows}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(450, 600)]) > 0.97
    assert all(scores[i] < 0.5 for i in range(600, len(rows)))
    nothing = fit_toxicity(docs, labels.where("false"))
    assert score_toxicity(docs, nothing).where("toxicity >= 0.5").count() == 0


def test_small_shares_are_sampled_too(spark):
    rows = spark.range(30_000_000).withColumnRenamed("id", "doc_id")
    assert 5 < rows.where(sample_fraction(10_000_000_000, 8000)).count() < 60


def test_toxic_texts_without_others_are_an_error(spark, monkeypatch):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "UNLABELLED_ROWS", 0)
    with pytest.raises(ValueError, match="unlabelled"):
        fit_toxicity(documents(spark, ["one", "two"]), labels)


def test_mixing_reaches_targets(spark):
    texts = [prose(i, 20 + i % 50) + (" red rot rye" if i % 4 == 0 else " blue bay bee") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, "red" if i % 4 == 0 else "blue") for i in range(0, 400, 2)], "doc_id long, domain string")
    rows = mixing_rates(documents(spark, texts), labels, {"red": 0.6, "blue": 0.4}).collect()
    assert len(rows) == len(texts) and all(r.rate >= 0 and abs(r.copies - r.rate) <= 1 for r in rows)
    total = sum(r.n_tokens for r in rows)
    for domain, share in (("red", 0.6), ("blue", 0.4)):
        assert sum(r.rate * r.n_tokens * r.posteriors[domain] for r in rows) / total == pytest.approx(share, abs=0.002)
    assert mixing_rates(documents(spark, []), labels, {"red": 1.0, "blue": 1.0}).collect() == []


def test_mixing_weighs_scripts_without_blanks_by_their_tokens(spark):
    pytest.importorskip("tokenizers")
    texts = ["数据" * (20 + i) if i % 2 else prose(i, 20) for i in range(40)]
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(40)], "doc_id long, domain string")
    docs, definition = documents(spark, texts), tokenizer_definition()
    rows = mixing_rates(docs, labels, {"a": 0.5, "b": 0.5}, tokenizer_json=definition).collect()
    counts = token_counts(docs, definition, shared_path(spark, "cache")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {r.doc_id: r.n_tokens for r in counts}
    assert min(r.n_tokens for r in rows if r.doc_id % 2) > 10


def test_pipeline_removes_what_it_should_and_keeps_the_rest(spark, tmp_path):
    chance = random.Random(8)
    # Invented insults, key and benchmark items.
    toxic = [i % 8 == 0 for i in range(480)]
    texts = [prose(i, 80) + (" " + " ".join(chance.sample(["grubface", "dolt", "vermin"], 2)) if t else "")
             for i, t in enumerate(toxic)]
    items = [prose(9000 + i, 30) for i in range(5)]
    copies = [texts[1], near(texts[1], 1, 1), near(texts[2], 2, 1)]
    leaks = [f"{prose(700 + i, 40)} {item} {prose(800 + i, 40)}" for i, item in enumerate(items)]
    key = f"{prose(900, 30)} token = 9f8e7d6c5b4a39281706f5e4 end"
    docs = documents(spark, [*texts, *copies, *leaks, key])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(t), i % 3 and 1) for i, t in enumerate(toxic) if i % 4 < 3]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = {i for i, t in enumerate(toxic) if t} | {480, 481, 482}
    assert kept.keys() == set(range(489)) - gone
    assert all(kept[i].text == texts[i] for i in kept if i < 480)
    assert all(kept[483 + i].text == leak.replace(items[i], " ") for i, leak in enumerate(leaks))
    assert kept[488].text == key.replace("token = 9f8e7d6c5b4a39281706f5e4", "[secret]")
    assert all(r.rate >= 0 for r in kept.values())
