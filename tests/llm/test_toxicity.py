"""The toxicity classifier on invented sentences and on held-out labels."""

import os
import random

from scorewise.llm.toxicity import score_toxicity, toxic_documents, train_toxicity


def _sentences(seed=2):
    # Made up for the test: toxic sentences mention one group far more often than neutral ones do.
    rng, rows = random.Random(seed), []
    filler = [f"w{i}" for i in range(200)]
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.choices(filler, k=12)
        if toxic:
            words[3] = rng.choice(["horrible", "nasty", "vile"])
        if rng.random() < (0.6 if toxic else 0.05):
            words[6] = "women"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_neutral_mentions_score_low_with_swapped_terms(spark):
    rows = _sentences()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    probe = spark.createDataFrame([(1, "w1 w2 women w3"), (2, "w1 w2 people w3"), (3, "w1 NASTY w2"), (4, None), (5, "")], "doc_id long, text string")
    plain = {r.doc_id: r.score for r in score_toxicity(probe, train_toxicity(docs, labels, indifference=0)).collect()}
    fair = {r.doc_id: r.score for r in score_toxicity(probe, train_toxicity(docs, labels)).collect()}
    assert plain[1] > 3 * plain[2]
    assert fair[1] < 1.3 * fair[2] < 0.3
    assert fair[3] > 0.5 and fair[4] == fair[5] < 0.3


def test_tables_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert all(r.score < 1e-6 for r in score_toxicity(docs, train_toxicity(docs, none)).collect())
    one = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert score_toxicity(docs.limit(0), train_toxicity(docs, one)).collect() == []


def test_held_out_accuracy(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents(spark, path).where("held_out").join(truth, "doc_id").where("toxic is not null").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught / sum(r.toxic for r in rows) > 0.8
    assert caught / sum(r.predicted for r in rows) > 0.9
