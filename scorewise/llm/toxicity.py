"""Toxicity scores of documents by a classifier that is indifferent to which group a text mentions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.words import NOT_ALPHANUMERIC, WordHasher, Words, distinct_sets, mix, small_batches

#: Terms that may replace each other without making a text more or less toxic. The last is neutral.
IDENTITY_TERMS = (
    "women", "men", "black", "white", "asian", "muslim", "christian", "jewish", "hindu", "atheist",
    "gay", "lesbian", "straight", "trans", "disabled", "deaf", "blind", "immigrants", "refugees", "people",
)
#: Labelled rows that the classifier is fitted on at most; they are chosen by a hash of their id.
TRAINING_ROWS = 12_000
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6, 8)
FEATURES = 3000
TOXIC_FROM = 0.3


def features(words: Words) -> np.ndarray:
    """A 64-bit feature per word and kind (rows: the whole word, then its beginnings; 0: shorter word)."""
    lengths = words.ends - words.starts
    out, code = [words.hashes], np.zeros(len(lengths), np.uint64)
    last = max(len(words.data) - 1, 0)
    for k in range(max(BEGINNINGS)):
        if len(lengths):
            code = code * np.uint64(257) + words.data[np.minimum(words.starts + k, last)] + np.uint64(1)
        if k + 1 in BEGINNINGS:
            out.append(np.where(lengths > k + 1, mix(code + np.uint64(k << 56)), np.uint64(0)))
    return np.stack(out)


def fit(rows: list[np.ndarray], labels: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]],
        indifference: float = 10.0, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights) of a logistic regression on the presence of features; the last weight is the bias.

    Features are those much more frequent in rows with label 1: five standard deviations, at least 5
    rows. swaps holds, for each identity term of a row and each term that may replace it, the features
    that go and those that come; the squared change in log-odds is penalised by indifference. With
    one class only there are no features and the bias gives the share of label 1.
    """
    n, positive = len(labels), int(labels.sum())
    bias = np.log((positive + 0.5) / (n - positive + 0.5))
    if not 0 < positive < n:
        return np.zeros(0, np.uint64), np.array([bias])
    names, ids = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    hits = np.bincount(ids, labels[owner], len(names))
    share = np.bincount(ids, minlength=len(names)) / n
    gap = hits / positive - (share * n - hits) / (n - positive)
    z = gap / np.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive)) + 1e-12)
    chosen = np.flatnonzero((z > 5) & (hits >= 5) & (names != 0))
    chosen = np.sort(chosen[np.argsort(-z[chosen], kind="stable")[:FEATURES]])
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    names, keep = names[chosen], column[ids] >= 0
    owner, ids = owner[keep], column[ids][keep]

    changes = np.zeros((len(swaps), len(names)))
    for change, (gone, come) in zip(changes, swaps):
        change[np.isin(names, gone)] += 1
        change[np.isin(names, come)] -= 1
    changes = changes[np.abs(changes).sum(axis=1) > 0]

    w = np.concatenate([np.zeros(len(names)), [bias]])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        odds = np.bincount(owner, w[ids], n) + w[-1]
        error = (1 / (1 + np.exp(-odds)) - labels) / n
        slope = np.concatenate([np.bincount(ids, error[owner], len(names)) + 1e-4 * w[:-1], [error.sum()]])
        if len(changes):
            slope[:-1] += indifference / len(changes) * (changes.T @ (changes @ w[:-1]))
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return names, w


def _train(identity_terms: tuple[str, ...], indifference: float):
    def run(table: pa.Table) -> pa.Table:
        hasher, rows = WordHasher(NOT_ALPHANUMERIC), []
        terms = hasher(pa.array(identity_terms))
        of_term = features(terms).T
        mentioned = np.zeros(len(of_term), bool)
        table = table.sort_by("id")
        for batch in small_batches(table.to_batches(), "text"):
            words = hasher(batch.column("text"))
            mentioned |= np.isin(terms.hashes, words.hashes)
            kinds = features(words)
            items, offsets = distinct_sets(kinds.T.reshape(-1), words.offsets * len(kinds))
            rows += [items[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        swaps = [(of_term[i], of_term[j]) for i in np.flatnonzero(mentioned) for j in range(len(of_term)) if i != j]
        names, weights = fit(rows, table.column("label").to_numpy().astype(float), swaps, indifference)
        return pa.table({"feature": np.concatenate([names, np.zeros(1, np.uint64)]).view(np.int64), "weight": weights})
    return run


def train_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", identity_terms: tuple[str, ...] = IDENTITY_TERMS,
                   indifference: float = 10.0, rows: int = TRAINING_ROWS) -> list[tuple[int, float]]:
    """The weights of a toxicity classifier as (feature, weight) pairs, the bias under feature 0.

    Fitted in one task on at most rows labelled documents. Labels other than 0 and 1 and ids without
    a document are left out; a null text counts as empty. Without any labelled row the model scores
    every text 0.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .where("label in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
             .join(F.broadcast(sample), "id").select(F.xxhash64("id").alias("id"), "text", "label", F.lit(0).alias("task")))
    model = texts.groupBy("task").applyInArrow(_train(identity_terms, indifference), "feature long, weight double")
    return [tuple(r) for r in model.collect()] or [(0, -30.0)]


def _score(model):
    def run(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        pairs = sorted((f % (1 << 64), w) for f, w in model if f)
        bias = sum(w for f, w in model if not f)
        names, weights = np.array([f for f, _ in pairs], np.uint64), np.array([w for _, w in pairs])
        maybe = np.zeros(1 << 16, bool)
        maybe[names & np.uint64(0xFFFF)] = True
        for batch in small_batches(batches, "text"):
            words = hasher(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            found = []
            for kind in features(words) if len(names) else []:
                at = np.flatnonzero(maybe[kind & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(names, kind[at]), len(names) - 1)
                hit = names[place] == kind[at]
                found.append(owner[at[hit]] * len(names) + place[hit])
            odds = np.full(batch.num_rows, bias)
            if found:
                row, place = np.divmod(np.unique(np.concatenate(found)), len(names))
                odds += np.bincount(row, weights[place], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in batch.schema.names if c != "text"],
                                              pa.array(1 / (1 + np.exp(-odds)))],
                                             names=[c for c in batch.schema.names if c != "text"] + ["score"])
    return run


def score_toxicity(documents: DataFrame, model: list[tuple[int, float]], id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score): the probability that each whole text is toxic. Null and empty texts get the bias alone."""
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_score(model), f"id {kind}, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept for testing: a quarter of all ids, by their CRC-32."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a classifier that has seen no label of the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = score_toxicity(documents, train_toxicity(documents, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
