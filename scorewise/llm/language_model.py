"""Scores of documents under an n-gram language model with stupid backoff, counted on a whole corpus.

A word scores count(sequence) / count(sequence without the word) for the longest sequence that ends with it. If
that is rarer than the model keeps, it scores 0.4 times what the next shorter one gives, and at last
count(word) / words. The counts of words and sequences are tables partitioned by 64-bit hash. Documents are
dealt into groups; a group adds its distinct sequences to the tables and gets back their counts in the
corpus, so a frequent sequence is one entry per group and no task holds the whole vocabulary. Words and
pairs are counted first. A longer sequence is only sent if both shorter ones in it are frequent enough.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.components import checkpointed
from scorewise.llm.words import NOT_ALPHANUMERIC, WordHasher, mix

BACKOFF = 0.4
#: Bytes of text in a group of documents, and the least number of groups.
GROUP_BYTES, LEAST_GROUPS = 1 << 23, 32
#: Stands for the start of a text, which is counted like a word.
_START = np.uint64(0x9E3779B97F4A7C15)
SENT = pa.schema([("step", pa.int64()), ("part", pa.int64()), ("docs", pa.int64()), ("names", pa.binary()), ("counts", pa.binary())])


def _sequences(texts, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the sequences of 1 to order words that end at each word, its place in its text, and its row.

    Place 0 is the start of a text that has words. A sequence of k words exists from place k - 1 on.
    """
    words = WordHasher(NOT_ALPHANUMERIC)(texts)
    sizes = np.diff(words.offsets)
    filled = np.flatnonzero(sizes)
    hashes = np.insert(words.hashes, words.offsets[filled], _START)
    sizes = sizes[filled] + 1
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [hashes]
    for _ in range(1, order):
        found.append(mix(_before(found[-1]) * np.uint64(3) + hashes))
    return found, place, np.repeat(filled, sizes)


def _before(values: np.ndarray) -> np.ndarray:
    """What stands at the word before each word; the first one's is never used."""
    return np.concatenate([values[:1], values[:-1]])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones; the high ones are mostly 0 and compress."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _steps(order: int) -> list[list[int]]:
    """Lengths (less one) that are counted together: words and pairs, then each longer length by itself."""
    return [list(range(min(order, 2))), *([k] for k in range(2, order))]


def _asked(step: list[int], place: np.ndarray, counts: list[np.ndarray], least_count: int) -> list[np.ndarray]:
    """For each length of a step, the words that end a sequence that can be frequent enough: both shorter ones in it are."""
    if step[0] < 2:
        return [place >= k for k in step]
    frequent = counts[-1] >= least_count
    return [(place >= step[0]) & frequent & _before(frequent)]


def _known_counts(found: list[np.ndarray], place: np.ndarray, known: pa.Table, done: int, least_count: int) -> list[np.ndarray]:
    """For the lengths of the first steps, how often the corpus has the sequence at each word; 1 if that wasn't asked."""
    counts = []
    known = known.select(["step", "part", "counts"]).sort_by([("step", "ascending"), ("part", "ascending")])
    steps, values = known.column("step").to_numpy(), known.column("counts").to_pylist()
    for number, step in enumerate(_steps(len(found))[:done]):
        rows = [np.zeros(0, np.int64), *(_unpacked(zlib.decompress(values[i])) for i in np.flatnonzero(steps == number))]
        masks = _asked(step, place, counts, least_count)
        # The group's distinct hashes in order are those that it sent, part by part.
        _, at = np.unique(np.concatenate([found[k][mask] for k, mask in zip(step, masks)]), return_inverse=True)
        whole = np.concatenate(rows)[at]
        for mask in masks:
            count = np.ones(len(place), np.int64)
            count[mask], whole = whole[:mask.sum()], whole[mask.sum():]
            counts.append(count)
    return counts


def _own_counts(number: int, parts: int, order: int, least_count: int):
    """Rows (step, part, docs, names, counts): how often a group of documents has the sequences of a step, cut by ranges of hashes.

    What the group knows of earlier steps goes along without names.
    """
    def run(table: pa.Table, known: pa.Table | None = None) -> pa.Table:
        found, place, _ = _sequences(table.column("text"), order)
        step, docs = _steps(order)[number], table.column("docs")[0].as_py() if table.num_rows else None
        masks = _asked(step, place, _known_counts(found, place, known, number, least_count) if number else [], least_count)
        names, counts = np.unique(np.concatenate([found[k][mask] for k, mask in zip(step, masks)]), return_counts=True)
        bounds = [0, *np.searchsorted(names, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)).tolist(), len(names)]
        rows = [(number, k, docs, _packed(np.diff(names[a:b], prepend=np.uint64(0))), zlib.compress(_packed(counts[a:b]), 1))
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        if known is not None:
            rows += [(r["step"], r["part"], r["docs"], None, r["counts"]) for r in known.to_pylist()]
        return pa.Table.from_pylist([dict(zip(SENT.names, r)) for r in rows], SENT)
    return run


def _whole_counts(table: pa.Table) -> pa.Table:
    """Rows (step, part, docs, counts): for the sequences that a group sent, in their order, the counts of all groups together."""
    asked = table.filter(pc.is_valid(table.column("names")))
    done = table.filter(pc.is_null(table.column("names"))).drop_columns(["names"])
    if not asked.num_rows:
        return done
    names = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in asked.column("names").to_pylist()]
    _, at = np.unique(np.concatenate(names), return_inverse=True)
    own = np.concatenate([_unpacked(zlib.decompress(x)) for x in asked.column("counts").to_pylist()])
    total = np.zeros(at.max() + 1, np.int64)
    np.add.at(total, at, own)
    counts = np.split(total[at], np.cumsum([len(x) for x in names])[:-1])
    counts = pa.array([zlib.compress(_packed(x), 1) for x in counts], pa.binary())
    return pa.concat_tables([done, asked.drop_columns(["names", "counts"]).append_column("counts", counts).cast(done.schema)])


def _scores(order: int, least_count: int):
    """Rows (id, n_words, log_score, own): own is the number of words scored by their own share of all words.

    Their scores still lack the division by the number of all words.
    """
    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        found, place, row = _sequences(docs.column("text"), order)
        counts = _known_counts(found, place, known, order, least_count)
        score, own = np.log10(counts[0]), np.ones(len(place), bool)
        for k in range(1, order):
            there = place >= k
            kept = there & (counts[k] >= least_count)
            score = np.where(kept, np.log10(counts[k] / _before(counts[k - 1])), score + there * math.log10(BACKOFF))
            own &= ~kept
        word = place > 0
        ids, at = np.unique(docs.column("id").to_numpy(), return_inverse=True)
        at, total = at[row[word]], len(ids)
        return pa.table({"id": ids, "n_words": np.bincount(at, minlength=total).astype(np.int64), "log_score": np.bincount(at, score[word], total).astype(float),
                         "own": np.bincount(at, own[word], total).astype(np.int64)})
    return run


def backoff_scores(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = 3, least_count: int = 2) -> DataFrame:
    """(id, n_words, log_score, mean_log_score): how likely each whole text is under its own corpus.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower case. log_score
    is the sum of the words' base-10 logarithms, the first after the start of a text, and mean_log_score
    divides it by the number of words. Sequences of up to order words are counted. Every word has its own
    count; longer sequences that occur fewer than least_count times in the corpus aren't kept by the model.
    Null and empty texts have 0 words, a log_score of 0 and no mean. Ids are whole numbers. Rows with
    equal ids are added up as one document; those with a null id are left out.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    groups = max(LEAST_GROUPS, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))
    docs = docs.withColumn("docs", F.pmod(F.xxhash64("id"), F.lit(groups)))
    sent = "step long, part long, docs long, names binary, counts binary"
    steps = [_own_counts(number, groups, order, least_count) for number in range(len(_steps(order)))]
    own = docs.groupBy("docs").applyInArrow(lambda table: steps[0](table), sent)
    known = own.groupBy("part").applyInArrow(_whole_counts, "step long, part long, docs long, counts binary")
    for step in steps[1:]:
        own = docs.groupBy("docs").cogroup(known.groupBy("docs")).applyInArrow(step, sent)
        known = own.groupBy("part").applyInArrow(_whole_counts, "step long, part long, docs long, counts binary")
    scored = checkpointed(docs.groupBy("docs").cogroup(known.groupBy("docs")).applyInArrow(
        _scores(order, least_count), "id long, n_words long, log_score double, own long"))
    words = scored.agg(F.sum("n_words")).first()[0] or 1
    score = F.col("log_score") - F.col("own") * math.log10(words)
    return scored.select(F.col("id").alias(id_column), "n_words", score.alias("log_score"), F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean_log_score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents under the counts of all documents."""
    return backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
