"""Ranked search of documents by the terms of short texts, such as benchmark items.

A document is kept as the vector of those of its terms that any item has, most frequent first. A task puts its
vectors into a trie, in which documents with the same frequent terms share a path. Each node knows the largest
frequency of every term below it and the smallest length norm, which bounds the scores there; a depth-first search
for each item leaves out nodes that can't reach its best documents so far. Only those few go through a shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorewise.llm.components import checkpointed
from scorewise.llm.words import WordHasher, small_batches

#: Bytes that are no part of a term once A-Z are lower case: all ASCII characters but letters and digits.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Terms of documents in one trie, documents below a node that is not split further, and bytes of items in one pass.
TRIE_TERMS, LEAF_DOCUMENTS, PASS_BYTES = 4_000_000, 128, 4 << 20


class Query(NamedTuple):
    """The terms of an item as positions in the common table of terms, each with its weight times its number in the item."""

    terms: np.ndarray
    weights: np.ndarray


class Level(NamedTuple):
    """The nodes of one depth of a trie, in order of their documents.

    Node i holds the documents from starts[i] up to stops[i] and has the nodes from first[i] up to first[i + 1] of the next level below it.
    keys are term * len(starts) + node in ascending order, for each term below each node, and tops the term's largest frequency there.
    """

    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    norms: np.ndarray
    keys: np.ndarray
    tops: np.ndarray


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from starts up to stops, and the number of the range each belongs to."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owner


class Trie:
    """The documents of a task, sorted by their term vectors; a level's nodes are runs of documents that begin alike."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """terms[offsets[i]:offsets[i + 1]] are the terms of document i, the most frequent ones first."""
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.norms, self.lengths = ids[order], norms[order], np.diff(offsets)[order]
        at, owner = _ranges(offsets[order], offsets[order + 1])
        by_term = np.argsort(terms[at], kind="stable")
        terms_of, owner, self.counts = terms[at][by_term], owner[by_term], counts[at][by_term]
        self.keys = terms_of * len(ids) + owner
        places = order.tolist()
        #: Length of the path that a document shares with the one before it.
        self.shared = np.array([0, *(_common(terms[offsets[i]:offsets[i + 1]], terms[offsets[k]:offsets[k + 1]]) for i, k in zip(places, places[1:]))])
        self.levels = self._levels(terms_of, owner, self.counts)

    def _levels(self, terms: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> list[Level]:
        levels, starts, stops = [], np.zeros(1, np.int64), np.array([len(self.ids)])
        while len(starts):
            node = np.searchsorted(starts, owner, side="right") - 1
            inside = (node >= 0) & (owner < stops[node])
            terms, owner, counts, node = terms[inside], owner[inside], counts[inside], node[inside]
            keys = terms * len(starts) + node
            begins = np.flatnonzero(np.diff(keys, prepend=-1))
            # The ranges between the nodes are computed too and left out again.
            norms = np.minimum.reduceat(np.append(self.norms, np.iinfo(np.int64).max), np.stack([starts, stops], 1).ravel())[::2]
            below = [self._branches(a, b) for a, b in zip(starts.tolist(), stops.tolist())]
            levels.append(Level(starts, stops, np.cumsum([0, *map(len, below)]), norms, keys[begins],
                                np.maximum.reduceat(counts, begins) if len(begins) else counts))
            starts, stops = np.concatenate(below), np.concatenate([np.append(cuts[1:], stop)[:len(cuts)] for cuts, stop in zip(below, stops.tolist())])
        return levels

    def _branches(self, start: int, stop: int) -> np.ndarray:
        """Where the branches below a node begin; none if it has few documents or all of them have the same terms."""
        if stop - start <= LEAF_DOCUMENTS:
            return np.zeros(0, np.int64)
        inner = self.shared[start + 1:stop]
        # Documents without further terms come first and stay together.
        cuts = np.flatnonzero((inner == inner.min()) & (self.lengths[start + 1:stop] > inner.min())) + start + 1
        return np.concatenate([[start], cuts]) if len(cuts) else cuts

    def search(self, query: Query, most: int) -> list[tuple[int, int]]:
        """(score, -id) of the best documents for a query, equal scores by ascending id; none has a score of 0."""
        best: list[tuple[int, int]] = []
        waiting = [(1, 0, 0)]
        while waiting:
            bound, depth, node = waiting.pop()
            # A document with the same score as the last of the best may still have a smaller id.
            if len(best) == most and bound < best[0][0]:
                continue
            level = self.levels[depth]
            low, high = int(level.first[node]), int(level.first[node + 1])
            if low == high:
                self._rank(query, int(level.starts[node]), int(level.stops[node]), most, best)
                continue
            below = self.levels[depth + 1]
            bounds = _scores(query, below.keys, below.tops, below.norms, low, high)
            waiting += [(int(bounds[k]), depth + 1, low + k) for k in np.argsort(bounds, kind="stable").tolist() if bounds[k] > 0]
        return best

    def _rank(self, query: Query, start: int, stop: int, most: int, best: list) -> None:
        scores = _scores(query, self.keys, self.counts, self.norms, start, stop)
        good = np.flatnonzero(scores >= max(1, best[0][0] if len(best) >= most else 1))
        good = good[np.lexsort([self.ids[start + good], -scores[good]])[:most]]
        for pair in zip(scores[good].tolist(), (-self.ids[start + good]).tolist()):
            if len(best) < most:
                heapq.heappush(best, pair)
            else:
                heapq.heappushpop(best, pair)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many terms two vectors begin with alike."""
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    return int(differ.argmax()) if differ.any() else size


def _scores(query: Query, keys: np.ndarray, counts: np.ndarray, norms: np.ndarray, low: int, high: int) -> np.ndarray:
    """Scores of the columns from low up to high, of which keys holds term * len(norms) + column."""
    bounds = np.searchsorted(keys, np.concatenate([query.terms * len(norms) + low, query.terms * len(norms) + high]))
    at, term = _ranges(bounds[:len(query.terms)], bounds[len(query.terms):])
    column = keys[at] % len(norms)
    scores = np.zeros(high - low, np.int64)
    np.add.at(scores, column - low, query.weights[term] * (1_000_000_000 * counts[at] // (1000 * counts[at] + 12 * norms[column])))
    return scores


def _term_counts(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the rows of a text column: number of terms, then row, hash and frequency of each distinct term, by row and hash."""
    words = WordHasher(SEPARATORS)(column)
    sizes = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort([words.hashes, rows])
    rows, hashes = rows[order], words.hashes[order]
    begins = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])) if len(rows) else rows
    return sizes, rows[begins], hashes[begins], np.diff(np.append(begins, len(rows)))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _restricted(wanted: np.ndarray):
    """Rows (id, size, terms, counts): a document's number of terms, and those in wanted as positions there, with frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sizes, rows, hashes, counts = _term_counts(batch.column("text"))
            place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            there = wanted[place] == hashes
            offsets = np.searchsorted(rows[there], np.arange(len(sizes) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes.astype(np.int64)), _lists(place[there].astype(np.int32), offsets), _lists(counts[there].astype(np.int64), offsets)],
                names=["id", "size", "terms", "counts"])
    return run


def _searched(ranks: np.ndarray, queries: dict[int, Query], documents: int, all_terms: int, most: int):
    """Rows (item, id, score): the best documents of each trie. ranks[t] is the place of term t in descending order of frequency."""
    def trie(parts: list[pa.RecordBatch]) -> Trie:
        table = pa.Table.from_batches(parts).combine_chunks()
        flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
        size = table["size"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(table["terms"].combine_chunks().value_lengths().to_numpy())]).astype(np.int64)
        terms = ranks[flat("terms")]
        order = np.lexsort([terms, np.repeat(np.arange(len(size)), np.diff(offsets))])
        norms = 100 - 25 + 25 * size * documents // all_terms
        return Trie(table["id"].to_numpy(), norms, offsets, terms[order], flat("counts")[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            index = trie(parts)
            rows = [(item, -negative, score) for item, query in queries.items() for score, negative in index.search(query, most)]
            item, ids, scores = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=["item", "id", "score"])

        parts, held = [], 0
        for batch in batches:
            parts.append(batch)
            held += len(batch.column("terms").flatten()) + batch.num_rows
            if held >= TRIE_TERMS:
                yield found(parts)
                parts, held = [], 0
        if parts:
            yield found(parts)
    return run


def _pass(docs: DataFrame, items: list[tuple[int, str]], most: int) -> DataFrame | None:
    """(item, id, score) of the best documents of the given items, or of None if none of them has a term or no document has one."""
    _, owner, hashes, repeats = _term_counts(pa.array([text for _, text in items], pa.string()))
    wanted = np.unique(hashes)
    if not len(wanted):
        return None
    vectors = checkpointed(docs.mapInArrow(_restricted(wanted), "id long, size long, terms array<int>, counts array<long>"))
    documents, all_terms = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not documents:
        return None
    # At most one row for each term of the pass.
    holders = np.zeros(len(wanted), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    ranks = np.empty(len(wanted), np.int64)
    ranks[np.argsort(-holders, kind="stable")] = np.arange(len(wanted))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    place = np.searchsorted(wanted, hashes)
    queries = {items[i][0]: Query(ranks[place[owner == i]], (repeats * weights[place])[owner == i]) for i in np.unique(owner).tolist()}
    found = vectors.where("id is not null and size(terms) > 0").select("id", "size", "terms", "counts")
    return found.mapInArrow(_searched(ranks, queries, documents, all_terms, most), "item long, id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text", most: int = 20) -> DataFrame:
    """(item, rank, id, score): the documents that match each item best, at most so many, with scores above 0.

    Terms are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower case. A score adds up, over the
    terms of an item with repeats, the term's weight by rareness times its frequency in the document, which counts less
    the more there are and the longer the document is. All of it is 64-bit integer arithmetic but for the weight's logarithm. Equal
    scores are ranked by ascending id. Ids are cast to long. Null and empty texts have no terms. Documents with a null id count in the
    statistics but aren't found; items with one are left out. Rows with equal item ids are one item with the terms of all of them,
    except that equal rows count once. Repeated document rows are separate results. Items are read in passes of about PASS_BYTES, each of which reads the
    documents once.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    asked = (items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).cast("string").alias("text"))
             .where("item is not null and text is not null").distinct().groupBy("item").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    asked = checkpointed(asked)
    passes = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES)
    results = [_pass(docs, [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect()], most) for k in range(passes)]
    found = documents.sparkSession.createDataFrame([], "item long, id long, score long")
    for result in results:
        found = found if result is None else found.unionAll(result)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, out of all documents."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
