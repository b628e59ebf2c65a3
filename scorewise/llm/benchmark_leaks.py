"""Passages of benchmark items in documents, verbatim or reworded."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.licenses import word_rarity
from scorewise.llm.words import NOT_ALPHANUMERIC, WordHasher, shingles, small_batches

#: Share of an item's words that a passage holds in their order, and share of its last sentence's words.
SAME_WORDS, SAME_ANSWER = 0.7, 0.6
#: Dimensions of the latent space, and the length of the passages it is fitted on, in lengths of an item.
RANK, WIDE = 100, 16
#: Passages whose weight all texts together have at most in the fit, and how many are multiplied at once.
MOST_WEIGHT, PASSAGES_AT_ONCE = 20_000, 256
#: Cosine in the latent space from which a passage is compared with an item.
NEAR = 0.6
#: Words that are added up before passages are formed from them, and how many such blocks are in memory at once.
BLOCK, BLOCKS_AT_ONCE = 4, 4_000
#: Items with fewer words are only looked for word for word; more items than this are searched for in several passes.
LEAST_WORDS, ITEMS_A_PASS = 8, 5000


def word_places(text: list[int]) -> dict[int, int]:
    """The places of each word of a text, as the bits of one number."""
    places: dict[int, int] = {}
    for i, x in enumerate(text):
        places[x] = places.get(x, 0) | 1 << i
    return places


def common_subsequence(a: list[int], b: list[int], places: dict[int, int] | None = None) -> int:
    """Length of the longest common subsequence, with a column of the table as the bits of one number; places are those of a's words."""
    places = places or word_places(a)
    full = row = (1 << len(a)) - 1
    for x in b:
        if x in places:
            match = row & places[x]
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class Items:
    """Benchmark items as numbers of words, which are numbered by falling inverse document frequency."""

    def __init__(self, rows: list[tuple[int, list[str], list[str]]], rarity: dict[str, float]):
        words = sorted(rarity, key=lambda w: (-rarity[w], w))
        number = {w: i for i, w in enumerate(words)}
        self.words, self.weights = words, np.maximum([rarity[w] for w in words], 0.1)  # words of all documents count a little
        self.ids = [i for i, _, _ in rows]
        self.texts = [[number[w] for w in text] for _, text, _ in rows]
        self.answers = [[number[w] for w in answer] for _, _, answer in rows]
        self.sizes = np.array([len(t) for t in self.texts])
        self.places = [(word_places(t), word_places(a)) for t, a in zip(self.texts, self.answers)]


def _numbering(items: Items):
    """A function that gives the words of a text column and the items' number of each, or -1."""
    hasher = WordHasher(NOT_ALPHANUMERIC)
    hashes = hasher(pa.array(items.words, pa.string())).hashes
    order = np.argsort(hashes)
    ranked = hashes[order]
    maybe = np.zeros(1 << 16, bool)
    maybe[hashes & np.uint64(0xFFFF)] = True

    def number(column):
        words = hasher(column)
        at = np.flatnonzero(maybe[words.hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(ranked, words.hashes[at]), len(ranked) - 1)
        known = ranked[place] == words.hashes[at]
        numbers = np.full(len(words.hashes), -1, np.int32)
        numbers[at[known]] = order[place[known]]
        return numbers, words.offsets
    return number


def _gram(passage: np.ndarray, numbers: np.ndarray, weights: np.ndarray, directions: np.ndarray, out: np.ndarray) -> None:
    """Add X'X @ directions to out, where X has a TF-IDF row of unit length for each passage; passage rises."""
    first, column = 0, np.zeros(len(weights), np.int64)
    while first < len(passage):
        last = int(np.searchsorted(passage, passage[first] + PASSAGES_AT_ONCE))
        words = np.flatnonzero(np.bincount(numbers[first:last], minlength=len(weights)))
        column[words] = np.arange(len(words))
        cell = (passage[first:last] - passage[first]) * len(words) + column[numbers[first:last]]
        rows = np.bincount(cell, minlength=PASSAGES_AT_ONCE * len(words)).reshape(-1, len(words)).astype(np.float32) * weights[words]
        rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
        out[words] += rows.T @ (rows @ directions[words])
        first = last


def latent_space(documents: DataFrame, items: Items, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors (words x rank) of the TF-IDF rows of the items and of all texts' passages.

    A randomised decomposition in one pass (Nystrom): the words' product matrix times random directions holds what is
    needed to rebuild its leading part. Only matrices with a row per word of the items leave Spark. If the texts have more than
    MOST_WEIGHT passages, all of them together weigh as much as so many, so that the items keep their part in the space.
    """
    height, length = 64, WIDE * int(np.median(items.sizes))
    weights = items.weights.astype(np.float32)
    directions = np.random.default_rng(0).normal(size=(len(items.words), min(rank + 20, len(items.words)))).astype(np.float32)

    def partial(batches):
        number, total, passages = _numbering(items), np.zeros(directions.shape), 0
        for batch in small_batches(batches, "text"):
            numbers, offsets = number(batch.column("text"))
            counts = np.diff(offsets)
            begin = np.concatenate([[0], np.cumsum(-(-counts // length))])
            at = np.flatnonzero(numbers >= 0)
            owner = np.repeat(np.arange(len(counts)), counts)[at]
            _gram(begin[owner] + (at - offsets[owner]) // length, numbers[at], weights, directions, total)
            passages += int(begin[-1])
        blocks = [total[k:k + height].astype(np.float32).tobytes() for k in range(0, len(total), height)] + [np.array([passages], np.float32).tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array(blocks, pa.binary())], names=["block", "part"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in table.column("part"))
        return pa.table({"block": table.column("block")[:1], "part": pa.array([total.tobytes()], pa.binary())})

    product = np.zeros(directions.shape)
    parts = documents.select("text").mapInArrow(partial, "block long, part binary").groupBy("block").applyInArrow(add, "block long, part binary")
    *blocks, passages = [np.frombuffer(r.part) for r in sorted(parts.collect())] or [np.zeros(1)]
    if blocks:
        product += np.concatenate(blocks).reshape(product.shape) * min(1, MOST_WEIGHT / max(passages[0], 1))
    _gram(np.repeat(np.arange(len(items.texts)), items.sizes), np.concatenate([np.array(t) for t in items.texts]), weights, directions, product)
    # A small multiple of the unit matrix is added for the time of the decomposition, which makes it stable.
    product += 1e-6 * np.linalg.norm(product) * directions
    core = directions.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-9 * values[-1]
    return np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0][:, :rank]


def _windows(items: Items, space: np.ndarray):
    """A function that finds (text, first word, end, item, cosine) of the passages near an item in the latent space.

    Passages are about as long as the item and start a quarter of their length apart. Their vectors are differences of
    running sums over blocks of words, so the cost of a passage doesn't depend on its length. A near passage is returned with
    half its length on both sides, unless it has too few of the item's words to hold it, each counted as often as the item has it at most.
    """
    places = np.concatenate([items.weights[:, None] * space, np.zeros((1, space.shape[1]))]).astype(np.float32)  # -1 is the last row
    norms = lambda x: np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]
    own = np.stack([places[t].sum(axis=0) for t in items.texts])
    own /= norms(own)
    lengths, group = np.unique(np.round(2 * np.log2(items.sizes)), return_inverse=True)
    widths = np.maximum(1, np.round(2 ** (lengths / 2) / BLOCK)).astype(int)
    widest = int(widths.max())
    # Marks at hashes of (item, word); a false mark only lets a passage through to the full comparison.
    size, rng = 1 << int(64 * items.sizes.sum()).bit_length(), np.random.default_rng(1)
    codes = np.concatenate([rng.integers(1, size, len(items.words)), [0]]).astype(np.int32)
    turns, times = rng.integers(0, size, len(items.texts)).astype(np.int32), np.zeros(size, np.int32)
    for i, text in enumerate(items.texts):
        np.add.at(times, codes[text] ^ turns[i], 1)
    marks = times > 0

    def find(numbers, offsets):
        counts = np.diff(offsets)
        # Empty blocks after each text keep passages from reaching into the next one.
        blocks = -(-counts // BLOCK) + widest
        begin = np.concatenate([[0], np.cumsum(blocks)])
        spans = np.concatenate([codes[numbers], np.zeros(2 * items.sizes.max(), np.int32)])
        at = np.flatnonzero(numbers >= 0)
        owner = np.repeat(np.arange(len(counts)), counts)[at]
        block = begin[owner] + (at - offsets[owner]) // BLOCK
        held = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=begin[-1]))])
        inner = np.arange(begin[-1]) - np.repeat(begin[:-1], blocks)
        cells = np.full((begin[-1] + widest, BLOCK), -1, np.int32)
        cells[block, (at - offsets[owner]) % BLOCK] = numbers[at]
        for low in range(0, begin[-1], BLOCKS_AT_ONCE):
            high = min(low + BLOCKS_AT_ONCE, begin[-1])
            if held[min(high + widest, begin[-1])] == held[low]:
                continue
            sums = np.zeros((high + widest - low + 1, places.shape[1]), np.float32)
            np.cumsum(sum(places[cells[low:high + widest, k]] for k in range(BLOCK)), axis=0, out=sums[1:])
            for k, width in enumerate(widths.tolist()):
                members, start = np.flatnonzero(group == k), np.arange(low, high)
                # A passage that holds an item has enough words that some item has.
                enough = held[np.minimum(start + width, begin[-1])] - held[start] >= SAME_WORDS / 2 * width * BLOCK
                start = start[enough & (inner[low:high] % max(1, width // 4) == 0)]
                passages = sums[start - low + width] - sums[start - low]
                products, lengths = passages @ own[members].T, norms(passages)
                near = np.flatnonzero(products >= np.float32(NEAR) * lengths)
                span = np.lib.stride_tricks.sliding_window_view(spans, 2 * items.sizes[members].max())
                for part in range(0, len(near), 10_000):
                    row, column = np.divmod(near[part:part + 10_000], len(members))
                    item, doc = members[column], np.searchsorted(begin, start[row], side="right") - 1
                    first = np.maximum(0, inner[start[row]] * BLOCK - items.sizes[item] // 2)
                    least, end = SAME_WORDS * items.sizes[item] - 1e-9, np.minimum(first + 2 * items.sizes[item], counts[doc])
                    shared = marks[span[offsets[doc] + first] ^ turns[item, None]]
                    held_by = np.flatnonzero(np.count_nonzero(shared, axis=1) >= least)
                    inside = np.arange(shared.shape[1]) < (end - first)[held_by, None]
                    still = np.count_nonzero(shared[held_by] & inside, axis=1) >= least[held_by]
                    held_by, inside = held_by[still], inside[still]
                    # Only now are repeats left out, which takes a sort: most passages are gone already.
                    words = np.sort(np.where(inside, span[(offsets[doc] + first)[held_by]], 0), axis=1)
                    counted = times[words ^ turns[item[held_by], None]]
                    counted[:, 1:][words[:, 1:] == words[:, :-1]] = 0
                    held_by = held_by[counted.sum(axis=1) >= least[held_by]]
                    cosines = products[row, column] / lengths[row, 0]
                    yield from zip(*(x[held_by].tolist() for x in (doc, first, end, item, cosines)))
    return find


def _search(items: Items, space: np.ndarray):
    """The passages near an item in the latent space that hold it."""
    def run(batches):
        number, find = _numbering(items), _windows(items, space)
        for batch in small_batches(batches, "text"):
            (numbers, offsets), ids, rows = number(batch.column("text")), batch.column("id"), []
            for doc, start, end, item, cosine in find(numbers, offsets):
                text = numbers[offsets[doc] + start:offsets[doc] + end].tolist()
                share = common_subsequence(items.texts[item], text, items.places[item][0]) / len(items.texts[item])
                if share < SAME_WORDS:
                    continue
                answer = common_subsequence(items.answers[item], text, items.places[item][1]) / len(items.answers[item])
                if answer >= SAME_ANSWER:
                    rows.append((ids[doc].as_py(), items.ids[item], start, cosine, share, answer))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 6, [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()])],
                names=["id", "item", "start", "cosine", "same_words", "same_answer"])
    return run


def _word_for_word(items: list[tuple[int, list[str]]]):
    """The first place of each short item in each text that has all its words in a row."""
    def run(batches):
        hasher, known = WordHasher(NOT_ALPHANUMERIC), {}
        for item, text in items:
            code = shingles(hasher(pa.array([" ".join(text)])), len(text))[0][0]
            known.setdefault(len(text), {}).setdefault(code, []).append(item)
        known = [(size, np.array(sorted(codes), np.uint64), [codes[c] for c in sorted(codes)]) for size, codes in known.items()]
        for batch in small_batches(batches, "text"):
            words, ids, rows = hasher(batch.column("text")), batch.column("id").to_pylist(), []
            for size, codes, named in known:
                found, offsets = shingles(words, size)
                place = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                at = np.flatnonzero(codes[place] == found)
                owner = np.searchsorted(offsets, at, side="right") - 1
                pairs, first = np.unique(owner * len(codes) + place[at], return_index=True)
                for pair, start in zip(pairs.tolist(), (at - offsets[owner])[first].tolist()):
                    doc, code = divmod(pair, len(codes))
                    rows += [(ids[doc], item, start, 1.0, 1.0, 1.0) for item in named[code]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, [pa.int64()] * 3 + [pa.float64()] * 3)],
                                             names=["id", "item", "start", "cosine", "same_words", "same_answer"])
    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item, start, cosine, same_words, same_answer): a row per document and benchmark item it holds.

    A passage holds an item if at least 70 % of the item's words stand in it in their order, and so do 60 % of the
    words of its last sentence, which gives the answer. start is the first word of the place compared. Candidates are the
    passages of all texts whose cosine to an item, in a latent space of TF-IDF weights, is 0.6 or more. The space
    is fitted on the items and on all words of all texts.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower case. Items of
    fewer than 8 words are held only by texts that have them word for word. Null texts hold nothing; rows with a null id are left out.
    """
    schema = "id long, item long, start long, cosine double, same_words double, same_answer double"
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sentences = F.filter(F.split(F.col(item_text_column), r"[.?!]+(?=\s|$)"), lambda s: s.rlike(pattern))
    items = benchmark.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).cast("long").alias("item"), F.regexp_extract_all(lower(item_text_column), F.lit(pattern), F.lit(0)).alias("text"),
        F.regexp_extract_all(lower(F.element_at(sentences, -1)), F.lit(pattern), F.lit(0)).alias("answer"))
    known = items.where(F.size("text") >= LEAST_WORDS).distinct()
    short = [tuple(r) for r in items.where(F.size("text").between(1, LEAST_WORDS - 1)).select("item", "text").distinct().collect()]
    passes = math.ceil(known.count() / ITEMS_A_PASS)
    found = documents.sparkSession.createDataFrame([], schema)
    if short:
        found = docs.mapInArrow(_word_for_word(short), schema)
    for k in range(passes):
        rows = [tuple(r) for r in known.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).sort("item", "text").collect()]
        if not rows:
            continue
        items = Items(rows, word_rarity(docs, sorted({w for _, text, _ in rows for w in text})))
        found = found.union(docs.mapInArrow(_search(items, latent_space(docs, items)), schema))
    best = F.max_by(F.struct("start", "cosine", "same_words", "same_answer"), F.struct("same_words", "cosine", -F.col("start")))
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(best.alias("best")).select(id_column, item_column, "best.*")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
