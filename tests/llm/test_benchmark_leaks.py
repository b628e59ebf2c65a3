"""Benchmark leaks planted in invented documents."""

import random

import numpy as np
import pyarrow as pa

from scorewise.llm.benchmark_leaks import Items, _numbering, _windows, benchmark_leaks, common_subsequence


def test_common_subsequence():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 80))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
        assert common_subsequence(a, b) == row[-1]


def _table(seed=6):
    # Made up for the test: items are planted whole, reworded, and in part.
    rng = random.Random(seed)
    words = [f"w{rng.randrange(30) if k % 2 else rng.randrange(3000)}" for k in range(8000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(rng.randint(12, 40))}. {text(6)}.") for i in range(30)]
    docs, expected = [], set()
    for i, (item, passage) in enumerate(items * 3):
        kind, w = i % 3, passage.split()
        if kind == 1:  # a tenth of the words replaced, one added
            w = [x if k % 10 else "other" for k, x in enumerate(w)]
            w.insert(5, "more")
        elif kind == 2:  # too little of the item
            w = w[:len(w) // 2]
        docs.append((i, f"{text(rng.randint(0, 300))} {' '.join(w).upper()}\n{text(rng.randint(0, 200))}"))
        if kind != 2:
            expected.add((i, item))
    return items, docs + [(i, text(400)) for i in range(200, 260)] + [(300, None), (301, ""), (None, items[0][1])], expected


def test_finds_planted_items_only(spark):
    items, docs, expected = _table()
    items += [(90, None), (91, "too short"), (None, items[0][1]), items[0]]
    found = benchmark_leaks(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(docs[r.doc_id][1] for r in found)


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote it?"), (2, "who wrote IT"), (3, "Red."), (4, "..."), (5, None)]
    docs = [(1, "and who wrote it, who wrote it"), (2, "who wrote"), (3, "it who wrote red"), (4, None), (5, "who wrote that it")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start) for r in found.collect()) == [(1, 1, 1), (1, 2, 1), (3, 3, 3)]


def test_finds_every_verbatim_item_among_thousands(spark):
    # Made up for the test: plain items stand word for word between words of a topic that other items have.
    rng = random.Random(8)
    text = lambda n, topic: " ".join(f"{topic}x{rng.randrange(200 if topic == 'plain' else 30)}" for _ in range(n))
    items = [(i, f"{text(24, topic)}. {text(6, topic)}.") for i in range(3000) for topic in ["plain" if i % 2 else f"t{i % 80}"]]
    docs = [(i, f"{text(60, f't{i % 40 * 2}')} {items[i * 14 + 1][1]} {text(60, f't{i % 40 * 2}')}") for i in range(100)]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i * 14 + 1) for i in range(100)} - {(r.doc_id, r.item_id) for r in found.collect()} == set()


def test_empty_tables(spark):
    items, docs, _ = _table()
    some = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_leaks(some, known.limit(0)).collect() == []
    assert benchmark_leaks(some.limit(0), known).collect() == []


def test_finds_reworded_items(spark):
    # Made up for the test: up to 28 % of the words of each item are replaced by words of other items.
    rng = random.Random(9)
    words = [f"w{int(3000 * rng.random() ** 3)}" for _ in range(20_000)]
    text = lambda n: rng.choices(words, k=n)
    items = [(i, text(rng.randint(20, 60))) for i in range(300)]
    docs = []
    for i, item in items:
        changed = set(rng.sample(range(len(item)), int(len(item) * rng.choice([0.1, 0.2, 0.28]))))
        docs.append((i, " ".join(text(rng.randint(0, 200)) + [rng.choice(words) if k in changed else w for k, w in enumerate(item)] + text(100))))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"))
    assert sum(r.doc_id == r.item_id for r in found.collect()) >= 0.9 * len(items)


def test_latent_space_is_fitted_on_all_texts(spark):
    # Made up for the test: with other ids, the same texts give the same cosines, though they are far more than 20,000 passages.
    rng = random.Random(10)
    text = lambda n: " ".join(f"w{int(200 * rng.random() ** 2)}" for _ in range(n))
    items = [(i, text(9)) for i in range(20)]
    texts = [f"{text(3000)} {item} {text(3000)}" for _, item in items * 4]
    known = spark.createDataFrame(items, "item_id long, text string")

    def cosines(first):
        found = benchmark_leaks(spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), known)
        return {(r.doc_id - first, r.item_id, r.start): r.cosine for r in found.collect()}

    one, other = cosines(0), cosines(1000)
    assert len(one) >= len(texts) and one.keys() == other.keys()
    assert max(abs(one[k] - other[k]) for k in one) < 1e-4


def test_repeated_words_alone_make_no_candidate():
    words = "who wrote the long book about the red ship".split()
    items = Items([(1, words, words[-3:])], dict.fromkeys(words, 1.0))
    texts = [" ".join(words), "the ship the ship the ship the ship the ship", None]
    # In a space of one dimension every passage points the same way as the item.
    found = list(_windows(items, np.ones((len(items.words), 1)))(*_numbering(items)(pa.array(texts))))
    assert {doc for doc, *_ in found} == {0}
