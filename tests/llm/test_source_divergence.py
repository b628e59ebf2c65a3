"""Divergences of sources against a plain computation over all terms."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from scorewise.llm import source_divergence as module
from scorewise.llm.source_divergence import divergence_of_sources, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(docs, most=200):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    rows = []
    for lang, documents in holders.items():
        kept = {t for t, n in documents.items() if n >= 3}
        groups = {s: {t: n for t, n in c.items() if t in kept} for (x, s), c in counts.items() if x == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)

        def shares(c):
            total = sum(c.values())
            return {t: 1 + 1000000000 * (c.get(t, 0) + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        apart = lambda a, b: (a - b) ** 2 // b
        for s, c in groups.items():
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if c.get(t) and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                rows += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(rows)


@pytest.mark.parametrize("slice_sources,counted,most", [(256, 1 << 24, 200), (2, 500, 5)])
def test_equals_plain_counts(spark, monkeypatch, slice_sources, counted, most):
    monkeypatch.setattr(module, "SLICE_SOURCES", slice_sources)
    monkeypatch.setattr(module, "COUNTED_BYTES", counted)
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "aéB" for b in "xyz" for c in ("", "ü", "\U0001f600", "Zz")]
    text = lambda: rng.choice([" ", "1", ", "]).join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 40)))
    docs = [(text(), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s10", "é", None, ""])) for _ in range(200)]
    docs += [(None, "en", "empty"), ("", "fr", "only"), ("1 2", "es", "a"), ("once", "es", "b"), ("word " * 30000, "en", "long"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 5) for d in docs], "text string, lang string, source string, value int")
    assert sorted(tuple(r) for r in source_divergence(table, most=most).collect()) == _expected(docs, most)


def test_documents(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(tuple(r) for r in divergence_of_sources(spark, small_dir).collect()) == _expected(docs)


def test_terms_with_equal_digests_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(module.WordHasher, "__call__", _same_hash(module.WordHasher.__call__))
    docs = [("one two", "en", "a"), ("one two", "en", "b"), ("one three", "en", "b"), ("three two three", "en", "a"), ("three", "en", "a")]
    got = source_divergence(spark.createDataFrame(docs, "text string, lang string, source string"))
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs)


def _same_hash(original):
    def call(self, column):
        words = original(self, column)
        return words._replace(hashes=words.hashes * 0)
    return call


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_reading_terms_takes_less_than_eight_times_the_text():
    reader, texts = module.TermReader(), pa.array(["abcdefghijklmnopqrst " * 400_000])
    tracemalloc.start()
    try:
        words, others = reader(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words.hashes) == 400_000 and len(set(others.tolist())) == 1
    assert peak < 8 * len(words.data)
