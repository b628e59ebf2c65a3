"""Backoff scores against a plain count of all word pairs."""

import math
import random
import re
from collections import Counter

import pytest

from scorewise.llm import language_model as module
from scorewise.llm.language_model import backoff_scores


def _expected(rows, order=3, least=2):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in rows}
    texts = [("<s>", *x) for x in words.values() if x]
    count = Counter(x[k:k + n] for x in texts for n in range(1, order + 1) for k in range(len(x) - n + 1))
    total = sum(map(len, words.values()))

    def score(x):
        if len(x) == 1:
            return count[x] / total
        return count[x] / count[x[:-1]] if count[x] >= least else 0.4 * score(x[1:])

    return {i: (len(x), sum(math.log10(score(("<s>", *x)[max(0, k + 1 - order):k + 1])) for k in range(1, len(x) + 1))) for i, x in words.items()}


@pytest.mark.parametrize("group_bytes,order,least", [(1 << 24, 3, 2), (500, 4, 2), (500, 3, 3), (500, 2, 1), (500, 1, 2)])
def test_equals_plain_counts(spark, monkeypatch, group_bytes, order, least):
    rng = random.Random(3)
    common = [f"é{k}" for k in range(60) for _ in range(61 - k)]
    rows = [(i, " ".join(rng.choices(common, k=rng.randint(0, 120)))) for i in range(150)] + [(900, None), (901, " .. "), (902, "é0 lone")]
    monkeypatch.setattr(module, "GROUP_BYTES", group_bytes)
    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string"), order=order, least_count=least).collect()}
    expected = _expected(rows, order, least)
    assert got.keys() == expected.keys()
    for i, (n, score) in expected.items():
        assert got[i].n_words == n and got[i].log_score == pytest.approx(score)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)


def test_every_word_of_a_large_vocabulary_has_its_own_count(spark):
    # More different words than fit in 17 bits; each occurs once, but for those of the first text.
    rows = [(0, "twice once0 twice")] + [(i, " ".join(f"w{i}x{k}" for k in range(2000))) for i in range(1, 81)]
    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = _expected(rows)
    assert all(got[i].log_score == pytest.approx(score) for i, (_, score) in expected.items())


def test_empty_tables(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    got = backoff_scores(spark.createDataFrame([(1, None), (None, "a")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0.0, None)]
