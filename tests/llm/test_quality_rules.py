"""Quality rules against a plain computation of every count."""

import random
import re
from collections import Counter

from scorewise.llm.quality_rules import Rule, judge_quality, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def _texts():
    rng = random.Random(4)
    parts = ["a", "b", "the", "é#", "x|", "\n", "\n", "  ", "\t", "\x85", " ", "\x00", "\x0b", "\U0001f600", "c\r\n"]
    made = ["".join(x + rng.choice([" ", " ", "\n", ""]) for x in rng.choices(parts, k=rng.randint(0, 60))) for _ in range(150)]
    cycles = [" ".join(["one two three four five six seven eight nine"] * k) for k in (1, 2, 3)] + ["a " * k for k in range(6, 12)]
    return [None, "", " ", "\n \n", *made, *cycles, "word " * 30000 + "end", "\n".join(["same line"] * 5000)]


def test_counts_equal_plain_ones(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 1)] * 2, "doc_id long, text string, n_words int")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        expected = _expected("a b" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id or 0]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_each_rule_rejects_its_fault(spark):
    prose = [f"This is line {i} of the text, with {i} and no other number than {i}." for i in range(12)]
    faults = {
        "word length": " ".join(f"w{i:014}" for i in range(30)),
        "symbols per word": "\n".join(prose) + " # # # # # # # # # # # # # # # # # # # # #",
        "stop words": " ".join(f"word{i}" for i in range(60)),
        "lines that start with a bullet": "\n".join(f"- {x}" for x in prose),
        "lines that end with an ellipsis": "\n".join(x + ".." for x in prose),
        "repeated lines": "\n".join([*prose, *(["Read on"] * 12)]),
    }
    docs = spark.createDataFrame([(0, "\n".join(prose)), *enumerate(faults.values(), 1)], "doc_id long, text string")
    rows = judge_quality(docs).orderBy("doc_id").collect()
    assert rows[0].kept and rows[0].broken == []
    for name, row in zip(faults, rows[1:]):
        assert row.broken == [name] and not row.kept
    assert [r.kept for r in judge_quality(docs, rules=(Rule("lines", "n_lines", "n_lines", most=0),)).collect()] == [False] * 7


def test_labelled_prose_is_kept(spark, medium_dir):
    rows = judged_documents(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    good = rows.where("quality = 1 and not base_failed")
    assert good.where("not kept").count() <= 0.01 * good.count()
    assert rows.where("quality = 0 and kept").count() <= 0.1 * rows.where("quality = 0").count()


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
