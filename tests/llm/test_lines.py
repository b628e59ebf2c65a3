"""Repeated lines against all pairs, and the edit distance against Spark's own."""

import random

from pyspark.sql import functions as F

from scorewise.llm.lines import edits_within, repeated_lines, without_repeated_lines


def _edited(rng, text, times, letters):
    chars = list(text)
    for _ in range(times):
        k = rng.randrange(len(chars) + 1)
        chars[k:k + 1] = rng.choice([[], [rng.choice(letters)], chars[k:k + 1] + [rng.choice(letters)]])
    return "".join(chars)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_equals_levenshtein(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(1, 30)))
        rows.append((a, _edited(rng, a, rng.randint(0, 5), "abé") or "a"))
    pairs = spark.createDataFrame(rows, "a string, b string")
    for most in (1, 2, 3):
        own = edits_within(F.col("a"), F.col("b"), most)
        assert pairs.where(own != (F.levenshtein("a", "b") <= most)).count() == 0


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(8, 14))).strip() or "a" for _ in range(25)]
    docs = []
    for i in range(60):
        lines = [_edited(rng, rng.choice(base), rng.randint(0, 3), "abé") for _ in range(rng.randint(0, 4))]
        docs.append((i * 17 % 61, "\n".join([*lines, "short"])))
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, f"  {base[0]}\t\r\n{base[0]}")]
    first = {}
    places = [(i, k, x.strip(" \t\r")) for i, t in sorted(docs) for k, x in enumerate((t or "").split("\n"))]
    places = [p for p in places if p[2]]
    for i, k, x in places:
        first.setdefault(x, (i, k))
    expected = {}
    for i, k, x in places:
        if first[x] != (i, k) or any(first[y] < first[x] and min(len(x), len(y)) >= 8 and _distance(x, y) <= 2 for y in first):
            expected.setdefault(i, set()).add(k)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, mark string")
    assert {r.doc_id: set(r.positions) for r in repeated_lines(table, least_chars=8).collect()} == expected


def test_other_lines_rows_and_columns_stay(spark):
    line = "this invented line has more than forty characters"
    rows = [(1, f"a\n{line}\n\na", 7), (2, f"b\n{line}!\nb", 8), (2, f"b\n{line}!\nb", 8), (None, line, 9), (3, None, None), (4, line, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, positions int")
    got = without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, f"a\n{line}\n", 7), (2, "b", 8), (2, "b", 8), (None, line, 9), (3, None, None), (4, "", 1)]))
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_many_variants_of_one_line(spark):
    # Each variant has another word replaced, so all share long parts; only those of the same place are within two characters.
    words = [f"word{chr(97 + k)}" for k in range(26)]
    lines = [" ".join([*words[:k], x, *words[k + 1:]]) for k in range(26) for x in ("number", "numbers", "different")]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    expected = {i for i, a in enumerate(lines) if any(_distance(a, b) <= 2 for b in lines[:i])}
    assert len(expected) == 26 and {r.doc_id for r in repeated_lines(docs).collect()} == expected
