"""Licence phrases against a brute-force search, and notices at known places."""

import random
import re

from scorewise.llm.licenses import PHRASES, licensed_documents, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _phrases(text):
    words = _words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(p)] == p)


def _texts():
    rng = random.Random(9)
    parts = ["MIT", "License", "mit license", "Apache-License", "General", "Public", "LICENSE", "é", "K", "x", "\n", "general public license", ","]
    return [None, "", "mit", "license", "MIT\x00license", "...", "ends with the MIT", "license starts"] + [
        " ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)] + ["word " * 20000 + "apache license"]


def test_phrases_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    for r in scan_licenses(docs).collect():
        assert r.n_words == len(_words(texts[r.doc_id]))
        assert sorted((n.start, n.label) for n in r.notices if n.phrase) == _phrases(texts[r.doc_id])


def test_notices_need_their_key_phrase_and_most_words(spark):
    texts = ["Foo bar. Licensed under CC BY-NC 4.0. More", "under CC BY ND 4.0", "All rights are reserved",
             "Redistribution and use in source and binary forms, with or without modification, are allowed provided that the following conditions are met:"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(n.label, n.start) for n in r.notices] for r in rows] == [[("cc-by-nc", 2)], [], [], [("bsd", 0)]]


def test_report(spark, tmp_path):
    rows = [(1, "Released under the MIT License. MIT license"), (2, None), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in licensed_documents(spark, str(tmp_path)).collect())
    assert got[0] == (1, 7, 2, 3, 5, "mit", "mit", 1.0)
    assert got[1:] == [(2, 0, 0, None, None, "", "", 0.0)] * 2
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
