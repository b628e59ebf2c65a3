"""Licence notices in texts, found by the positions of their rarest words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.words import NOT_ALPHANUMERIC, WordHasher, small_batches

#: Phrases that name a licence wherever their words stand consecutively, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, notice and mandatory key phrase of common licences.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("reserved", "all rights reserved", "all rights reserved"),
)
#: The rarest words of a notice that point to it, and the share of its words that must stand in their places.
INDEXED_WORDS, LEAST_SHARE = 3, 0.8


def _hashes(hasher: WordHasher, texts: list[str]) -> list[np.ndarray]:
    words = hasher(pa.array(texts, pa.string()))
    return [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:])]


def _places(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of phrase stand consecutively, document borders aside."""
    at = np.flatnonzero(hashes == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[at + k < len(hashes)]
        at = at[hashes[at + k] == word]
    return at


def word_rarity(documents: DataFrame, words: list[str], text_column: str = "text") -> dict[str, float]:
    """The inverse document frequency of given words over all documents: log((n + 1) / (df + 1))."""
    def run(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        wanted = np.array([h[0] for h in _hashes(hasher, words)])
        order, found, rows = np.argsort(wanted), np.zeros(len(words), np.int64), 0
        for batch in small_batches(batches, "text"):
            text = hasher(batch.column("text"))
            place = np.minimum(np.searchsorted(wanted[order], text.hashes), len(words) - 1)
            hit = wanted[order][place] == text.hashes
            owner = np.repeat(np.arange(batch.num_rows), np.diff(text.offsets))[hit]
            found += np.bincount(np.unique(owner * len(words) + order[place[hit]]) % len(words), minlength=len(words))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(words)), -1]), pa.array([*found, rows])], names=["word", "rows"])

    counts = {r.word: r.rows for r in documents.select(F.col(text_column).cast("string").alias("text"))
              .mapInArrow(run, "word long, rows long").groupBy("word").agg(F.sum("rows").alias("rows")).collect()}
    return {w: float(np.log((counts.get(-1, 0) + 1) / (counts.get(i, 0) + 1))) for i, w in enumerate(words)}


def _scan(phrases: dict[str, str], notices, rarity: dict[str, float]):
    def run(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        named = list(zip(_hashes(hasher, list(phrases)), phrases.values()))
        templates = _hashes(hasher, [text for _, text, _ in notices])
        postings = []  # (word, notice, position) of each notice's rarest words
        for n, (_, text, _) in enumerate(notices):
            words = text.split()
            for k in sorted(range(len(words)), key=lambda k: (-rarity[words[k]], k))[:INDEXED_WORDS]:
                postings.append((int(templates[n][k]), n, k))
        indexed = np.array([p[0] for p in postings], np.uint64)
        keys = [int(_places(t, k)[0]) for t, k in zip(templates, _hashes(hasher, [key for _, _, key in notices]))]
        lengths = [len(key.split()) for _, _, key in notices]
        for batch in small_batches(batches, "text"):
            words = hasher(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            found = []  # rows of (document, start, words, label, share, whether it is a phrase)
            for phrase, label in named:
                at = _places(words.hashes, phrase)
                at = at[owner[at] == owner[at + len(phrase) - 1]] if len(at) else at
                found += [(owner[i], i - words.offsets[owner[i]], len(phrase), label, 1.0, True) for i in at]
            maybe = np.flatnonzero(np.isin(words.hashes, indexed))
            begins = {(int(i) - k, n) for i in maybe for word, n, k in postings if word == int(words.hashes[i])}
            for begin, n in sorted(begins):
                template, key = templates[n], begin + keys[n]
                if key < 0 or key + lengths[n] > len(words.hashes):
                    continue
                document = owner[key]
                low, high = max(begin, words.offsets[document]), min(begin + len(template), words.offsets[document + 1])
                same = words.hashes[low:high] == template[low - begin:high - begin]
                a, b = key - low, key - low + lengths[n]
                if b <= len(same) and same[a:b].all() and same.sum() >= LEAST_SHARE * len(template):
                    found.append((document, low - words.offsets[document], high - low, notices[n][0], same.sum() / len(template), False))
            rows = [[] for _ in range(batch.num_rows)]
            for document, start, size, label, share, phrase in found:
                rows[document].append({"start": int(start), "words": int(size), "label": label, "share": float(share), "phrase": phrase})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("label", pa.string()), ("share", pa.float64()), ("phrase", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.offsets)), pa.array(rows, kind)], names=["id", "n_words", "notices"])
    return run


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices=NOTICES) -> DataFrame:
    """(id, n_words, notices): the licence phrases and notices of every whole text.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower
    case. notices holds a (start, words, label, share, phrase) entry for each place where a phrase's words stand
    consecutively, and for each notice that is found: the rarest words of each notice over all
    documents are looked up in the text, their places in text and notice give where the notice would
    begin, and it counts if its key phrase stands there and at least 80 % of its words do. Null and
    empty texts have no words. Rows keep their number; other columns aren't used.
    """
    rarity = word_rarity(documents, sorted({w for _, text, _ in notices for w in text.split()}), text_column)
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    entry = "start: bigint, words: bigint, label: string, share: double, phrase: boolean"
    return (docs.mapInArrow(_scan(phrases, notices, rarity), f"id {kind}, n_words long, notices array<struct<{entry}>>")
            .withColumnRenamed("id", id_column))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents, and where the phrases that name a licence stand."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    phrases = F.filter("notices", lambda n: n["phrase"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda n: n["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda n: n["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
