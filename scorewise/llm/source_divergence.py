"""How the vocabulary of each source differs from that of other sources and of its language.

Terms travel as numbers of fixed width: a 64-bit digest, a second one that tells terms apart whose first one
is equal, and a hash of one text that holds the term. Only for the terms of the result are those texts read again and the terms
taken from them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorewise.llm.components import checkpointed
from scorewise.llm.words import WordHasher, mix, small_batches

#: Bytes that are no part of a term once A-Z are lower case: all ASCII characters but letters.
NOT_LETTERS = bytes([*range(0x00, 0x61), *range(0x7B, 0x80)])
#: Bytes of text counted together, (term, source) entries in a block, and sources whose differences one task computes.
COUNTED_BYTES, BLOCK_ENTRIES, SLICE_SOURCES = 1 << 24, 2_000_000, 256
#: Numbers of the dense tables of a block that are held at once.
_DENSE = 1 << 21
_WORDS_AT_ONCE = 1 << 16
SCALE = 1_000_000_000
_LETTER_MARKS = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class TermReader:
    """Finds the terms of texts with their two digests."""

    def __init__(self):
        self.hasher = WordHasher(NOT_LETTERS)

    def __call__(self, column):
        words = self.hasher(column)
        others = np.empty(len(words.starts), np.uint32)
        # A few words at a time, so that no second array as long as all the texts is needed.
        for k in range(0, len(others), _WORDS_AT_ONCE):
            starts, ends = words.starts[k:k + _WORDS_AT_ONCE], words.ends[k:k + _WORDS_AT_ONCE]
            sums = np.zeros(ends[-1] - starts[0] + 1, np.uint32)
            np.cumsum(_LETTER_MARKS[words.data[starts[0]:ends[-1]]], out=sums[1:])
            others[k:k + _WORDS_AT_ONCE] = sums[ends - starts[0]] - sums[starts - starts[0]]
        return words, others.view(np.int32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, digest, other, mark, n, docs): terms of some texts of a source, with occurrences and documents."""
    reader = TermReader()
    for batch in small_batches(batches, "text", COUNTED_BYTES):
        batch = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        langs, sources = (batch[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * (len(sources.dictionary) + 1) + sources.indices.to_numpy()
        words, others = reader(batch["text"])
        rows = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
        # The rows of a source are neighbours, so within a term this order keeps them together.
        order = np.lexsort([others, words.hashes]) if len(others) else rows
        digests, others, rows = words.hashes[order], others[order], rows[order]
        differ = lambda x: np.concatenate([[True], x[1:] != x[:-1]]) if len(x) else np.zeros(0, bool)
        term = differ(digests) | differ(others)
        first = np.flatnonzero(term | differ(group[rows]))
        documents = np.cumsum(term | differ(rows))
        marks = batch["mark"].to_numpy()[rows]
        ends = np.append(first[1:], len(rows))
        row = pa.array(rows[first])
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(langs.indices.take(row)), sources.dictionary.take(sources.indices.take(row)), pa.array(digests[first].view(np.int64)), pa.array(others[first]),
             pa.array(np.minimum.reduceat(marks, first) if len(first) else marks), pa.array(ends - first), pa.array(documents[ends - 1] - documents[first] + 1 if len(first) else ends)],
            names=["lang", "source", "digest", "other", "mark", "n", "docs"])


def share(count, total, kinds, divide):
    """1 + the share (count + 1) / (total + kinds) in units of 1 / SCALE, rounded down; exact without numbers above 32,000 * (total + kinds)."""
    first, whole = (count + 1) * 31_250, total + kinds
    return 1 + divide(first, whole) * 32_000 + divide(first % whole * 32_000, whole)


def _differences(most: int):
    """Per block of terms of a language: rows (lang, source, item, digest, other, mark, value).

    Those with an item hold the block's part of the difference to that source. The others are the terms that stand out most in a source, and all
    that stand out as much as the last of them.
    """
    def run(key: tuple, terms: pa.Table, sizes: pa.Table) -> pa.Table:
        sizes = sizes.sort_by("source")
        names, totals, kinds = sizes["source"].to_pylist(), sizes["total"].to_numpy(), sizes["kinds"][0].as_py()
        part, own = key[2].as_py(), np.arange(len(names))
        own = own[part * SLICE_SOURCES:(part + 1) * SLICE_SOURCES]
        sums = np.zeros((len(own), len(names)), np.int64)
        found = []
        if terms.num_rows:
            terms = terms.combine_chunks()
            lists, fields = terms["sources"].combine_chunks(), ("digest", "other", "mark")
            entries = lists.flatten()
            sizes_of = lists.value_lengths().to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes_of)])
            at = np.searchsorted(np.array(names, object), np.array(entries.field("source").to_pylist(), object)) if len(names) > 1 else np.zeros(len(entries), np.int64)
            counts = entries.field("n").to_numpy()
            in_language = share(terms["n"].to_numpy(), sizes["all"].to_numpy()[0], kinds, np.floor_divide)
            unseen = share(np.zeros(len(names), np.int64), totals, kinds, np.floor_divide)
            shares = share(counts, totals[at], kinds, np.floor_divide)
            step = max(1, _DENSE // len(names))
            for a in range(0, terms.num_rows, step):
                b = min(a + step, terms.num_rows)
                inside = slice(offsets[a], offsets[b])
                table = np.tile(unseen, (b - a, 1))
                table[np.repeat(np.arange(b - a), sizes_of[a:b]), at[inside]] = shares[inside]
                for k, source in enumerate(own.tolist()):
                    apart = table[:, source:source + 1] - table
                    sums[k] += (apart * apart // table).sum(axis=0)
            term = np.repeat(np.arange(terms.num_rows), sizes_of)
            apart = shares - in_language[term]
            values = np.where(apart > 0, apart * apart // in_language[term], -1)
            for source in own.tolist():
                mine = np.flatnonzero((at == source) & (values >= 0))
                if len(mine) > most:
                    mine = mine[values[mine] >= np.partition(values[mine], -most)[-most]]
                if len(mine):
                    columns = [terms[name].combine_chunks().take(pa.array(term[mine])) for name in fields]
                    found.append((source, columns, values[mine]))
        n = sums.size
        text = lambda positions: pa.array(names, pa.string()).take(pa.array(positions))
        empty = lambda kind: pa.nulls(n, kind)
        parts = [pa.table([text(np.repeat(own, len(names))), text(np.tile(np.arange(len(names)), len(own))), empty(pa.int64()), empty(pa.int32()), empty(pa.int32()), pa.array(sums.ravel())],
                          names=["source", "item", "digest", "other", "mark", "value"])]
        parts += [pa.table([text(np.full(len(v), s)), pa.nulls(len(v), pa.string()), *columns, pa.array(v)], names=parts[0].column_names) for s, columns, v in found]
        out = pa.concat_tables(parts)
        return out.add_column(0, "lang", pa.array([key[0].as_py()] * out.num_rows, pa.string()))
    return run


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (digest, other, term) for the terms of each text whose digests its row asks for."""
    reader = TermReader()
    for batch in small_batches(batches, "text"):
        words, others = reader(batch.column("text"))
        wanted = np.unique(batch.column("digests").flatten().to_numpy().view(np.uint64))
        first = np.unique(np.stack([words.hashes, others.astype(np.uint64)]), axis=1, return_index=True)[1] if len(others) else np.zeros(0, np.int64)
        first = first[np.isin(words.hashes[first], wanted)]
        data = words.data.tobytes()
        terms = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(words.hashes[first].view(np.int64)), pa.array(others[first]), pa.array(terms, pa.string())], names=["digest", "other", "term"])


def _term_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(digest, other, term) for rows (digest, other, mark), read from the texts that the marks stand for."""
    asked = wanted.groupBy("mark").agg(F.collect_set("digest").alias("digests"))
    named = docs.select("text", "mark").join(asked, "mark").select("text", "digests").mapInArrow(_named, "digest long, other int, term string")
    # Equal in both digests: the terms are one and the same, unless the smallest and the largest differ.
    named = named.groupBy("digest", "other").agg(F.min("term").alias("term"), F.max("term").alias("largest"))
    return named.withColumn("term", F.when(F.col("term") == F.col("largest"), F.col("term")).otherwise(F.concat_ws(" or ", "term", "largest"))).drop("largest")


def source_divergence(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      least_documents: int = 3, most: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of ASCII letters and non-ASCII characters with A-Z in lower case; a language keeps those in at least least_documents
    of its documents. A term's share p in a source is (its occurrences + 1) / (all occurrences + number of kept terms), in billionths and rounded up to
    at least 1. It differs from a share q by (p - q)^2 / q, rounded down. In part 'pair' item is each other source of the language and
    value adds up the differences over all kept terms. In part 'term' item is a term that is more frequent in the source than in its
    language, for the most terms that differ most. Rank orders by descending value, then by item. Null texts, languages and sources count as ''. A source without
    kept terms is compared like others. Repeated rows are separate documents. Other columns aren't used.
    """
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))))
    docs = docs.withColumn("mark", F.hash("text"))
    term = ["lang", "digest", "other"]
    # Dealt by term, all its sources are in one task, and no other shuffle is needed to add them up.
    counts = (docs.mapInArrow(_counted, "lang string, source string, digest long, other int, mark int, n long, docs long").repartition(*term)
              .groupBy(*term, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("mark").alias("mark"))
              .groupBy(*term).agg(F.min("mark").alias("mark"), F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")))
    kept = checkpointed(counts.where(F.col("docs") >= least_documents).drop("docs"))

    groups = docs.select("lang", "source").distinct()
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"))
    filled = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    sizes = checkpointed(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select("lang", "source", filled("total"), filled("kinds"), filled("all")))

    entries = kept.agg(F.sum(F.size("sources"))).first()[0] or 0
    blocks = max(32, math.ceil(entries / BLOCK_ENTRIES))
    slices = sizes.groupBy("lang").agg(F.ceil(F.count("*") / SLICE_SOURCES).cast("int").alias("slices"))
    each_slice = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    by_block = kept.join(slices, "lang").select(*(kept[c] for c in kept.columns), F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int").alias("block"), each_slice)
    all_blocks = sizes.join(slices, "lang").select(*(sizes[c] for c in sizes.columns), each_slice).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["lang", "block", "slice"]
    found = checkpointed(by_block.groupBy(*key).cogroup(all_blocks.groupBy(*key)).applyInArrow(
        _differences(most), "lang string, source string, item string, digest long, other int, mark int, value long"))

    pairs = found.where("item is not null and item != source").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Equal values at the end are told apart by their terms, which are not known yet.
    top = checkpointed(found.where("item is null").withColumn("place", F.rank().over(ranked)).where(F.col("place") <= most).drop("item", "place"))
    texts = _term_texts(docs, top.select("digest", "other", "mark").distinct())
    terms = top.join(texts, ["digest", "other"]).select("lang", "source", F.col("term").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    listed = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return listed(pairs, "pair").unionAll(listed(terms, "term").where(F.col("rank") <= most))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
