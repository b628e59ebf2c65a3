"""Encoding and decoding of texts with merge-type SentencePiece vocabularies.

Texts are cut before each run of spaces, which no piece of such a vocabulary crosses. Each distinct
chunk of a worker is encoded once by merging adjacent symbols in the order of their scores, and checked
against the sentencepiece library before its ids are used.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.words import small_batches

SPACE = "▁"
#: Distinct chunks that a Python worker remembers at most; then it starts anew.
REMEMBERED = 700_000
NEVER = float("inf")


class MergeEncoder:
    """Merges adjacent symbols of a text, always the pair whose piece scores highest, the leftmost first."""

    def __init__(self, library):
        self.library = library
        size = library.get_piece_size()
        self.ids, self.costs = {}, {}
        for i in range(size):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)):
                piece = library.id_to_piece(i)
                self.ids[piece], self.costs[piece] = i, -library.get_score(i)
        crossing = [p for p in self.ids if SPACE in p.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces go on after a space, so texts can't be cut at spaces: {crossing[:3]}")
        self.inner = {pair for p in self.ids for pair in zip(p, p[1:])}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = library.unk_id()
        self.fallback = library.is_byte(self.bytes[0])

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as U+2581."""
        symbols = self._merged(text) if len(text) <= 60 else self._merged_long(text)
        out = []
        for symbol in symbols:
            if (i := self.ids.get(symbol)) is not None:
                out.append(i)
            elif self.fallback:
                out += [self.bytes[b] for b in symbol.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def _merged(self, text: str) -> list[str]:
        """The agenda as a plain list of the pairs' costs, which is fastest for the length of words."""
        cost, symbols = self.costs.get, list(text)
        agenda = [cost(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (least := min(agenda)) < NEVER:
            i = agenda.index(least)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def _merged_long(self, text: str) -> list[str]:
        """The agenda as a heap, so that the time for n symbols is in proportion to n log n."""
        costs, symbols = self.costs, list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            # An entry is out of date once one of its symbols was merged into another.
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != pair or after[left] != right:
                continue
            symbols[left], symbols[right] = pair, None
            then = after[left] = after[right]
            if then >= 0:
                before[then] = left
                joined = pair + symbols[then]
                if joined in costs:
                    heapq.heappush(agenda, (costs[joined], left, then, joined))
            if (prior := before[left]) >= 0:
                joined = symbols[prior] + pair
                if joined in costs:
                    heapq.heappush(agenda, (costs[joined], prior, left, joined))
        return [symbol for symbol in symbols if symbol is not None]

    def encode_checked(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks, each standing for a text after a space; raises if the library gives others."""
        own = [self.encode(SPACE + chunk.replace(" ", SPACE)) for chunk in chunks]
        # The library makes no ids of an empty text, where a chunk is a single space.
        expected = self.library.encode(chunks, num_threads=1)
        for chunk, a, b in zip(chunks, own, expected):
            if a != b and chunk:
                raise ValueError(f"merging gives {a} for {chunk!r}, the sentencepiece library {b}")
        return own

    def stem(self, chunk: str) -> str:
        """The chunk without a last full stop or comma that no piece joins to the letter before it."""
        if chunk[-1:] in (".", ",") and chunk[-2:-1].isalpha() and (chunk[-2], chunk[-1]) not in self.inner and chunk[-1] in self.ids:
            return chunk[:-1]
        return chunk


_CHUNK = re.compile(" +[^ ]*")


def chunks_of(text: str) -> list[str]:
    """A text after its added first space, cut before each run of spaces; each chunk lacks its first space."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [c[1:] for c in _CHUNK.findall(" " + text)]
    return text.split(" ")


def _learn(encoder: MergeEncoder, known: dict[str, tuple], chunks: set[str]) -> None:
    """Adds (number of ids, decimal ids joined by commas, decoded text after a space) of new chunks to known."""
    stems = {chunk: encoder.stem(chunk) for chunk in chunks}
    new = list(set(stems.values()) - known.keys())
    ids = encoder.encode_checked(new)
    for chunk, own, text in zip(new, ids, encoder.library.decode(ids) if ids else []):
        # Decoding drops the added first space, which inside a text is a real one.
        known[chunk] = (len(own), ",".join(map(str, own)), chunk if text == chunk else text)
    for chunk, stem in stems.items():
        if stem is not chunk:
            n, joined, text = known[stem]
            known[chunk] = (n + 1, f"{joined},{encoder.ids[chunk[-1]]}", chunk if text == stem else text + chunk[-1])


def _pieces(shared, digest: bool):
    def run(batches):
        import sentencepiece

        # A worker process keeps a broadcast value between tasks, and with it what was learned so far.
        known = shared.value["known"]
        encoder = MergeEncoder(sentencepiece.SentencePieceProcessor(model_proto=shared.value["model"]))
        for batch in small_batches(batches, "text"):
            texts = [chunks_of(t or "") for t in batch.column("text").to_pylist()]
            there = set().union(*texts)
            if len(known) + len(there) > REMEMBERED:
                known.clear()
            _learn(encoder, known, there - known.keys())
            counts, encoded, decoded = [], [], []
            for chunks in texts:
                parts = [known[c] for c in chunks]
                counts.append(sum([p[0] for p in parts]))
                ids, text = ",".join([p[1] for p in parts]), " ".join([p[2] for p in parts])
                encoded.append(hashlib.sha256(ids.encode()).hexdigest() if digest else [int(i) for i in ids.split(",") if i])
                decoded.append(hashlib.sha256(text.encode()).hexdigest() if digest else text)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts, pa.int64()),
                pa.array(encoded, pa.string() if digest else pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                names=["id", "n_tokens", "ids", "decoded"])
    return run


def encode_pieces(documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text",
                  digest: bool = False) -> DataFrame:
    """(id, n_tokens, ids, decoded): every whole text as piece ids, and the text that the ids stand for.

    model is the path of a merge-type model, readable where the job is started. No begin, end or
    sampled ids are made. With digest, ids and decoded hold SHA-256 digests in lower-case
    hexadecimal: of the decimal ids joined by commas, and of the decoded text in UTF-8. A null text
    counts as an empty one, which has no ids. Rows keep their number; other columns aren't used.
    """
    with open(model, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast({"model": file.read(), "known": {}})
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(_pieces(shared, digest), f"id {kind}, n_tokens long, ids {'string' if digest else 'array<int>'}, decoded string")
    return out.withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under piece_bpe_32k.model of the folder TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model, digest=True)
    return out.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
