"""Groups of near-duplicate documents by SuperMinHash signatures.

Documents with equal shingle sets are one class. Signatures of the classes are cut into bands;
classes that agree in any band form a candidate family. Only families read their full shingle sets,
and a link is made where the exact Jaccard similarity reaches the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.components import checkpointed, connected_components
from scorewise.llm.words import SPACES, WordHasher, distinct_sets, mix, shingles, small_batches

#: A pair at similarity 0.8 agrees in at least one of 50 bands of 7 registers with probability 1 - 8e-6.
BANDS, BAND_SIZE = 50, 7
#: The registers' number is prime, so that a * j + b runs through all of them for any a.
REGISTERS = 353
#: Shingles that one verification block holds at most, unless a single document has more.
BLOCK_SHINGLES = 1_000_000


def super_min_hash(items: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (rows x registers, int64) of the sets items[offsets[i]:offsets[i + 1]] of 64-bit hashes.

    Each element visits all registers in an order of its own. Its value in the j-th of them is j plus
    a random fraction, and a register keeps its smallest value. Ranks of one element are all
    different, which lowers the variance of the estimate below that of independent hashes. Once all
    registers of a row are below j + 1, later ranks can't change it and the row is done. registers
    must be prime. Empty sets have the largest value everywhere.
    """
    rows = len(offsets) - 1
    out = np.full((rows, registers), np.iinfo(np.int64).max)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    seed = mix(items)
    stride = (seed % np.uint64(registers - 1)).astype(np.int64) + 1
    place = ((seed >> np.uint64(32)) % np.uint64(registers)).astype(np.int64)
    for j in range(registers):
        if not len(owner):
            break
        fraction = (mix(seed + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(16)).astype(np.int64)
        np.minimum.at(flat, owner * registers + place, fraction + (j << 48))
        place = (place + stride) % registers
        live = out.max(axis=1) >= (j + 1) << 48
        if not live.all():
            keep = live[owner]
            owner, seed, stride, place = owner[keep], seed[keep], stride[keep], place[keep]
    return out


def band_keys(signatures: np.ndarray, bands: int = BANDS, size: int = BAND_SIZE) -> np.ndarray:
    """One 64-bit key per row and band, made of the band's number and its registers."""
    values = signatures[:, :bands * size].reshape(len(signatures), bands, size).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for k in range(size):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return keys.view(np.int64)


def _sign(shingle: int):
    def run(batches):
        hasher = WordHasher(SPACES)
        for batch in small_batches(batches, "text"):
            items, offsets = distinct_sets(*shingles(hasher(batch.column("text")), shingle))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items ^ np.uint64(k)))]) for k in (0x51, 0xA7)]
            marks = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            keys = band_keys(super_min_hash(items, offsets))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(offsets)), pa.array(marks[0]), pa.array(marks[1]),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.reshape(-1)))],
                names=["id", "n_shingles", "mark_a", "mark_b", "keys"])
    return run


def _full_sets(shingle: int):
    def run(batches):
        hasher = WordHasher(SPACES)
        for batch in small_batches(batches, "text"):
            items, offsets = distinct_sets(*shingles(hasher(batch.column("text")), shingle))
            sets = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                         [None, pa.py_buffer(offsets * 8), pa.py_buffer(items)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), batch.column("blocks"),
                                              sets.cast(pa.binary())], names=["id", "family", "blocks", "items"])
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that links of similarity >= percent / 100 lead to.

    A search from each unvisited set: what it links to is visited next and never compared again, so a
    group of similar sets costs about as much as its size, not its square.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(ids) and ids.max() + 1, bool)
    root, waiting, flat = np.arange(len(sets)), np.arange(len(sets)), ids
    while len(waiting):
        first, queue = waiting[0], [waiting[0]]
        gone = np.zeros(len(waiting), bool)
        gone[0] = True
        while queue:
            if gone.any():
                flat = flat[np.repeat(~gone, sizes[waiting])]
                waiting = waiting[~gone]
            if not len(waiting):
                break
            at = queue.pop()
            own = ids[bounds[at]:bounds[at + 1]]
            mark[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
            shared = np.add.reduceat(mark[flat], starts, dtype=np.int64)
            mark[own] = False
            gone = 100 * shared >= percent * (sizes[at] + sizes[waiting] - shared)
            root[waiting[gone]] = first
            queue += waiting[gone].tolist()
    return root


def _verify(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        ids = rows["id"].to_numpy()
        root = linked_sets([np.frombuffer(x, np.uint64) for x in rows["items"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))]
    return run


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component, kept): the near-duplicate group of every document.

    Words are split at ASCII white space after lower-casing A-Z; a document's set holds its distinct
    shingles of that many words, or all its words as one shingle if it has fewer. Two documents are
    linked if 100 * |intersection| >= percent * |union|. component is the smallest id that links lead
    to and kept marks that document. Null and empty texts have no shingles and link with nothing.
    Repeated rows come out as often as they come in; a row with a null id has a null component.
    Other columns of documents aren't used.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = checkpointed(docs.mapInArrow(_sign(shingle), "id long, n_shingles long, mark_a long, mark_b long, keys array<long>"))
    same = ["n_shingles", "mark_a", "mark_b"]
    filled = signed.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy(*same).agg(F.min("id").alias("first"))
    firsts = filled.join(classes, [*same]).where("id = first").select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = firsts.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("c")).where("b < c")
    families = connected_components(firsts.join(shared.select("key", "b"), "key").select(F.col("id").alias("a"), "b"))

    sized = families.withColumnRenamed("node", "id").join(signed.select("id", "n_shingles").distinct(), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = families.join(blocks, "component").select(F.col("node").alias("id"), F.col("component").alias("family"), "blocks")
    sets = (docs.join(members, "id").mapInArrow(_full_sets(shingle), "id long, family long, blocks int, items binary")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = sets.groupBy("family", "low", "high").applyInPandas(_verify(percent), "a long, b long")
    groups = connected_components(links)

    found = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return (signed.join(found, same, "left")
            .withColumn("component", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), "n_shingles", "component", (F.col("id") == F.col("component")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words at a similarity of 0.8."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2, percent=80)
    return groups.withColumnRenamed("component", "component_id")
