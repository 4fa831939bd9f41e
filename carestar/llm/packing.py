"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.byte_pairs import BytePairs, ragged, text_slices
from carestar.llm.encoding import encode_batch
from carestar.llm.tables import read_table

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 4_000_000
ROUNDS = 200


@lru_cache
def combinations(window: int) -> np.ndarray:
    """Up to three lengths that fill a window: any two, or three of which two are equal. 0 stands for none."""
    small = np.arange(1, window // 2 + 1)
    twice = np.arange(1, (window - 1) // 2 + 1)
    pairs = np.stack([small, window - small, np.zeros_like(small)], 1)
    return np.concatenate([pairs, np.stack([twice, twice, window - 2 * twice], 1)])


def repeat_counts(histogram: np.ndarray, window: int) -> np.ndarray:
    """How often to use each combination, so that together they use up the lengths as well as they can.

    ``histogram`` has the number of pieces of each length below ``window``. The counts solve
    the least-squares problem without negative values, by projected steps, and are rounded;
    then every combination takes what whole windows the lengths left over still fill.
    """
    parts = combinations(window)
    used = (parts > 0).astype(float)
    counts = np.zeros(len(parts))
    degree = np.bincount(parts.ravel(), used.ravel(), window)
    pace = 1 / (used.sum(1) * np.maximum(1, degree[parts] * used).max(1))
    for _ in range(ROUNDS):
        left = histogram - np.bincount(parts.ravel(), (used * counts[:, None]).ravel(), window)
        left[0] = 0
        counts = np.maximum(0, counts + pace * left[parts].sum(1))
    wanted, final, free = np.rint(counts).astype(int), np.zeros(len(parts), int), histogram.tolist()
    # Combinations of lengths that don't occur can't be used.
    usable = np.flatnonzero((histogram[parts] > 0)[:, 0] & ((histogram[parts] > 0) | (parts == 0)).all(1))
    for most in (wanted, None):
        for i in usable[np.argsort(-counts[usable], kind="stable")].tolist():
            a, b, c = parts[i].tolist()
            fits = min(free[a] // 2, free[c]) if a == b and c else free[a] // 2 if a == b else min(free[a], free[b])
            if a == b == c:
                fits = free[a] // 3
            elif c and a != b:
                fits = min(fits, free[c])
            fits = fits if most is None else min(fits, int(most[i]))
            if fits > 0:
                final[i] += fits
                for part in (a, b, c):
                    free[part] -= fits if part else 0
    return final


def arrange(lengths: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Pieces of documents of the given lengths, each with its sequence and its place there.

    Whole windows are cut off first. What is left of the documents fills windows by the
    combinations found for it, uncut. The rest is laid end to end and cut at each window's
    end; the last, partly filled window becomes sequences of powers of two, without padding.
    """
    full, rest = lengths // window, lengths % window
    owner = np.repeat(np.arange(len(lengths)), full)
    starts = ragged(np.zeros(len(lengths), np.int64), full) * window
    histogram = np.bincount(rest, minlength=window)
    histogram[0] = 0
    by_length = np.argsort(rest, kind="stable")
    heads = np.searchsorted(rest[by_length], np.arange(window))
    taken, order = heads.copy(), []
    parts, counts = combinations(window), repeat_counts(histogram, window)
    for i in np.flatnonzero(counts).tolist():
        columns = []
        for part in parts[i].tolist():
            if part:
                columns.append(by_length[taken[part]:taken[part] + counts[i]])
                taken[part] += counts[i]
        order.append(np.stack(columns, 1).ravel())
    ends = np.append(heads[1:], len(lengths))
    left = ends - taken
    left[0] = 0
    order.append(by_length[ragged(taken, left)])
    tail = np.concatenate(order).astype(np.int64)

    owner = np.concatenate([owner, tail])
    starts = np.concatenate([starts, full[tail] * window])
    sizes = np.concatenate([np.full(full.sum(), window), rest[tail]])
    places = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    bounds = list(range(0, total - total % window + 1, window))
    over = total % window
    for power in range(window.bit_length() - 1, -1, -1):
        if over >> power & 1:
            bounds.append(bounds[-1] + (1 << power))
    bounds = np.array(bounds[:-1] if len(bounds) > 1 else [], np.int64)
    cuts = np.union1d(places, bounds)
    segment = np.searchsorted(places, cuts, "right") - 1
    sequence = np.searchsorted(bounds, cuts, "right") - 1
    return {"document": owner[segment], "start": starts[segment] + cuts - places[segment],
            "length": np.diff(np.append(cuts, total)), "sequence": sequence, "offset": cuts - bounds[sequence]}


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``window`` tokens.

    Every document's ids, with ``end_id`` after them, lie in exactly one piece each: ``doc_id``,
    ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Documents are packed in
    groups of some million tokens within a task, so nothing moves between tasks and memory
    stays bounded. Null and empty texts give the end id alone; repeated rows are packed
    each; an empty table gives an empty result; other columns are left out.
    """
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def arranged(names: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray], first: int) -> tuple[int, list[pa.RecordBatch]]:
        sizes, flat = np.concatenate(counts), np.concatenate(ids)
        begins = np.cumsum(sizes) - sizes
        found = arrange(sizes, window)
        owners, batches = pa.concat_arrays(names), []
        for k in range(0, len(found["document"]), 20_000):
            piece = {name: values[k:k + 20_000] for name, values in found.items()}
            body = flat[ragged(begins[piece["document"]] + piece["start"], piece["length"])]
            offsets = np.append(0, np.cumsum(piece["length"]) * 4).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(piece["length"]), [None, pa.py_buffer(offsets), pa.py_buffer(body.astype("<u4").tobytes())])
            batches.append(pa.RecordBatch.from_arrays(
                [owners.take(pa.array(piece["document"])), pa.array(piece["start"]), pa.array(piece["length"]), binary,
                 pa.array(sizes[piece["document"]]), pa.array(piece["sequence"] + first), pa.array(piece["offset"])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]))
        return first + int(found["sequence"].max()) + 1, batches

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences of a task have numbers of their own.
        first = TaskContext.get().partitionId() << 40
        names, ids, counts, held = [], [], [], 0
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text")):
                found, sizes = encode_batch(pairs.value, data, lengths)
                ids.append(np.insert(found, np.cumsum(sizes), end_id))
                counts.append(sizes + 1)
                names.append(batch.column("doc_id").slice(row, len(lengths)))
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    first, ready = arranged(names, ids, counts, first)
                    names, ids, counts, held = [], [], [], 0
                    yield from ready
        if held:
            yield from arranged(names, ids, counts, first)[1]

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(fill, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    return checksums(pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer()))


def checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
