"""Exact top-k search by inner product on a bit-sliced index."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, store

SCALE = 64
TOP = 20
QUERY_STEP = 20
#: Most rows of a block, and most bytes that its components take as 64-bit integers.
BLOCK_ROWS = 65_536
BLOCK_BYTES = 128 << 20
BLOCK_QUERIES = 1024
#: Blocks of queries that a task puts to one block of the index before the index is sent again.
BUNDLE = 16


def pack(flags: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words from one flag for each row."""
    padded = np.zeros(-(-len(flags) // 64) * 64, bool)
    padded[:len(flags)] = flags
    return np.packbits(padded, bitorder="little").view(np.uint64)


def slice_up(values: np.ndarray) -> bytes:
    """The stored form of a :class:`SlicedBlock`: its digits, the lowest value of each attribute, and the bitmaps."""
    lowest = values.min(axis=0)
    digits = max(1, int((values.max(axis=0) - lowest).max()).bit_length())
    slices = [pack(column - low >> k & 1) for column, low in zip(values.T, lowest, strict=True) for k in range(digits)]
    return np.int64(digits).tobytes() + lowest.tobytes() + b"".join(s.tobytes() for s in slices)


def unpack(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


class SlicedBlock:
    """Bitmaps of a block of vectors: one for each attribute and binary digit of its value."""

    def __init__(self, stored: bytes, rows: int):
        words = -(-rows // 64)
        self.digits = int(np.frombuffer(stored, np.int64, 1)[0])
        width = (len(stored) - 8) // (8 + 8 * self.digits * words)
        self.lowest = np.frombuffer(stored, np.int64, width, 8)
        self.slices = np.frombuffer(stored, np.uint64, -1, 8 + 8 * width).reshape(width, self.digits, words)
        self.inverted = ~self.slices
        self.exists = pack(np.ones(rows, bool))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the inner product of every row with ``query``, lowest first, and what to add to it.

        A product is the sum of an attribute's slices, shifted by the digits of the query's
        value. Full adders take three bitmaps of one weight and leave one of it and one of the
        next, so all products are summed without leaving the bitmaps. A negative value adds
        the inverted slices instead.
        """
        full = (1 << self.digits) - 1
        weights: list[list[np.ndarray]] = [[]]
        base = 0
        for attribute, value in enumerate(query.tolist()):
            base += value * int(self.lowest[attribute])
            slices = self.slices[attribute]
            if value < 0:
                base, slices, value = base + value * full, self.inverted[attribute], -value
            for shift in range(value.bit_length()):
                if value >> shift & 1:
                    for k, bitmap in enumerate(slices):
                        while len(weights) <= shift + k:
                            weights.append([])
                        weights[shift + k].append(bitmap)
        total, weight = [], 0
        while weight < len(weights):
            bitmaps = weights[weight]
            if len(bitmaps) > 1 and weight + 1 == len(weights):
                weights.append([])
            while len(bitmaps) > 2:
                a, b, c = bitmaps.pop(), bitmaps.pop(), bitmaps.pop()
                either = a ^ b
                weights[weight + 1].append((a & b) | (either & c))
                either ^= c
                bitmaps.insert(0, either)
            if len(bitmaps) == 2:
                a, b = bitmaps
                weights[weight + 1].append(a & b)
                bitmaps = [a ^ b]
            total.append(bitmaps[0] if bitmaps else np.zeros_like(self.exists))
            weight += 1
        return total, base

    def top(self, query: np.ndarray, count: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``count`` best rows, of equal ones the first. ``without``: a row left out.

        From the highest slice down, rows that have the digit come first while they fit; the
        rows still equal at the end fill the places left in order.
        """
        slices, base = self.scores(query)
        equal, sure = self.exists.copy(), np.zeros_like(self.exists)
        if without >= 0:
            equal[without >> 6] &= ~np.uint64(1 << (without & 63))
        have = 0
        for bitmap in reversed(slices):
            high = equal & bitmap
            found = int(np.bitwise_count(high).sum())
            if have + found > count:
                equal = high
            else:
                sure |= high
                have += found
                equal &= ~bitmap
            if have == count:
                break
        rows = np.flatnonzero(unpack(sure))
        if have < count:
            rows = np.concatenate([rows, np.flatnonzero(unpack(equal))[:count - have]])
        words, bits = rows >> 6, (rows & 63).astype(np.uint64)
        values = np.full(len(rows), base, np.int64)
        for k, bitmap in enumerate(slices):
            values += (bitmap[words] >> bits & np.uint64(1)).astype(np.int64) << k
        return rows, values


def search(vectors: DataFrame, top: int = TOP, query_step: int = QUERY_STEP, scale: int = SCALE) -> DataFrame:
    """The ``top`` best inner products of each query vector with all other vectors.

    Queries are the rows whose ``vec_id`` is divisible by ``query_step``. Components become
    the integers ``floor(scale * x)``; shorter vectors count as padded with zeros. Equal scores
    go to the smaller ``vec_id``. Vectors that are null, empty or hold null or non-finite
    components, and rows without an id, take no part. A query leaves out its own row alone:
    another row of the same id is a candidate, and repeated queries each give their rows. An
    empty table gives an empty result; other columns are left out.
    """
    spark = vectors.sparkSession
    component = lambda x: F.floor(x.cast("double") * scale)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where((F.size("embedding") > 0) & usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", component).alias("v"))
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks = -(-total // max(64, min(BLOCK_ROWS, BLOCK_BYTES // (8 * (width or 1))))) or 1
    queries = rows.where(F.col("vec_id") % query_step == 0)
    groups = -(-queries.count() // max(64, min(BLOCK_QUERIES, BLOCK_BYTES // (8 * (width or 1))))) or 1

    def dealt(part: DataFrame, count: int, form: Callable[[np.ndarray], bytes]) -> DataFrame:
        def gather(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["vec_id", "row"])
            values = np.zeros((len(block), width), np.int64)
            for i, v in enumerate(block["v"]):
                values[i, :len(v)] = v
            return pd.DataFrame({"part": [key[0]], "ids": [block["vec_id"].to_numpy().tobytes()],
                                 "rows": [block["row"].to_numpy().tobytes()], "values": [form(values)]})

        return part.groupBy(F.pmod(F.xxhash64("row"), F.lit(count)).cast("int").alias("part")).applyInPandas(
            gather, "part int, ids binary, rows binary, values binary")

    # A small index still keeps all cores busy: its queries are then dealt to more tasks.
    cores = spark.sparkContext.defaultParallelism
    bundles = max(-(-groups // BUNDLE), min(groups, -(-cores // blocks)))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    index = store(dealt(rows, blocks, slice_up), "vector-blocks").select("*", each(bundles).alias("bundle"), F.lit(-1).alias("group"))
    asked = store(dealt(queries, groups, _narrow), "query-blocks").withColumnRenamed("part", "group").select(
        "*", each(blocks).alias("part"), (F.col("group") % bundles).alias("bundle"))
    # A task gets a block of the index first, then one block of queries after another.
    pairs = index.unionByName(asked).repartition(blocks * bundles, "part", "bundle").sortWithinPartitions("part", "bundle", "group")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch.slice(i, 1).to_pylist()[0]
                part_ids, part_rows = np.frombuffer(part["ids"], np.int64), np.frombuffer(part["rows"], np.int64)
                if part["group"] < 0:
                    ids, block = part_ids, SlicedBlock(part["values"], len(part_ids))
                    own = {row: i for i, row in enumerate(part_rows.tolist())}
                    continue
                found = [block.top(q, top, own.get(row, -1)) for q, row in zip(_wide(part["values"], len(part_ids)), part_rows.tolist(), strict=True)]
                sizes = [len(at) for at, _ in found]
                at, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part_ids, sizes)), pa.array(np.repeat(part_rows, sizes)), pa.array(ids[at]),
                     pa.array(scores)], ["query_id", "query_row", "vec_id", "score"])

    found = pairs.mapInArrow(best, "query_id long, query_row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def _narrow(values: np.ndarray) -> bytes:
    """A table of integers in as few bytes as hold them, after one byte with their width."""
    kind = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.can_cast(np.min_scalar_type(values.min()), t)
                and values.max() <= np.iinfo(t).max)
    return bytes([np.dtype(kind).itemsize]) + values.astype(kind).tobytes()


def _wide(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1).astype(np.int64)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return search(read_table(spark, folder, "embeddings"))
