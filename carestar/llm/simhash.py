"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, store

SHINGLE_WORDS, RADIUS, SEED, BITS = 4, 4, 42, 64
TILE = 65_536
SALTS = 16
SLICE_SHINGLES = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if over half of its shingle hashes have it.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    count = max(1, len(words) - shingle_words + 1)
    bounds = zip(starts[:count].tolist(), (ends[-count:] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds), "<u8", count)
    set_ = np.zeros(BITS, np.int64)
    for k in range(0, count, SLICE_SHINGLES):
        octets = hashes[k:k + SLICE_SHINGLES].view(np.uint8).reshape(-1, 8)
        set_ += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_ * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``code`` of every document, as a signed integer."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "code"])

    return rows.mapInArrow(codes, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def close_pairs(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that join all codes within ``radius`` bits of each other, from two tiles or within one.

    Every pair is compared, but only links that join two groups not joined yet are kept, so
    a tile of close copies gives as many links as it has codes, not the square of that.
    """
    other = left if right is None else right
    # Codes whose lower halves differ in population by more than the radius can't be close.
    half = np.uint64(0xFFFFFFFF)
    left = left[np.argsort(np.bitwise_count(left & half), kind="stable")]
    other = other[np.argsort(np.bitwise_count(other & half), kind="stable")]
    counts = np.bitwise_count(other & half).astype(np.int64)
    lows = np.searchsorted(counts, np.bitwise_count(left & half).astype(np.int64) - radius)
    highs = np.searchsorted(counts, np.bitwise_count(left & half).astype(np.int64) + radius, "right")
    group = np.arange(len(other))
    own = group if right is None else np.arange(len(other), len(other) + len(left))
    links = []
    for i, code in enumerate(left):
        low = max(i + 1, lows[i]) if right is None else lows[i]
        near = np.flatnonzero(np.bitwise_count(other[low:highs[i]] ^ code) <= radius)
        if not len(near):
            continue
        near += low
        fresh = near[group[near] != own[i]]
        if not len(fresh):
            continue
        labels, first = np.unique(group[fresh], return_index=True)
        links += [(int(code), int(other[j])) for j in fresh[first]]
        mine = own[i]
        joined = np.isin(group, labels)
        group[joined] = mine
        if right is not None:
            own[np.isin(own, labels)] = mine
    return links


def link_codes(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``code`` values within ``radius`` bits.

    Codes are dealt into tiles by population count. Two tiles are compared, by exclusive-or
    and bit counts, only if their population counts differ by at most the radius.
    """
    rows = codes.select("code", F.bit_count("code").cast("int").alias("level"))
    sizes = {r["level"]: r["n"] for r in rows.groupBy("level").agg(F.count("*").alias("n")).collect()}
    tiles = F.array(*[F.lit(-(-sizes.get(k, 0) // TILE)) for k in range(BITS + 1)])
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("code"), F.get(tiles, F.col("level"))).cast("int"))

    def partners(level: F.Column) -> F.Column:
        return F.transform(F.sequence(F.lit(0), F.get(tiles, level) - 1), lambda t: F.struct(level.alias("level"), t.alias("tile")))

    around = F.filter(F.sequence(F.greatest(F.col("level") - radius, F.lit(0)), F.least(F.col("level") + radius, F.lit(BITS))),
                      lambda x: F.get(tiles, x) > 0)
    own = F.struct("level", "tile")
    dealt = (rows.withColumn("other", F.explode(F.flatten(F.transform(around, partners))))
             .select(F.least(own, "other").alias("first"), F.greatest(own, "other").alias("second"),
                     (own == F.least(own, F.col("other"))).alias("left"), "code"))

    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        found, left = tile["code"].to_numpy().view(np.uint64), tile["left"].to_numpy()
        links = close_pairs(found[left], None if key[0] == key[1] else found[~left], radius)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return dealt.groupBy("first", "second").applyInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest ``code`` reachable over ``links`` from every linked one: ``code``, ``root``.

    Every round hangs the larger neighbours of each code on its smallest one, then the smaller
    ones, until no link changes; chains shrink by more than half each time.
    """
    def sides(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")

    def star(rows: DataFrame, larger: bool) -> DataFrame:
        """Links every neighbour above (or not above) ``a`` with the smallest of ``a`` and all its neighbours."""
        least = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = rows.join(least, "a")
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b")) if larger else \
            joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        return linked.where("a <> b").distinct()

    before, current = None, store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("code"), F.col("b").alias("root"))
        before = state
        current = store(star(star(sides(current), True), False), "links")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every document.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Null, empty and blank texts share the fingerprint zero. Repeated rows and ids
    stay, each with its component. Rows without an id take part, too; a component of such
    rows alone has no id. An empty table gives an empty result; other columns are left out.
    """
    rows = store(fingerprints(documents, shingle_words), "fingerprints")
    codes = store(rows.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "codes")
    roots = components(link_codes(codes, radius))
    classes = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members"))
    # Only codes of more than one document need a lookup; their rows are repeated over a few
    # salts, so that the documents of a very common text are spread over as many tasks.
    lookup = (classes.join(least.where("members > 1"), "root").select("code", "component_id", F.lit(True).alias("found"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(lookup, ["code", "salt"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("found"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near-duplicates, in its columns: the one with the smallest ``doc_id``.

    Rows that share an id but not their text are different documents; of repeated rows one stays.
    """
    own = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = near_duplicates(documents.select(own.alias("doc_id"), "text"), shingle_words, radius)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("own"))
    # The input's columns travel in one struct, so that none can clash with a name used here.
    rows = documents.select(own.alias("own"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).join(kept, "own", "left_semi")
    place = F.row_number().over(Window.partitionBy("own").orderBy("own"))
    return rows.withColumn("place", place).where("place = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
