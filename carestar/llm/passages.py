"""Repeated passages: runs of words that stand earlier in the corpus are removed.

A window is a run of 20 words. All windows of a document that follow each other and share a
minimiser (the least hash among the runs of four words in the window) travel as one packed
string, if other windows of the corpus have that minimiser, too. Equal windows have equal minimisers, so they meet in the same place, where sorting
their strings' windows shows exactly which of them occurred before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.byte_pairs import ragged, text_slices
from carestar.llm.tables import read_table, store

WINDOW, GRAM = 20, 4
#: Windows of a minimiser with over so many runs are dealt out one by one.
COMMON = 2_000
#: Strings compared at a time in one task, in bytes.
COMPARED_BYTES = 8_000_000

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """The words of several texts: their bytes with one space between, and for each word its place and number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    spellings: pa.Array
    owner: np.ndarray
    place: np.ndarray

    def pack(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from each ``first`` word to the ``last``."""
        lengths = self.ends[last] - self.starts[first]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        joined = self.data[ragged(self.starts[first], lengths)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])


def split_words(data: np.ndarray, lengths: np.ndarray) -> Words:
    """Words are runs of bytes other than ASCII white space. Equal words, and only those, have equal ``ids``."""
    text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[text_starts] = inside[text_starts]
    keep = inside.copy()
    keep[:-1] |= begins[1:]
    starts = np.flatnonzero(begins)
    owner = np.searchsorted(np.cumsum(lengths), starts, "right")
    place = np.arange(len(starts)) - np.searchsorted(owner, owner)
    moved = np.cumsum(keep)
    size = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    starts = moved[starts] - 1
    offsets = np.append(0, np.cumsum(size)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    joined = data[keep]
    joined[SPACES[joined]] = 0x20
    return Words(joined, starts, starts + size, words.indices.to_numpy().astype(np.int64), words.dictionary, owner, place)


def over_windows(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` of every ``size`` neighbours, from joins of 1, 2, 4, ... neighbours."""
    done, width, out = 0, 1, values
    while True:
        if size & width:
            rest = values[done:]
            out = rest if not done else join(out[:len(rest)], rest)
            done += width
        if done == size:
            return out[:max(0, len(out))]
        values = join(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2


def same_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for every pair of numbers, equal only for equal pairs."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0].astype(np.int64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of every pair of hashes."""
    joined = left * np.uint64(0x9E3779B97F4A7C15) + right
    joined ^= joined >> np.uint64(31)
    joined *= np.uint64(0xC2B2AE3D27D4EB4F)
    return joined ^ joined >> np.uint64(29)


def hashes(words: Words) -> np.ndarray:
    own = np.array([xxhash.xxh64_intdigest(w) for w in words.spellings.to_pylist()], np.uint64)
    return own[words.ids] if len(own) else np.zeros(0, np.uint64)


def whole_windows(words: Words, window: int) -> np.ndarray:
    """Whether the window from each word on lies in one text; one item for each window."""
    count = max(0, len(words.owner) - window + 1)
    return words.owner[:count] == words.owner[len(words.owner) - count:]


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    return over_windows(grams, window - GRAM + 1, np.minimum)


def runs(keep: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last item of every run of kept items that are alike in all of ``same``."""
    at = np.flatnonzero(keep)
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for values in same:
        cut |= values[at[1:]] != values[at[:-1]]
    return at[np.append(True, cut)], at[np.append(cut, True)]


def repeated(words: Words, whole: np.ndarray, order: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Windows whose words also start at an earlier place; ``order`` ranks the texts, ``place`` the words in them."""
    content = over_windows(words.ids, window, same_pairs)[:len(whole)][whole]
    when = ((order[words.owner] << 32) + place)[:len(whole)][whole]
    first = np.full(int(content.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, content, when)
    out = np.zeros(len(whole), bool)
    out[whole] = when > first[content]
    return out


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Place of every row in the order of the keys, the first one first; equal rows share a place."""
    order = np.lexsort(keys[::-1])
    step = np.zeros(len(order), bool)
    for key in keys:
        step[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(step)
    return out


COLUMNS = ["key", "doc", "version", "start", "words", "stop"]
SCHEMA = "key long, doc long, version long, start long, words binary, stop long"


def _rows(key: np.ndarray, doc: np.ndarray, version: np.ndarray, start: np.ndarray, words: pa.Array | None,
          stop: np.ndarray | None) -> pa.RecordBatch:
    """Strings to compare (with ``words``), or findings: words ``start`` to ``stop`` of a document are a repeat."""
    empty = lambda kind: pa.nulls(len(doc), kind)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(doc), pa.array(version), pa.array(start),
         empty(pa.binary()) if words is None else words.cast(pa.binary()), empty(pa.int64()) if stop is None else pa.array(stop)], COLUMNS)


def shared_runs(rows: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one minimiser that stands at several places of the corpus: ``route`` and a list of ``runs``.

    Only they can hold repeats. A run is named by the place of its first word. ``common`` marks
    minimisers of so many runs that their windows are better dealt out one by one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            route = batch.column("route").to_numpy()
            for row, data, lengths in text_slices(batch.column("text")):
                words = split_words(data, lengths)
                whole = whole_windows(words, window)
                if whole.any():
                    grams = over_windows(hashes(words), GRAM, mixed)
                    key = minimisers(grams, window)
                    first, last = runs(whole, words.owner, key)
                    # In a text such as "la la la" a run can repeat itself: then its minimiser stands in it twice.
                    sizes = last - first + window - GRAM + 1
                    places = np.add.reduceat(grams[ragged(first, sizes)] == np.repeat(key[first], sizes), np.cumsum(sizes) - sizes, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[first].view(np.int64)), pa.array(route[row + words.owner[first]]),
                         pa.array(words.place[first].astype(np.int32)), pa.array(places)], ["key", "route", "start", "places"])

    found = store(rows.select("route", "text").mapInArrow(find, "key long, route long, start int, places int"), "minimisers")
    often = found.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1").select("key", (F.col("n") > COMMON).alias("common"))
    return found.join(often, "key").groupBy("route").agg(F.collect_list(F.struct("start", "common")).alias("runs"))


def packed_windows(rows: DataFrame, window: int) -> DataFrame:
    """The windows of shared runs as packed strings, and repeats already found among neighbouring documents."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = (batch.column(c).to_numpy() for c in ("doc", "version"))
            for row, data, lengths in text_slices(batch.column("text")):
                words = split_words(data, lengths)
                whole = whole_windows(words, window)
                if not whole.any():
                    continue
                doc, version = docs[row:row + len(lengths)], versions[row:row + len(lengths)]
                owner = words.owner[:len(whole)]
                word_hashes = hashes(words)
                key = minimisers(over_windows(word_hashes, GRAM, mixed), window)
                # 0: a run of its own minimiser, 1: a shared one, 2: a common one.
                kind = np.zeros(len(whole), np.int8)
                lists = batch.column("runs").slice(row, len(lengths))
                count = np.bincount(words.owner, minlength=len(lengths))
                at = np.repeat(np.cumsum(count) - count, lists.value_lengths().to_numpy()) + lists.flatten().field(0).to_numpy()
                inside = at < len(kind)
                kind[at[inside]] = 1 + lists.flatten().field(1).to_numpy(zero_copy_only=False)[inside]
                first, last = runs(whole, owner, key)
                kind = np.repeat(np.append(0, kind[first]), np.append(0, last - first + 1))
                shared, common = whole.copy(), np.zeros(len(whole), bool)
                shared[whole], common[whole] = kind > 0, kind == 2
                if not shared.any():
                    continue

                again = repeated(words, shared, ranks(doc, version), words.place, window)
                first, last = runs(again, owner)
                yield _rows(doc[owner[first]], doc[owner[first]], version[owner[first]], words.place[first], None,
                            words.place[last] + window)
                # A common minimiser's windows go by the hash of all their words, each on its own.
                key = np.where(common, over_windows(word_hashes, window, mixed), key).view(np.int64)
                first, last = runs(shared & ~again, owner, key)
                yield _rows(key[first], doc[owner[first]], version[owner[first]], words.place[first],
                            words.pack(first, last + window - 1), None)

    return rows.select("doc", "version", "text", "runs").mapInArrow(pack, SCHEMA)


def compare_strings(strings: DataFrame, window: int) -> DataFrame:
    """All repeats, from the rows of :func:`packed_windows`: ``doc``, ``version``, ``start``, ``stop`` (in words)."""
    def findings(held: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        """Repeats among these strings, and which strings have a window that is no repeat."""
        doc, version, start = (held[c].to_numpy() for c in ("doc", "version", "start"))
        texts = held["words"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        words = split_words(np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets))
        whole = whole_windows(words, window)
        place = start[words.owner] + words.place
        again = repeated(words, whole, ranks(doc, version), place, window)
        first, last = runs(again, words.owner)
        owner = words.owner[first]
        fresh = np.zeros(len(held), bool)
        fresh[words.owner[:len(whole)][whole & ~again]] = True
        return _rows(doc[owner], doc[owner], version[owner], place[first], None, place[last] + window), fresh

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key. A key that fills the buffer alone keeps only strings with new windows."""
        held, limit = None, COMPARED_BYTES
        for batch in batches:
            found = batch.column("words").is_null()
            yield batch.filter(found)
            strings = pa.Table.from_batches([batch.filter(pc.invert(found))])
            held = strings if held is None else pa.concat_tables([held, strings])
            if held.nbytes < limit:
                continue
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield findings(held.slice(0, cut))[0]
                held = held.slice(cut)
            else:
                found, new = findings(held)
                yield found
                held = held.filter(pa.array(new))
            held = held.combine_chunks()
            limit = max(COMPARED_BYTES, 2 * held.nbytes)
        if held is not None and len(held):
            yield findings(held)[0]

    return (strings.repartition("key").sortWithinPartitions("key").mapInArrow(compare, SCHEMA)
            .select("doc", "version", "start", "stop"))


def drop_words(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``text``, ``repeats``) without the words that ``repeats`` covers."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text")):
                words = split_words(data, lengths)
                count = np.bincount(words.owner, minlength=len(lengths))
                marks = batch.column("repeats").slice(row, len(lengths)).fill_null([])
                first = np.repeat(np.cumsum(count) - count, marks.value_lengths().to_numpy())
                start, stop = (marks.flatten().field(k).to_numpy() for k in (0, 1))
                covered = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(covered, first + start, 1)
                np.add.at(covered, first + stop, -1)
                kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
                owner = words.owner[kept]
                # Every kept word takes the space before it along, but for the first of its text.
                space = np.diff(owner, prepend=-1) == 0
                begin = words.starts[kept] - space
                sizes = words.ends[kept] - begin
                text = words.data[ragged(begin, sizes)]
                offsets = np.append(0, np.cumsum(np.bincount(owner, sizes, len(lengths)))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(lengths)), pa.array(count), pa.array(count - np.bincount(owner, minlength=len(lengths))),
                     pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return texts.mapInArrow(drop, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``, joined by one space.

    A word goes if a window of ``window`` words that covers it also starts earlier: in a document
    of smaller ``doc_id``, or before it in the same one. Windows are judged on the whole input,
    not on what is left. Null and empty texts have no words. Repeated rows count as one document,
    and each keeps its words; of rows that share an id but not their text, the one whose text has
    the smaller hash comes first; rows without an id come before all others. An empty table gives
    an empty result; other columns are left out.
    """
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text")).withColumn(
        "route", F.coalesce(F.col("doc_id").cast("long"), "version"))
    # Both joins deal the texts out by the same column, so Spark shuffles them once.
    held = rows.join(shared_runs(rows, window), "route")
    packed = packed_windows(held.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))), window)
    marks = compare_strings(packed, window).withColumn("route", F.when(F.col("doc") == -2**63, F.col("version")).otherwise(F.col("doc")))
    marks = marks.groupBy("route").agg(F.collect_list(F.struct("start", "stop", "version")).alias("repeats"))
    own = F.filter("repeats", lambda x: x["version"] == F.col("version"))
    return drop_words(rows.join(marks, "route", "left").select("doc_id", "text", own.alias("repeats")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, words removed as repeated passages, and SHA-256 of the words kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
