"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.byte_pairs import BytePairs, ragged, split_special, text_slices
from carestar.llm.tables import read_table


def encode_batch(pairs: BytePairs, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a buffer, one text after the other, and how many each has.

    Texts are cut where a pre-token begins and between bytes that no vocabulary token
    holds side by side. No merge crosses such a cut, so the distinct fragments are
    encoded on their own and their ids are put together again.
    """
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
    segments, rows, special = split_special(pairs, data, lengths)
    cuts = pairs.pre_token_starts(data, segments)
    cuts[1:] |= pairs.forced_cuts[data[:-1].astype(np.int64) << 8 | data[1:]]
    fragments = pairs.distinct(data, cuts, segments)
    symbols, counts = pairs.merge(data, fragments.starts, fragments.lengths)
    offsets = np.cumsum(counts) - counts
    if (special >= 0).any():
        # A special token is one id: its first fragment gives it, the others give nothing.
        symbols = np.concatenate([symbols, special[special >= 0].astype(np.int32)])
        first = np.cumsum(fragments.segment_pieces) - fragments.segment_pieces
        sizes, places = counts[fragments.which], offsets[fragments.which]
        sizes[np.repeat(special >= 0, fragments.segment_pieces)] = 0
        sizes[first[special >= 0]] = 1
        places[first[special >= 0]] = len(symbols) - (special >= 0).sum() + np.arange((special >= 0).sum())
    else:
        sizes, places = counts[fragments.which], offsets[fragments.which]
    owner = np.repeat(rows, fragments.segment_pieces)
    return symbols[ragged(places, sizes)], np.bincount(owner, sizes, len(lengths)).astype(np.int64)


def decode_batch(pairs: BytePairs, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all id sequences, one after the other, and how many each has."""
    sizes = pairs.token_lengths[ids]
    owner = np.repeat(np.arange(len(counts)), counts)
    return (pairs.token_bytes[ragged(pairs.token_starts[ids], sizes)],
            np.bincount(owner, sizes, len(counts)).astype(np.int64))


def _slices(values: np.ndarray, counts: np.ndarray) -> Iterator[memoryview]:
    raw, ends = memoryview(np.ascontiguousarray(values)).cast("B"), np.cumsum(counts) * values.itemsize
    start = 0
    for end in ends.tolist():
        yield raw[start:end]
        start = end


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(counts) * values.itemsize)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values.tobytes())])


def encode_texts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Null and empty texts give no ids; repeated rows are encoded each; an empty table gives
    an empty result. Other columns of the input are left out, so their names cannot clash.
    """
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text")):
                ids, counts = encode_batch(pairs.value, data, lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(lengths)), pa.array(counts),
                     _binary(ids.astype("<u4"), counts).cast(pa.binary())], [id_column, "n_tokens", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """The text of every id sequence that ``encode_texts`` made; bytes that are no text become U+FFFD."""
    pairs = encoded.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))
    rows = encoded.select(F.col(id_column).alias("id"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for raw in batch.column("ids"):
                ids = np.frombuffer(raw.as_py() or b"", "<u4")
                data, _ = decode_batch(pairs.value, ids, np.array([len(ids)]))
                texts.append(data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], [id_column, "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_column}` {kind}, text string")


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Number and SHA-256 of each document's ids, and SHA-256 of the text decoded from them."""
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text")):
                ids, counts = encode_batch(pairs.value, data, lengths)
                decoded, sizes = decode_batch(pairs.value, ids, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(lengths)), pa.array(counts),
                     pa.array([hashlib.sha256(x).hexdigest() for x in _slices(ids.astype("<u4"), counts)], pa.string()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in _slices(decoded, sizes)], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare corpora by."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(read_table(spark, folder, "documents"), path)
