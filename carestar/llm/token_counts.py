"""Token counts of whole texts by rank-synchronous merging."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.byte_pairs import BytePairs, split_special, text_slices
from carestar.llm.tables import read_table


def count_batch(pairs: BytePairs, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens of each text of a buffer."""
    if not len(data):
        return np.zeros(len(lengths), np.int64)
    segments, rows, special = split_special(pairs, data, lengths)
    pieces = pairs.distinct(data, pairs.pre_token_starts(data, segments), segments)
    _, symbols = pairs.merge(data, pieces.starts, pieces.lengths)
    owner = np.repeat(np.arange(len(segments)), pieces.segment_pieces)
    counts = np.bincount(owner, symbols[pieces.which], len(segments))
    return np.bincount(rows, np.where(special >= 0, 1, counts), len(lengths)).astype(np.int64)


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes (``n_bytes``) and tokens (``n_tokens``) of every text under a byte-level BPE file.

    Pre-tokens are held as ragged arrays; each round merges every sequence's pair of
    lowest rank, and the symbols that survive are counted. Null and empty texts have no
    tokens; repeated rows are counted each; an empty table gives an empty result. Other
    columns of the input are left out, so their names cannot clash.
    """
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(lengths)), pa.array(lengths),
                     pa.array(count_batch(pairs.value, data, lengths))], [id_column, "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024,
                          tokenizer: str | None = None) -> DataFrame:
    """Size of every document in tokens, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
