"""Alignment of two tokenizers over the same texts: which tokens of one cover which of the other.

Both token sequences of a text split the same bytes. Tokens that overlap, directly or over
others, form a group; a group ends where a token of each sequence ends. Groups are found by
pointer jumping: every token points to the overlapping token that reaches farthest right, and
doubling these pointers leads all tokens of a group to its last one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.byte_pairs import BytePairs, ragged, text_slices
from carestar.llm.encoding import encode_batch
from carestar.llm.tables import read_table, store

SLICE_BYTES = 1_000_000
#: Documents are counted and looked up in blocks of about so many bytes of text.
BLOCK_BYTES = 16_000_000


@dataclass
class Spellings:
    """The bytes of every token of a vocabulary, joined."""

    token_bytes: np.ndarray
    token_starts: np.ndarray
    token_lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spellings:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


def piece_spellings(model: sentencepiece.SentencePieceProcessor) -> Spellings:
    """What each piece stands for: U+2581 is a space, and a piece such as <0x0A> is that byte."""
    def spell(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return Spellings.of([spell(i) for i in range(model.get_piece_size())])


def spells(tokens: Spellings | BytePairs, ids: np.ndarray, counts: np.ndarray, data: np.ndarray,
           lengths: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text, joined, are its bytes."""
    sizes = tokens.token_lengths[ids]
    right = np.bincount(np.repeat(np.arange(len(counts)), counts), sizes, len(counts)) == lengths
    ids = ids[np.repeat(right, counts)]
    joined = tokens.token_bytes[ragged(tokens.token_starts[ids], tokens.token_lengths[ids])]
    wrong = np.flatnonzero(joined != data[np.repeat(right, lengths)])
    right[np.searchsorted(np.cumsum(np.where(right, lengths, 0)), wrong, "right")] = False
    return right


def token_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number, from 0, of each token of two sequences with these widths over the same bytes."""
    if not len(a_sizes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_at, b_at = np.repeat(np.arange(len(a_sizes)), a_sizes), np.repeat(np.arange(len(b_sizes)), b_sizes)
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    own = len(a_sizes) + np.arange(len(b_sizes))
    # Of an A and a B token that end together the B token counts as the farther one.
    over = a_at[b_last]
    points = np.concatenate([own[b_at[a_last]], np.where(a_last[over] > b_last, over, own)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    number = np.cumsum(points[len(a_sizes):] == own) - 1
    groups = number[points - len(a_sizes)]
    return groups[:len(a_sizes)], groups[len(a_sizes):]


def group_texts(a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray,
                numbers: Spellings) -> tuple[np.ndarray, np.ndarray]:
    """The groups written as ``a1,a2|b1;a3|b2,b3;``: all bytes, and the number of bytes of each group."""
    count = int(b_groups[-1]) + 1 if len(b_groups) else 0
    a_counts, b_counts = np.bincount(a_groups, minlength=count), np.bincount(b_groups, minlength=count)
    a_place = np.arange(len(a_ids)) + (np.cumsum(b_counts) - b_counts)[a_groups]
    b_place = np.arange(len(b_ids)) + np.cumsum(a_counts)[b_groups]
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[a_place], ids[b_place] = a_ids, b_ids
    widths = numbers.token_lengths[ids]
    text = numbers.token_bytes[ragged(numbers.token_starts[ids], widths)]
    ends = np.cumsum(widths)
    text[ends[a_place[np.cumsum(a_counts) - 1]] - 1] = ord("|")
    closing = ends[b_place[np.cumsum(b_counts) - 1]]
    text[closing - 1] = ord(";")
    return text, np.diff(closing, prepend=0)


def overlaps(a_ids: np.ndarray, a_sizes: np.ndarray, b_ids: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens: both ids, and the last byte that they share."""
    last = np.zeros(int(a_sizes.sum()), bool)
    last[np.cumsum(a_sizes) - 1] = True
    last[np.cumsum(b_sizes) - 1] = True
    at = np.flatnonzero(last)
    return np.repeat(a_ids, a_sizes)[at], np.repeat(b_ids, b_sizes)[at], at


def align_texts(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, digest: bool = False) -> DataFrame:
    """Token groups and links of every document under a byte-level BPE file (A) and a sentencepiece model (B).

    Both encode the text with one space before it, and no special tokens. Columns: ``doc_id``;
    ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping pairs of an A and a B token); ``groups``,
    written as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that; ``pairs``, the distinct
    linked ids as ``a * 2**32 + b``, and ``times``, how often each occurs; ``block``, the run of
    documents that the row belongs to.

    Null and empty texts, and those that a tokenizer doesn't keep byte for byte, have no tokens:
    zeros and an empty ``groups``. Repeated rows are aligned each; an empty table gives an empty
    result. Other columns of the input are left out.
    """
    context = documents.sparkSession.sparkContext
    with open(piece_tokenizer, "rb") as file:
        shared = context.broadcast((BytePairs(byte_tokenizer, special_tokens=False), file.read()))
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, model = shared.value
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = piece_spellings(model)
        numbers = Spellings.of([b"%d," % i for i in range(max(pairs.size, model.get_piece_size()))])
        block, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for row, data, lengths in text_slices(batch.column("text"), SLICE_BYTES):
                texts = [t[1:] for t in batch.column("text").slice(row, len(lengths)).fill_null("").to_pylist()]
                columns = align_slice(pairs, model, pieces, numbers, data, lengths, texts, digest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(lengths)),
                     pa.array(np.full(len(lengths), block + seen // BLOCK_BYTES)), *columns.values()],
                    ["doc_id", "block", *columns])
                seen += len(data)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, f"doc_id {kind}, block long, n_a long, n_b long, n_groups long, n_links long, "
                                  "groups string, pairs array<long>, times array<long>")


def align_slice(pairs: BytePairs, model: sentencepiece.SentencePieceProcessor, pieces: Spellings, numbers: Spellings,
                data: np.ndarray, lengths: np.ndarray, texts: list[str], digest: bool) -> dict[str, pa.Array]:
    """The columns of ``align_texts`` for a few texts: ``data`` holds them with their leading space."""
    a_ids, a_counts = encode_batch(pairs, data, lengths)
    found = model.encode(texts, num_threads=1)
    b_counts = np.array([len(x) if n else 0 for x, n in zip(found, lengths, strict=True)], np.int64)
    b_ids = np.fromiter((i for x, n in zip(found, lengths, strict=True) if n for i in x), np.int64, b_counts.sum())
    good = spells(pairs, a_ids, a_counts, data, lengths) & spells(pieces, b_ids, b_counts, data, lengths)
    a_ids, b_ids = a_ids[np.repeat(good, a_counts)], b_ids[np.repeat(good, b_counts)]
    a_counts, b_counts, widths = (np.where(good, x, 0) for x in (a_counts, b_counts, lengths))
    a_sizes, b_sizes = pairs.token_lengths[a_ids], pieces.token_lengths[b_ids]

    a_groups, b_groups = token_groups(a_sizes, b_sizes)
    text, group_bytes = group_texts(a_ids, a_groups, b_ids, b_groups, numbers)
    # Every text's last B token closes its last group.
    last_group = np.append(b_groups + 1, 0)[np.cumsum(b_counts) - 1] if len(b_groups) else np.zeros(len(lengths), np.int64)
    last_group = np.maximum.accumulate(np.where(b_counts > 0, last_group, 0))
    group_ends = np.append(0, np.cumsum(group_bytes))[last_group]
    raw, start, groups = memoryview(text), 0, []
    for end in group_ends.tolist():
        own = raw[start:max(start, end - 1)]
        groups.append("" if start == end else hashlib.sha256(own).hexdigest() if digest else bytes(own).decode())
        start = end

    left, right, at = overlaps(a_ids, a_sizes, b_ids, b_sizes)
    owner = np.repeat(np.arange(len(lengths)), widths)[at]
    size = np.int64(max(pairs.size, len(pieces.token_lengths)))
    keys, times = np.unique((owner * size + left) * size + right, return_counts=True)
    offsets = np.append(0, np.cumsum(np.bincount(keys // size // size, minlength=len(lengths)))).astype(np.int32)
    linked = (keys // size % size << 32) + keys % size
    return {"n_a": pa.array(a_counts), "n_b": pa.array(b_counts), "n_groups": pa.array(np.diff(last_group, prepend=0)),
            "n_links": pa.array(np.bincount(owner, minlength=len(lengths))), "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(linked)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times))}


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: ``pair``, ``n``, and ``best``, whether no
    other A token is linked more often with the pair's B token.
    """
    totals = aligned.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (of :func:`align_texts`, stored) with ``n_best`` and ``count_sum`` instead of its pairs.

    ``count_sum`` adds up, over a document's links, how often their pair of ids is linked in the
    corpus; ``n_best`` counts the links whose pair is the most frequent one of its B token.
    Corpus counts are looked up once for each block of documents and pair, not for each link.
    """
    linked = aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    in_block = store(linked.groupBy("block", F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n")), "block-pairs")
    known = in_block.select("block", "pair").join(pair_counts(in_block), "pair")

    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pair, n, best = (counts[c].to_numpy()[order] for c in ("pair", "n", "best"))
        lists, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        owner = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        sums = [np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)]
        for out, value in zip(sums, (best[at] * times, n[at] * times) if len(at) else (), strict=False):
            np.add.at(out, owner, value)
        return docs.drop_columns(["pairs", "times", "block"]).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1]))

    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return (aligned.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, f"{schema}, n_best long, count_sum long"))


def document_alignments(spark: SparkSession, folder: str, byte_tokenizer: str | None = None,
                        piece_tokenizer: str | None = None) -> DataFrame:
    """How two tokenizers split every document, to carry token labels or losses from one to the other."""
    byte_tokenizer = byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_tokenizer = piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = store(align_texts(read_table(spark, folder, "documents"), byte_tokenizer, piece_tokenizer, digest=True),
                    "alignments")
    return score_links(aligned).withColumnRenamed("groups", "groups_sha256")
