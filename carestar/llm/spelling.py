"""Spelling variants: rare words one letter away from a much more frequent one.

The vocabulary is dealt into small shares, in which a bit-sliced index answers for many words
at once which others are one edit away: a bitset for each position and letter says which words
have that letter there, and a few word-parallel steps for each letter of the query keep the set
of words that agree so far and the sets that differ by one replaced, inserted or deleted letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, store

RUNS = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT, DOMINANCE = 7, 2, 10
#: One run of letters in so many loses a letter, chosen by checksum, so that misspellings occur at a known rate.
TYPO_EVERY = 31
#: Length of the word ends by which words are dealt out. One edit leaves one of the two ends as it was.
END = 3
#: Words in a share on average, and at most in one tile of it.
SHARE, TILE = 8_192, 32_768
QUERIES = 256


def words_of(doc_id: int | None, text: str, typo_every: int | None) -> Counter:
    """Runs of letters of a text in lower case (A-Z only) and how often each occurs.

    With ``typo_every``, runs whose checksum with the document's id is divisible by it lose the
    letter that the checksum points to.
    """
    found = Counter(RUNS.findall(text.encode().lower().decode()))
    if not typo_every:
        return found
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    changed: Counter = Counter()
    for word, count in found.items():
        mark = zlib.crc32(word.encode(), start)
        cut = len(word) if mark % typo_every else mark % len(word)
        changed[word[:cut] + word[cut + 1:]] += count
    return changed


def word_counts(documents: DataFrame, typo_every: int | None = None) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all documents."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, int] = {}
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                for word, n in words_of(doc_id.as_py(), text.as_py() or "", typo_every).items():
                    total[word] = total.get(word, 0) + n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """For each position and letter, the set of words that have the letter there, as bits of 64-bit integers."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters``: code points of the words, one row each, zero after the word's end."""
        self.size = -(-len(letters) // 64)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        codes = codes.reshape(letters.shape)
        # The last row of each position is for letters that no word has.
        self.bits = np.zeros((letters.shape[1] + 1, len(self.alphabet) + 1, self.size), np.uint64)
        rows = np.arange(len(letters))
        bit = np.uint64(1) << (rows % 64).astype(np.uint64)
        for position in range(letters.shape[1]):
            np.bitwise_or.at(self.bits[position], (codes[:, position], rows // 64), bit)
        self.lengths = np.zeros((letters.shape[1] + 3, self.size), np.uint64)
        np.bitwise_or.at(self.lengths, (lengths, rows // 64), bit)

    def near(self, queries: np.ndarray, same_start: bool) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words one edit away from the queries, which have one length.

        Only words that start with the same ``END`` letters as the query are given, or only the others.
        """
        count, length = queries.shape
        at = np.searchsorted(self.alphabet, queries)
        at[self.alphabet[at.clip(max=len(self.alphabet) - 1)] != queries] = len(self.alphabet)
        same = np.full((count, self.size), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros((count, self.size), np.uint64) for _ in range(3))

        def having(position: int, letter: np.ndarray) -> np.ndarray:
            return self.bits[min(position, len(self.bits) - 1), letter]

        for i in range(length):
            here = having(i, at[:, i])
            longer = (longer | same) & having(i + 1, at[:, i])
            shorter = (shorter & having(i - 1, at[:, i]) if i else shorter) | same
            replaced = replaced & here | same & ~here
            same &= here
            if i + 1 == END:
                wanted = same.copy() if same_start else ~same
        of_length = lambda n: self.lengths[min(n, len(self.lengths) - 1)]
        found = (replaced & of_length(length) | (longer | same) & of_length(length + 1) | shorter & of_length(length - 1)) & wanted
        query, block = np.nonzero(found)
        bits = np.unpackbits(found[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        return query[hit], block[hit] * 64 + bit


def letter_table(words: pd.Series) -> np.ndarray:
    """Code points of the words, one row each, with zeros after the word's end."""
    letters = np.array(words.tolist(), str)
    return letters.view("<u4").reshape(len(words), -1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart: ``word``, ``near``, ``near_n``, in both directions.

    ``words`` has distinct words of at least 7 letters. A word is dealt to one share by its first
    three letters and to one by its last three: one edit leaves one of these ends as it was, so
    each pair meets. Pairs that start alike are taken from the first kind of share, others from the second. Large shares are cut into tiles, and each tile is compared with each.
    """
    shares = -(-words.count() // SHARE)
    ends = F.array(*[F.struct(F.lit(side).alias("side"), part.alias("part")) for side, part in (
        (0, F.substring("word", 1, END)), (1, F.substring("word", -END, END)))])
    dealt = (words.select("word", "n", F.explode(ends).alias("x"))
             .select("word", "n", "x.side", F.pmod(F.xxhash64("x.part"), F.lit(max(shares, 1))).alias("share")))
    sizes = dealt.groupBy("side", "share").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = (dealt.join(sizes, ["side", "share"])
             .withColumn("tile", F.pmod(F.xxhash64("word", F.lit("tile")), F.col("tiles")).cast("int")))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    roles = F.concat(F.transform(every, lambda t: F.struct(F.col("tile").alias("asked"), t.alias("asking"), F.lit(False).alias("asks"))),
                     F.transform(every, lambda t: F.struct(t.alias("asked"), F.col("tile").alias("asking"), F.lit(True).alias("asks"))))
    tiles = dealt.select("side", "share", "word", "n", F.explode(roles).alias("r")).select("side", "share", "word", "n", "r.*")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(length=rows["word"].str.len())
        asked, asking = (rows[rows["asks"] == role] for role in (False, True))
        out = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
        for length, queries in asking.groupby("length"):
            # Only words of nearly the same length can be near, so one very long word doesn't widen the whole index.
            others = asked[asked["length"].between(length - 1, length + 1)]
            if len(others):
                index = PositionIndex(letter_table(others["word"]), others["length"].to_numpy())
                words, near, counts = (x.to_numpy() for x in (queries["word"], others["word"], others["n"]))
                for k in range(0, len(words), QUERIES):
                    query, word = index.near(letter_table(queries["word"][k:k + QUERIES]), key[0] == 0)
                    out.append(pd.DataFrame({"word": words[k + query], "near": near[word], "near_n": counts[word]}))
        return pd.concat(out[1:] or out)

    return tiles.groupBy("side", "share", "asked", "asking").applyInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``root`` of every ``word``: where following ``form`` from word to word ends.

    Each round doubles the steps taken. A form is at least ten times as frequent as its word, so few are needed.
    """
    now = store(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        onward = now.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "roots")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(documents: DataFrame, min_count: int = MIN_COUNT, dominance: int = DOMINANCE,
                      typo_every: int | None = None) -> DataFrame:
    """Words of at least 7 letters that occur ``min_count`` times or more, and the spelling that each stands for.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. ``form`` is the most
    frequent of them (on ties the first in code-point order) if it is at least ``dominance`` times as
    frequent as the word, ``form_n`` its count; else both are null. ``root`` is where following forms ends.

    Null and empty texts have no words; repeated rows count each; an empty table gives an empty
    result. Other columns of the input are left out.
    """
    counted = word_counts(documents, typo_every).where((F.col("n") >= min_count) & (F.char_length("word") >= MIN_LENGTH))
    words = store(counted, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best"))
    often = -F.col("best.minus_n") >= dominance * F.col("n")
    forms = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.form")).alias("form"),
        F.when(often, -F.col("best.minus_n")).alias("form_n")), "forms")
    return forms.join(last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, with one word in 31 of each document misspelt on purpose.

    The known rate of misspellings shows how well variants are found.
    """
    return spelling_variants(read_table(spark, folder, "documents"), typo_every=TYPO_EVERY)
