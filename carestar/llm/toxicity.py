"""Toxic documents, found by comparing two Kneser-Ney models of their words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, store

ORDER = 8
DISCOUNT = 0.75
MAX_TRAINING = 10_000
THRESHOLD = 0.7
WORD = re.compile(r"\w+")
MEMO_WORDS = 150_000
#: Powers of an odd number, which tell the places of letters apart in an n-gram's code.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in range(ORDER)]
#: Log-likelihood ratio up to which a word is no evidence: rare ordinary words reach it by chance, and
#: a text's many ordinary words would outweigh a few toxic ones.
NOISE = 4.0
#: Keeps the logarithm of a text's evidence finite where it has none.
FLOOR = 0.003
#: Slope and middle of the curve before any document is seen, and how strongly they hold.
PRIOR = (3.0, -3.5)
PULL = 0.01


def grams(word: str, order: int = ORDER) -> Iterator[str]:
    """Character n-grams of a word with its ends marked; those at the start are shorter."""
    marked = f"^{word}$"
    return (marked[max(0, i - order + 1):i + 1] for i in range(1, len(marked)))


def letter_codes(words: list[str], *orders: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each word starts in all letters, and for each order a code of the n-gram that ends with each letter.

    N-grams don't reach over a word's start. The codes are the same in every process.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    places = np.arange(len(letters)) - np.repeat(starts, sizes)
    codes, found = letters.copy(), {1: letters}
    for k in range(1, max(orders)):
        codes[k:] += np.where(places[k:] >= k, letters[:-k] * FACTORS[k], np.uint64(0))
        found[k + 1] = codes.copy() if k + 1 in orders else None
    return starts, [found[order] for order in orders]


class Table:
    """Values of n-grams in two sorted arrays, which take 16 bytes for each n-gram."""

    def __init__(self, rows: DataFrame):
        """Collects ``value`` by ``gram``; only codes and values reach the driver."""
        def code(found: pd.Series) -> pd.Series:
            starts, (codes,) = letter_codes(found.tolist(), ORDER)
            return pd.Series(codes[np.append(starts[1:], len(codes)) - 1].view(np.int64))

        coded = F.pandas_udf(code, "long")
        found = rows.select(coded("gram").alias("code"), "value").toArrow()
        codes, values = found["code"].to_numpy().view(np.uint64), found["value"].to_numpy()
        order = np.argsort(codes)
        self.codes, self.values = codes[order], values[order]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The values by code; NaN for n-grams that are not in the table."""
        places = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[places] == codes, self.values[places], np.nan)


def with_discounts(counts: DataFrame, *sides: str) -> DataFrame:
    """For each count column: ``_own``, the last letter's discounted share after its context, and ``_backoff``.

    The latter is the share of the context's mass that goes to shorter n-grams; all of it if
    the context is new.
    """
    window = Window.partitionBy("context")
    rows = counts.withColumn("context", F.expr("left(gram, char_length(gram) - 1)"))
    rows = rows.select("*", *[column for side in sides for column in (
        F.sum(side).over(window).alias(f"{side}_total"), F.count_if(F.col(side) > 0).over(window).alias(f"{side}_kinds"))])
    return rows.select("*", *[column for side in sides for column in (
        F.coalesce(F.try_divide(F.greatest(F.col(side) - F.lit(DISCOUNT), F.lit(0.0)), F.col(f"{side}_total")), F.lit(0.0)).alias(f"{side}_own"),
        F.coalesce(F.try_divide(DISCOUNT * F.col(f"{side}_kinds"), F.col(f"{side}_total")), F.lit(1.0)).alias(f"{side}_backoff"))])


def shared_chances(counts: DataFrame) -> DataFrame:
    """``lower``: how likely the last letter of each ``ending`` is by the kinds of n-grams that end like it.

    The endings are all n-grams without their first letter. Each one's chance is folded from
    those of its own endings, the shortest first.
    """
    endings = lambda start: F.expr(f"transform(sequence({start}, char_length(gram)), i -> substring(gram, i))")
    kinds = (counts.select(F.posexplode(endings(2)).alias("place", "gram")).groupBy("gram")
             .agg(F.count("*").alias("n"), F.bool_or(F.col("place") == 0).alias("whole")))
    kinds = store(with_discounts(kinds, "n"), "toxicity-endings")
    size = F.char_length("gram")
    # Below the single letters all letters are equally likely.
    steps = kinds.select(F.col("gram").alias("part"), F.struct(
        size.alias("size"), (F.col("n_own") + F.when(size == 1, F.col("n_backoff") / F.col("n_kinds")).otherwise(0.0)).alias("own"),
        F.col("n_backoff").alias("backoff")).alias("step"))
    return (kinds.where("whole").select(F.col("gram").alias("ending"), F.explode(endings(1)).alias("part")).join(steps, "part")
            .groupBy("ending").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("ending", F.aggregate("steps", F.lit(0.0), lambda lower, step: step["own"] + step["backoff"] * lower).alias("lower")))


class WordModel(dict):
    """Log-likelihood ratio, toxic to ordinary, of each word, as far as it exceeds ``NOISE``.

    Both classes discount their own n-gram counts and back off to one distribution of shorter
    n-grams that they share. For an n-gram that neither class has, the shared part cancels
    out: only the weights of backing off remain.
    """

    def __init__(self, counts: DataFrame):
        """Learns from the ``toxic`` and ``ordinary`` counts of every ``gram``."""
        super().__init__()
        known = store(with_discounts(counts, "toxic", "ordinary"), "toxicity-discounts")
        weight = F.log(F.col("toxic_backoff") / F.col("ordinary_backoff"))
        self.backoffs = Table(known.groupBy(F.col("context").alias("gram")).agg(F.first(weight).alias("value")))
        chance = lambda side: F.col(f"{side}_own") + F.col(f"{side}_backoff") * F.col("lower")
        self.ratios = Table(known.withColumn("ending", F.expr("substring(gram, 2)")).join(shared_chances(counts), "ending")
                            .select("gram", F.log(chance("toxic") / chance("ordinary")).alias("value")))

    def learn(self, words: list[str]) -> None:
        """Rates new words by their letters."""
        starts, (contexts, whole) = letter_codes([f"^{word}$" for word in words], ORDER - 1, ORDER)
        values = self.ratios.find(whole)
        new = np.flatnonzero(np.isnan(values))
        values[new] = np.nan_to_num(self.backoffs.find(contexts[new - 1]))
        values[starts] = 0.0
        self.update(zip(words, np.maximum(0.0, np.add.reduceat(values, starts) - NOISE).tolist(), strict=True))

    def evidence(self, text: str | None) -> float:
        """Logarithm of a text's ratio, normalised by its number of words: one odd word in a long text says little."""
        if len(self) > MEMO_WORDS:
            self.clear()
        words = WORD.findall((text or "").lower())
        if new := [word for word in {*words} if word not in self]:
            self.learn(new)
        return math.log(FLOOR + sum(map(self.__getitem__, words)) / max(1, len(words)))


@dataclass
class Classifier:
    """A word model and the curve from a text's evidence to a probability."""

    words: WordModel
    slope: float
    middle: float

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * (self.words.evidence(text) - self.middle)))))


def fit_curve(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve from ratio to label.

    A weak pull towards ``PRIOR`` keeps the curve finite where the classes don't overlap.
    """
    slope, middle = PRIOR
    weights = np.full(len(toxic), 1 / max(1, len(toxic)))
    start = np.array([slope, -slope * middle])
    inputs, found = np.stack([ratios, np.ones(len(ratios))], 1), start

    def loss(at: np.ndarray) -> float:
        margin = np.where(toxic, 1, -1) * (inputs @ at)
        return weights @ np.logaddexp(0, -margin) + PULL / 2 * ((at - start) ** 2).sum()

    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -50, 50)))
        slant = inputs.T @ (weights * (chance - toxic)) + PULL * (found - start)
        bend = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + PULL * np.eye(2)
        step = np.linalg.solve(bend, slant)
        while np.abs(step).max() > 1e-9 and loss(found - step) > loss(found):
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        found = found - step
    return (float(found[0]), float(-found[1] / found[0])) if found[0] > 0 else PRIOR


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> Classifier | None:
    """Fit a classifier on at most ``max_training`` labelled documents of each class.

    They are chosen by a hash of ``doc_id``, from those not held out. Three quarters give the
    n-gram counts, the rest the curve. A document with several labels is toxic if one says so.
    Returns None unless both classes have documents.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg((F.max("toxic") > 0).alias("toxic")).withColumn("place", F.xxhash64("doc_id")))
    chosen = reduce(DataFrame.unionAll, (known.where(F.col("toxic") == kind).orderBy("place").limit(max_training) for kind in (True, False)))
    # The sample has a fixed bound, so it can be sent to every task.
    texts = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("toxic", (F.col("place") % 4 == 0).alias("tuning"), "text"))
    texts = store(texts, "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {True: Counter(), False: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words[toxic].update(WORD.findall((text or "").lower()))
        for toxic, found in words.items():
            counts = Counter()
            for word, n in found.items():
                for gram in grams(word):
                    counts[gram] += n
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([toxic] * len(counts), pa.bool_()), "gram": pa.array(counts, pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})

    counted = store(texts.where("not tuning").mapInArrow(count, "toxic boolean, gram string, n long").groupBy("gram")
                    .agg(*[F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)).alias(name)
                           for kind, name in ((True, "toxic"), (False, "ordinary"))]), "toxicity-counts")
    if not all(counted.agg(F.max("toxic"), F.max("ordinary")).first()):
        return None
    words = WordModel(counted)
    shared = documents.sparkSession.sparkContext.broadcast(words)
    rate = F.pandas_udf(lambda texts: texts.map(shared.value.evidence).astype("float64"), "double")
    tuning = texts.where("tuning").select("toxic", rate("text").alias("ratio")).toPandas()
    return Classifier(words, *fit_curve(tuning["ratio"].to_numpy(float), tuning["toxic"].to_numpy(bool)))


def toxicity(text: Column, classifier: Classifier | None, spark: SparkSession) -> Column:
    """Score of a text from 0 to 1; 0 where nothing could be learnt."""
    if classifier is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(classifier)
    return F.pandas_udf(lambda texts: texts.map(shared.value.score).astype("float64"), "double")(text.cast("string"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` of every document, whether its label was ``held_out``, and the class ``predicted``.

    Only texts are scored; a null or empty one scores like a text without any toxic word.
    Repeated rows are scored each; rows without an id, too. An empty table gives an empty
    result; other columns are left out.
    """
    classifier = train(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), classifier, documents.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, in their columns, that are not toxic."""
    return documents.where(toxicity(F.col("text"), train(documents, labels), documents.sparkSession) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
