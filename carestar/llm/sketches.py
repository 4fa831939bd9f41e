"""Document fingerprints that estimate how much of one text another one contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.tables import read_table

SHINGLE_WORDS = 5
SCALE = 2
WORD_BREAK = r"[\s\x0B]+"


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """Sorted 32-bit hashes of a text's word shingles that lie in the lowest 1/``scale`` of all values.

    The smallest hash is kept even above that, so every text with words has a sketch. A text
    of fewer words than a shingle is one shingle; null and blank texts give an empty sketch.
    Sketches of any sizes can be merged: unite them and drop what neither rule keeps.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), lambda w: w != "")
    limit = F.lit(2**32 // scale)

    def shingles(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]), 32))

    def keep(hashes: Column) -> Column:
        return F.array_sort(F.array_distinct(F.concat(F.filter(hashes, lambda h: h < limit), F.array(F.array_min(hashes)))))

    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(let(shingles(w), keep)))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 8 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def containment(inner: Column, outer: Column) -> Column:
    """Estimated share (0 to 1) of the first text's shingles that the second has.

    Hashes that the first keeps only as its smallest one may be missing in a sketch that has
    smaller ones; a text without words is contained in another such text alone.
    """
    shared = F.size(F.array_intersect(inner, outer))
    return F.when(F.size(inner) == 0, (F.size(outer) == 0).cast("double")).otherwise(shared / F.size(inner))


def with_next(rows: DataFrame, order: str, column: str) -> DataFrame:
    """Every row with ``next``: the ``column`` of the next row by ``order``, the first row's after the last.

    Rows are dealt into ranges of ``order``. Each range also gets the first row of the next
    one, so no task sorts more than its range, and each row moves once. Rows without a value
    come first; equal values are ordered by ``column``.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(2**63)))
    parts = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [k / parts for k in range(1, parts)]
    least, cuts = rows.select(key.alias("key")).agg(F.min("key"), F.percentile_approx("key", shares, 100 * parts)).first()
    bounds = [least] + sorted({cut for cut in cuts or [] if cut > least})
    starts = F.array(*[F.lit(b).cast("long") for b in bounds])
    own = F.size(F.filter(starts, lambda b: b <= F.col("_key"))) - 1
    here = F.struct(own.alias("part"), F.lit(0).alias("after"))
    before = F.struct(F.pmod(own - 1, F.lit(len(bounds))).alias("part"), F.lit(1).alias("after"))
    places = F.when(F.array_contains(starts, F.col("_key")), F.array(here, before)).otherwise(F.array(here))
    window = Window.partitionBy("_part").orderBy("_after", "_key", column)
    # Each range has a task of its own; dealt by hash, several would meet in one.
    placed = (rows.withColumn("_key", key).withColumn("_place", F.explode(places))
              .withColumns({"_part": F.col("_place.part"), "_after": F.col("_place.after")}).drop("_place")
              .repartitionById(len(bounds), F.col("_part")))
    return placed.withColumn("next", F.lead(column).over(window)).where("_after = 0").drop("_key", "_part", "_after")


def edit_stability(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next text's are.

    The edited copy has its last quarter replaced by the beginning of the next document by
    ``doc_id``. Null texts count as empty; repeated rows and ids are each other's next
    documents; an empty table gives an empty result; other columns are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Only texts are moved: their sketches take more room than they do.
    rows = with_next(documents.select("doc_id", text.alias("text")), "doc_id", "text")
    size, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.left("text", size - quarter), F.left("next", quarter))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), sketch(F.col("text")).alias("hashes"),
                       sketch(F.col("next")).alias("next_hashes"), edited.alias("edited"))
    rows = rows.withColumn("edited_hashes", sketch(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("hashes")).alias("fingerprint"),
        fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        containment(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        containment(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how well it holds when a quarter of the text changes."""
    return edit_stability(read_table(spark, folder, "documents"))
