"""Boilerplate lines: lines that stand on a large share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, replace_text, store

#: Shares of repeated lines, measured over sites of 500 pages, leave one wide gap: footers stand on 8.6 to 13 % of a
#: site's pages, licence notices, set phrases and the like on 4.7 % or less. Within that gap no line is dropped by chance.
MAX_SHARE = 0.05
#: Every site counts as if it had so many more pages without the line. So on a site of four pages a line on three of them
#: is boilerplate, but one that two pages share is not.
MORE_PAGES = 40
SALTS = 16


def line_code(line: Column) -> Column:
    """A line's identity: its text without surrounding white space; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(documents: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                      more_pages: int = MORE_PAGES) -> DataFrame:
    """The ``codes`` of each ``host``'s boilerplate lines.

    Equal texts of a host count as one page, and a page counts a line once. A host has at
    most its mean number of lines a page divided by ``max_share`` such lines, so the arrays
    stay short however many pages it has.
    """
    pages = (documents.where("text is not null")
             .select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("page"),
                     F.transform(F.split("text", "\n"), line_code).alias("lines"))
             .groupBy("host", "page").agg(F.first("lines").alias("lines")))
    # Every page has one null besides its lines, so a single count gives lines and pages.
    marked = F.array_distinct(F.concat("lines", F.array(F.lit(None).cast("long"))))
    counts = store(pages.select("host", F.explode(marked).alias("line")).groupBy("host", "line")
                   .agg(F.count("*").alias("n")).where(F.col("n") > max_share * more_pages), "line-counts")
    totals = counts.where("line is null").select("host", F.col("n").alias("pages"))
    common = counts.where("line is not null").join(totals, "host").where(F.col("n") > max_share * (F.col("pages") + more_pages))
    return common.groupBy("host").agg(F.collect_set("line").alias("codes"))


def drop_boilerplate(documents: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                     more_pages: int = MORE_PAGES) -> DataFrame:
    """All documents in their columns, their ``text`` without their host's boilerplate lines.

    A line is boilerplate if over ``max_share`` of its host's pages contain it, with ``more_pages``
    added to their number; lines are compared without surrounding white space. Blank lines stay. Documents
    without a host form one group; null texts stay null; repeated rows stay; a text of
    boilerplate alone becomes empty; an empty table gives an empty result.
    """
    # The stored lines are small, so Spark sends them to every task if their size allows and
    # else joins by host; the salt then spreads a large host over several tasks.
    common = store(boilerplate_lines(documents, host, max_share, more_pages), "boilerplate")
    common = (common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
              .select(F.struct("host", "salt").alias("site"), "codes"))
    site = F.struct(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    # The input's columns travel in one struct, so that none can clash with a name used here.
    rows = documents.select(site.alias("site"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line: ~F.coalesce(F.array_contains("codes", line_code(line)), F.lit(False)))
    text = F.when(F.col("codes").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    cleaned = rows.join(common, "site", "left").select(F.col("row"), text.alias("kept"))
    columns = [F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]
    return replace_text(cleaned.select(*columns), F.col("text"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats over its pages."""
    return drop_boilerplate(read_table(spark, folder, "documents"))
