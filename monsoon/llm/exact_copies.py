"""Exact duplicates of texts, compared without white space, in salted steps that split hot groups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.llm.text_columns import whole_text, without_white_space

# Reducers that share the copies of one text before the last merge.
SALTS = 16

# A preference is the length of the original text times this, plus the preference among ids.
ID_RANGE = Decimal(10**20)
TOP_ID = 2**63 - 1


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """One number that is larger for longer texts, then for smaller ids; a null id comes last.

    A decimal keeps the aggregates hash-based, where a struct would sort whole texts.
    """
    by_id = F.coalesce(F.lit(TOP_ID).cast("decimal(20,0)") - doc_id.cast("decimal(20,0)") + 1, F.lit(0))
    return (n_chars.cast("decimal(11,0)") * F.lit(ID_RANGE) + by_id).cast("decimal(38,0)")


def _preferred_id(preference: Column) -> Column:
    by_id = preference % F.lit(ID_RANGE)
    return F.when(by_id > 0, (F.lit(TOP_ID).cast("decimal(20,0)") - by_id + 1).cast("long"))


def _with_content(docs: DataFrame) -> DataFrame:
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        .withColumn("content", without_white_space(F.col("text")))
        .select(
            "doc_id",
            "content",
            F.length("text").alias("n_chars"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, group_size``: one row for each different text.

    Copies merge three times: inside each task, among the tasks of one salt, and among salts.
    Digests only route the rows; every merge compares the whole content.
    """
    salted = _with_content(docs).withColumn("salt", F.spark_partition_id() % SALTS)
    winners = salted.groupBy("text_sha256", "salt", "content").agg(
        F.max(_preference(F.col("n_chars"), F.col("doc_id"))).alias("preference"), F.count("*").alias("copies")
    )
    return (
        winners.groupBy("text_sha256", "content")
        .agg(F.max("preference").alias("preference"), F.sum("copies").alias("group_size"))
        .select("text_sha256", _preferred_id(F.col("preference")).alias("keep_id"), "group_size")
    )


def label_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row, dropped ones too.

    Texts are equal when they are identical after deleting blanks, tabs and line ends; null counts
    as empty. Of equal texts the longest original stays, then the smallest id. Of rows that repeat
    an id with an equal text, one is kept. Rows without an id are kept only when their whole group
    has none (one of them). Other columns of ``docs`` are ignored.
    """
    first = Window.partitionBy("text_sha256", "doc_id").orderBy(F.desc("n_chars"))
    members = (
        _with_content(docs)
        .select("doc_id", "text_sha256", "n_chars")
        .withColumn("repeat", F.row_number().over(first))
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return members.join(copy_groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``label_copies`` for which these are.

    Null, empty and blank texts are equal, so one of them stays. An empty table gives no rows.
    """
    columns = [F.col(f"row.`{name}`") for name in docs.columns]
    # A null id has a text of its own, so that rows meet by plain equality and are shuffled once for both steps.
    own_id = lambda c: F.coalesce(F.col(c).cast("long").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.length(whole_text()).alias("n_chars"),
        own_id("doc_id").alias("id"),
        F.sha2(without_white_space(whole_text()), 256).alias("digest"),
    )
    winners = copy_groups(docs).select(F.col("text_sha256").alias("digest"), own_id("keep_id").alias("id"))
    first = Window.partitionBy("digest", "id").orderBy(F.desc("n_chars"))
    stays = rows.join(winners, ["digest", "id"], "left_semi").withColumn("repeat", F.row_number().over(first))
    return stays.where("repeat = 1").select(*columns)
