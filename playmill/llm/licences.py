"""Detect licences by matching digests of canonicalized text, entirely in Spark SQL.

Canonicalization lowercases the text, normalizes spelling variants, and strips punctuation,
whitespace, list numbers and copyright lines. A whole document, paragraph or line must equal a
reference text, so passing mentions and modified licences do not match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmill.functions.columns import pushdown_barrier
from playmill.llm.frames import doc_id, sha256, store, text_or_empty
from playmill.llm.licence_texts import EQUIVALENT_SPELLINGS, iter_known_texts
from playmill.operators.lookup import Dimension, attach
from playmill.runtime import create_summary_df
from playmill.schemas import build_schema

_MARGIN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4})[^\n]*+"
    rf"(?:\n{_MARGIN}all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h)"
_LINE_NOISE = rf"\n{_MARGIN}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_PUNCTUATION = r"[^\p{L}\p{N}\n]+"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in reference texts (licence, text). Union with other rows to extend them."""
    rows = ({"licence": licence, "text": text} for licence, text in iter_known_texts())
    return create_summary_df(
        spark, rows, build_schema(licence=StringType(), text=StringType())
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read reference texts (licence, text) from an SPDX-style directory with one file per licence.

    The licence name is the file name without the ``.txt`` extension.
    """
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(directory, wholetext=True)
        .select(name, "value")
        .toDF("licence", "text")
    )


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize ``text``, preserving line breaks."""
    text = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), _LINE_NOISE, "\n")
    text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return F.regexp_replace(text, _PUNCTUATION, "")


def scan_licences(docs: DataFrame, reference_df: DataFrame | None = None) -> DataFrame:
    """Match rows (doc_id, text) against ``reference_df``, which defaults to the built-in texts.

    Returns per row: doc_id, ``licences`` (sorted matches for the document or any of its paragraphs
    or lines), ``licence`` (the first match, or null), ``is_licence_text`` (whether the whole
    document matches) and ``canonical_sha256`` (the digest of the canonicalized document).

    Null text is treated as empty, and text that is empty after canonicalization never matches. Long
    text is never truncated. A text listed under several licences matches all of them. Duplicate
    rows and null ids are preserved. Other columns are ignored.
    """
    reference_df = (
        known_licences(docs.sparkSession) if reference_df is None else reference_df
    )
    digests = reference_df.select(
        "licence", _digest(canonicalize_lines(text_or_empty())).alias("digest")
    )
    digests = store(digests.distinct()).filter(F.col("digest") != _digest(F.lit("")))

    canonical_df = docs.select(
        pushdown_barrier(doc_id(), canonicalize_lines(text_or_empty()).alias("lines"))
    )
    canonical_df = canonical_df.withColumn("whole", _digest(F.col("lines")))
    paragraphs = F.when(F.contains("lines", F.lit("\n\n")), F.split("lines", "\n\n"))
    parts = F.concat(
        F.array(F.lit("")), F.split("lines", "\n"), F.coalesce(paragraphs, F.array())
    )
    segments = canonical_df.select(
        "doc_id", "whole", F.posexplode(parts).alias("place", "part")
    )
    is_full_text = F.col("place") == 0
    digest = F.when(is_full_text, F.col("whole")).otherwise(_digest(F.col("part")))
    segments = segments.select("doc_id", "whole", "place", digest.alias("digest"))

    is_match = F.isnotnull("licence")
    matches = attach(segments, Dimension.measured(digests, "digest")).filter(
        is_full_text | is_match
    )
    # The join emits each full-text segment once per matching licence, or once if it has no match.
    num_full_matches = F.size(F.collect_set(F.when(is_full_text, F.col("licence"))))
    matches = matches.groupBy("doc_id", "whole").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        (num_full_matches > 0).alias("is_licence_text"),
        (F.count_if(is_full_text) / F.greatest(num_full_matches, F.lit(1)))
        .cast("bigint")
        .alias("rows"),
    )
    return matches.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "licences",
        F.get("licences", 0).alias("licence"),
        "is_licence_text",
        F.lower(F.hex("whole")).alias("canonical_sha256"),
    )


def _digest(lines: Column) -> Column:
    return sha256(F.replace(lines, F.lit("\n")))
