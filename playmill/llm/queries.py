"""Table-level queries for the corpus operators. Each takes a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.llm.compression_model import ToxicityModel
from playmill.llm.embedding_dedup import link_embeddings
from playmill.llm.exact_dedup import ExactDeduplicator
from playmill.llm.frames import doc_id
from playmill.llm.language_model import score_documents
from playmill.llm.licences import scan_licences
from playmill.llm.mixing import MixSettings, cycling_weights, plan_mix
from playmill.llm.near_dedup import SimilaritySettings, find_near_duplicates
from playmill.llm.packing import tokenize_and_split, pack_pieces
from playmill.llm.substring_dedup import remove_repeated_substrings
from playmill.llm.toxicity import toxicity_probability, train_toxicity
from playmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SOURCE_MIX = MixSettings(cycling_weights(3, 1, 2), share=1.5, max_repeats=2)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.93."""
    return link_embeddings(read(spark, data_dir, "embeddings"), cosine=0.93)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    decisions = ExactDeduplicator(spark, _path(data_dir, "documents")).start().wait()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    return score_documents(
        read(spark, data_dir, "documents"), _is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return build_packing_manifest(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise the result per document."""
    return remove_repeated_substrings(
        read(spark, data_dir, "documents"), window=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    score = toxicity_probability(spark, train_toxicity_model(spark, data_dir)).alias(
        "score"
    )
    held_out = _is_held_out(TOXICITY_FOLDS).alias("held_out")
    scored = read(spark, data_dir, "documents").select(doc_id(), held_out, score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document, a paragraph or a line."""
    return scan_licences(read(spark, data_dir, "documents"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), SimilaritySettings(words=3, similarity=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read(spark, data_dir, "documents"), SOURCE_MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(_path(folder, table))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``folder``, holding out 20%."""
    labels = read(spark, folder, "labels").filter(~_is_held_out(TOXICITY_FOLDS))
    return train_toxicity(read(spark, folder, "documents"), labels)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning a checksum per piece instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_and_split(
        docs, path, END_ID, SEQUENCE_TOKENS, by_word=True, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, by CRC32 of the id. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
