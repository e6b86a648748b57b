"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, samples by source and packs
the result. Each stage writes to the shared checkpoint directory, and the next stage reads from it.

Every stage handles nulls in any column, text of any length, duplicate rows and empty input. All but
the last return retained rows unchanged, including any extra columns regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmill.llm.exact_dedup import drop_exact_duplicates
from playmill.llm.frames import store
from playmill.llm.mixing import mix_documents
from playmill.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from playmill.llm.queries import (
    SOURCE_MIX,
    build_packing_manifest,
    read,
    train_toxicity_model,
)
from playmill.llm.toxicity import drop_toxic
from playmill.runtime import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per cluster and all rows with no words."""
    return drop_near_duplicates(docs, SimilaritySettings(words=5, similarity=0.8))


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its id, to match the target source mix."""
    return mix_documents(docs, SOURCE_MIX)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences, including duplicate and empty rows."""
    return build_packing_manifest(docs)


pack_documents = [
    ("toxicity", without_toxic),
    ("exact_dedup", filter_toxic_documents),
    ("minhash_near_dedup", deduplicate_exact),
    ("source_mix", deduplicate_near),
    ("best_fit_packing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in pack_documents:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "input", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
