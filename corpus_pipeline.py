"""Convert raw documents to training token IDs: quality filtering, near-deduplication, source mixing and tokenization.

Each stage's output is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.jaccard_join import JaccardJoin
from scoreloom.llm.quality_rules import filter_by_policy
from scoreloom.llm.queries import PIECE_MODEL, TRAINING_MIXTURE, resolve_tokenizer_path
from scoreloom.llm.sentence_pieces import encode_pieces
from scoreloom.sources.tables import stored, table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the current quality policy."""
    return filter_by_policy(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(words=5, percent=80).keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mixture, so each appears zero, one or two times."""
    return TRAINING_MIXTURE.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs, verified by decoding, plus n-best alternatives to sample in training."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
