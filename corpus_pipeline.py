"""Turn raw documents into training tokens: filter, clean, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus directory. Every stage but the last returns the documents table's columns
and drops any others. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from closebook.llm.corpus import CorpusFolder
from closebook.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
    with_reading_number,
    with_size,
)
from closebook.llm.line_dedup import drop_boilerplate
from closebook.llm.minhash import drop_near_duplicates
from closebook.llm.pieces import Vocabulary, encode
from closebook.llm.quality import score_quality
from closebook.llm.queries import quality_model
from closebook.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, dropping any with null text or no words."""
    model = quality_model(docs, CorpusFolder(spark, sf_dir).labels)
    return score_quality(docs, model).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No rows are dropped."""
    cleaned = drop_boilerplate(docs)
    return cleaned.selectExpr(
        *DOCUMENT_COLUMNS[:-1], "bigint(char_length(text)) AS n_chars"
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near-duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, in training order. Drop documents with no words."""
    plan = plan_mix(
        with_size(docs),
        assign_schedules_round_robin(docs),
        shuffle_by=("doc_id", "text"),
    )
    return training_order(plan).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training positions and token IDs (null for null text), with a round-trip check."""
    encoded = encode(with_reading_number(docs), Vocabulary.load(), verify=True)
    return encoded.select(
        "doc_id", "source", "reading", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_dedup", remove_near_copies),
    ("curriculum_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as the next stage's input."""
    docs = CorpusFolder(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
