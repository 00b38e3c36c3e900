"""Corpus operators configured with production settings, run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from closebook.llm.corpus import CorpusFolder, in_fold
from closebook.llm.cross_polytope import mark_near_duplicate_vectors
from closebook.llm.curriculum import plan_mix, assign_schedules_round_robin, with_size
from closebook.llm.language_model import score_language
from closebook.llm.licenses import scan_licenses
from closebook.llm.line_dedup import drop_boilerplate
from closebook.llm.minhash import MinHash, mark_near_duplicates
from closebook.llm.pieces import Vocabulary, encode
from closebook.llm.quality import QualityModel, fit_quality, score_quality
from closebook.llm.spotsigs import fingerprint
from closebook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from closebook.operators.ranking import sort_with_ties
from closebook.sources.scratch import materialize

# Folds held out from training for model evaluation.
CLASSIFIER_HELD_OUT = in_fold(0, 5)
LANGUAGE_HELD_OUT = in_fold(2, 7)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and count the removals per document."""
    cleaned = drop_boilerplate(CorpusFolder(spark, data_dir).documents)
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a 5:2:1 source mix, ordered by first position."""
    docs = CorpusFolder(spark, data_dir).documents
    doc_sizes = materialize(with_size(docs).select("doc_id", "source", "size"))
    plan = plan_mix(doc_sizes, assign_schedules_round_robin(doc_sizes))
    ordered = sort_with_ties(plan, get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licenses per document: name-only (base) matches and all labels, notices included."""
    scanned = scan_licenses(
        CorpusFolder(spark, data_dir).documents.select("doc_id", "text")
    )
    return scanned.selectExpr(
        "*", "filter(matches, found -> found.is_name) AS names"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's signatures and fingerprint, the input to ``match_fingerprints``."""
    fingerprinted = fingerprint(CorpusFolder(spark, data_dir).documents)
    return fingerprinted.select("doc_id", "signatures", "fingerprint")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    marked = mark_near_duplicate_vectors(CorpusFolder(spark, data_dir).embeddings)
    return marked.select("vec_id", "n_links", "component_id", "kept")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = CorpusFolder(spark, data_dir).documents
    marked = mark_near_duplicates(docs, MinHash(shingle_words=3, percent=85))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    encoded = encode(
        CorpusFolder(spark, data_dir).documents, Vocabulary.load(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained only on positive and unlabelled examples."""
    folder = CorpusFolder(spark, data_dir)
    model = quality_model(folder.documents, folder.labels)
    return _select_predictions(score_quality(folder.documents, model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its highest-scoring windows."""
    folder = CorpusFolder(spark, data_dir)
    model = toxicity_model(folder.documents, folder.labels)
    return _select_predictions(score_toxicity(folder.documents, model))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scored = score_language(
        CorpusFolder(spark, data_dir).documents, f"NOT {LANGUAGE_HELD_OUT}"
    )
    return scored.selectExpr(
        "doc_id", "NOT is_training AS held_out", *scored.columns[2:]
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the training split, using documents labelled good as positives."""
    return fit_quality(
        docs.filter(f"NOT {CLASSIFIER_HELD_OUT}"), labels.filter("quality = 1")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in the training split."""
    return fit_toxicity(docs, labels.filter(f"NOT {CLASSIFIER_HELD_OUT}"))


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "doc_id", f"{CLASSIFIER_HELD_OUT} AS held_out", "score", "predicted"
    )
