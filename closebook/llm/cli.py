"""Runs the corpus operators on a folder of tables, and writes their results as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from closebook.llm import queries
from closebook.llm.corpus import CorpusFolder
from closebook.llm.model_files import load_model, save_model
from closebook.llm.quality import QualityModel, score_quality
from closebook.llm.toxicity import score_toxicity
from closebook.sources.files import Location
from closebook.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.line_dedup,
        queries.minhash_dedup,
        queries.embedding_dedup,
        queries.fingerprints,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.license_scan,
        queries.curriculum_mix,
        queries.sentencepiece_tokens,
    )
}
CLASSIFIERS = {"quality": queries.quality_model, "toxicity": queries.toxicity_model}


def run(corpus: CorpusFolder, options: argparse.Namespace) -> None:
    """Run one operator with its production settings."""
    JOBS[options.job](corpus.spark, corpus.path).write.parquet(options.output)


def fit(corpus: CorpusFolder, options: argparse.Namespace) -> None:
    """Fit a classifier to the corpus and its labels, and save it."""
    model = CLASSIFIERS[options.classifier](corpus.documents, corpus.labels)
    save_model(corpus.spark, model, options.output)


def score(corpus: CorpusFolder, options: argparse.Namespace) -> None:
    """Score every document with a saved classifier. The corpus needs no labels."""
    model = load_model(corpus.spark, options.model)
    scorer = score_quality if isinstance(model, QualityModel) else score_toxicity
    scored = scorer(corpus.documents, model)
    scored.select("doc_id", "score", "predicted").write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m closebook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    positionals = {
        run: ("job", JOBS),
        fit: ("classifier", CLASSIFIERS),
        score: ("model", None),
    }
    for action, (arg_name, choices) in positionals.items():
        subparser = subparsers.add_parser(action.__name__, help=action.__doc__)
        subparser.add_argument(arg_name, choices=choices)
        subparser.add_argument(
            "--corpus", required=True, help="the folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"closebook corpus {options.command}"
    ).getOrCreate()
    if Location(spark, options.output).exists():
        parser.error(f"{options.output} exists")
    with scratch_scope():
        options.action(CorpusFolder(spark, options.corpus), options)
