import pytest

import corpus_pipeline
from closebook.llm.corpus import CorpusFolder
from closebook.llm.pieces import Vocabulary, decode
from closebook.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, read_table, split_words
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    docs = CorpusFolder(spark, sample_dir).documents
    stage_outputs = {"input": docs}
    for name, stage in STAGES.items():
        docs = stage_outputs[name] = materialize(stage(spark, docs, sample_dir))
    return stage_outputs


def texts(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_all_but_last_stage_preserve_input_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_quality_filter_agrees_with_labels(results, sample_dir):
    retained_texts = texts(results["quality_classifier"])
    labels = read_table(sample_dir, "labels")
    assert sum(
        (row["doc_id"] in retained_texts) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)


def test_line_dedup_removes_lines_without_dropping_documents(results):
    before = texts(results["quality_classifier"])
    after = results["line_dedup"].collect()
    assert len(after) == len(before) and any(
        row.text != before[row.doc_id] for row in after
    )
    assert all(row.n_chars == len(row.text) for row in after)


def test_minhash_dedup_removes_duplicate_texts(results):
    before = texts(results["line_dedup"])
    after = texts(results["minhash_dedup"])
    non_blank = [text for text in after.values() if split_words(text)]
    assert len(set(non_blank)) == len(non_blank) and after.items() <= before.items()
    assert 0.8 * len(before) < len(after) < len(set(before.values()))


def test_curriculum_mix_resamples_documents_and_preserves_word_count(results):
    before, after = (
        results[name].collect() for name in ("minhash_dedup", "curriculum_mix")
    )
    assert set(after) < set(before) and len(set(after)) < len(after)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)


def test_pipeline_outputs_tokenized_curriculum_mix(spark, results, sample_dir):
    decoded = decode(corpus_pipeline.run(spark, sample_dir), Vocabulary.load())
    dfs = (decoded, results["curriculum_mix"])
    assert_same_rows(*(df.select("doc_id", "text").collect() for df in dfs))
    assert sorted(row.reading for row in decoded.collect()) == list(
        range(decoded.count())
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_classifier", 9),
        ("line_dedup", 13),
        ("minhash_dedup", 12),
        ("curriculum_mix", 10),
        ("sentencepiece", 13),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, count
):
    null_labels_df = spark.range(1).selectExpr("id AS doc_id", "int(NULL) AS quality")
    null_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    for rows, expected in ((EDGE_CASE_ROWS, count), ([], 0)):
        assert (
            len(STAGES[name](spark, documents(spark, rows), str(tmp_path)).collect())
            == expected
        )
