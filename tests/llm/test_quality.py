import pytest

from closebook.llm.corpus import CorpusFolder
from closebook.llm.quality import fit_quality, score_quality
from closebook.llm.queries import CLASSIFIER_HELD_OUT, quality_model, quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    generate_text,
    read_table,
)
from tests.support import make_df


def junk(seed):
    """Generate low-quality text that is pipe-delimited, uppercase or repetitive."""
    words = generate_text(60 + seed % 200, seed).split()
    return (" | ".join(words), " ".join(words).upper(), " ".join(words[:3] * 50))[
        seed % 3
    ]


def ids(spark, values):
    return make_df(spark, "doc_id bigint", [(value,) for value in values])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(n, generate_text(60 + n % 200, n) if n < 900 else junk(n))
        for n in range(1500)
    ]
    positive_ids = ids(spark, [*range(0, 900, 2), 0, None, 99_999])
    return fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS), positive_ids, sample_rows=800
    )


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.6, abs=0.07)


def test_classifies_unseen_documents_using_full_text(spark, model):
    good_texts = [generate_text(50 + 7 * n, 2000 + n) for n in range(60)]
    bad_texts = [
        *map(junk, range(3000, 3060)),
        f"{generate_text(300, 1)} {' '.join(map(junk, range(60)))}",
    ]
    rows = [document(1, text) for text in good_texts] + [
        document(0, text) for text in bad_texts
    ]
    scored = score_quality(documents(spark, rows), model).collect()
    assert [row.predicted for row in scored] == [row.doc_id for row in scored]


def test_handles_edge_case_rows(spark, model):
    rows = collect_and_check_passthrough(
        score_quality(documents(spark, EDGE_CASE_ROWS), model), "score", "predicted"
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(row.score == 0 for row in rows if not (row.text or "").strip())
    assert len({row.score for row in rows if row.doc_id == 907}) == 1


@pytest.mark.parametrize("rows", [[], [document(1, "some words")]])
def test_rejects_nothing_without_positive_labels(spark, rows):
    docs = documents(spark, rows)
    scored = score_quality(docs, fit_quality(docs, ids(spark, [])))
    assert scored.select("score", "predicted").collect() == [(0.5, 1)] * len(rows)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    rows = quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_model_is_independent_of_held_out_labels_and_row_order(spark, sample_dir):
    folder = CorpusFolder(spark, sample_dir)
    flip_expr = f"if({CLASSIFIER_HELD_OUT}, 1 - quality, quality) AS quality"
    docs = folder.documents.repartition(3)
    labels = folder.labels.selectExpr("doc_id", flip_expr)
    assert quality_model(docs, labels) == quality_model(folder.documents, folder.labels)
