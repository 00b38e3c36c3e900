import pytest

from closebook.llm.cli import JOBS, main
from closebook.llm.model_files import load_model, save_model
from closebook.llm.quality import QualityModel
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("classifier", ["quality", "toxicity"])
def test_saved_classifier_scores_match_fresh_model(
    spark, sample_dir, tmp_path, classifier
):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    main(["fit", classifier, "--corpus", sample_dir, "--output", model_path])
    main(["score", model_path, "--corpus", sample_dir, "--output", scores_path])
    expected = (
        JOBS[f"{classifier}_scores"](spark, sample_dir).drop("held_out").collect()
    )
    assert {row.predicted for row in expected} == {0, 1}
    assert_same_rows(spark.read.parquet(scores_path).collect(), expected)


def test_job_writes_all_rows_and_does_not_overwrite_output(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "fingerprints")
    command = [
        "run",
        "fingerprints",
        "--corpus",
        str(tmp_path),
        "--output",
        output_path,
    ]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert spark.read.parquet(output_path).count() == len(EDGE_CASE_ROWS)


def test_untrained_model_round_trips_and_non_model_table_is_rejected(
    spark, sample_dir, tmp_path
):
    save_model(spark, QualityModel(), str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == QualityModel()
    with pytest.raises(ValueError, match="saved classifier"):
        load_model(spark, f"{sample_dir}/labels.parquet")
