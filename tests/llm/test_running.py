"""Tests for the corpus operators' CLI and their recovery from executor loss."""

import pytest

from slipgauge.llm import queries
from slipgauge.llm.__main__ import main
from slipgauge.sources.published import Outputs
from tests.support.compare import assert_tables_equal
from tests.support.failures import executors_lost


def test_cli_prints_and_publishes_result(spark, sample_source, tmp_path, capsys):
    assert (
        main(
            [
                "embedding_link_recall",
                "--source",
                sample_source,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "true_links" in capsys.readouterr().out
    (recall_row,) = (
        Outputs(spark, tmp_path).table("embedding_link_recall").read().collect()
    )
    assert recall_row.queries > 0
    assert recall_row.found_links == recall_row.true_links


def test_cli_reports_missing_env_var_without_traceback(
    spark, sample_source, monkeypatch, capsys
):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert main(["document_token_counts", "--source", sample_source]) == 1
    assert "TOKENIZER_DIR" in capsys.readouterr().err


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.language_model_scores]
)
def test_sampling_and_row_numbering_are_deterministic_after_executor_loss(
    spark, sample_source, at_scale, query
):
    expected = query(spark, sample_source).toArrow()
    with executors_lost(spark, times=3, seconds_apart=0.9):
        assert_tables_equal(query(spark, sample_source), expected)
