"""Tests that jobs write their output atomically and that a failed pipeline resumes from checkpoints."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import cli
from tests.llm.corpus import table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_job_writes_output_and_refuses_to_overwrite(spark, sample, tmp_path):
    output_path = str(tmp_path / "new" / "verdicts")
    cli.main(["urls", sample, output_path])
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["pack", sample, output_path])
    assert exc_info.value.code == 1
    page_ids = [row.page_id for row in spark.read.parquet(output_path).collect()]
    assert sorted(page_ids) == sorted(row["page_id"] for row in table(sample, "pages"))
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["verdicts"]


def test_resumed_pipeline_skips_completed_stages(spark, sample, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, filter_docs

    even_stage = make_stage("even", "doc_id % 2 = 0")
    failing_condition = F.assert_true(F.expr("doc_id < 9")).isNull()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [even_stage, make_stage("few", failing_condition)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_with_checkpoints(spark, sample, str(tmp_path))
    assert not (tmp_path / "2_few").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [even_stage, make_stage("few", "doc_id < 9")]
    )
    result = corpus_pipeline.run_with_checkpoints(
        spark, sample, str(tmp_path)
    ).collect()
    doc_ids = {row["doc_id"] for row in table(sample, "documents")}
    assert sorted(row.doc_id for row in result) == sorted(doc_ids & {0, 2, 4, 6, 8})
    assert started_stages == ["even", "few", "few"]
