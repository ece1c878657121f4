"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import uuid

from bazaar.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in job_names())
    assert "headline_kpis" in out


def test_run_writes_the_result(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex}")
    assert main(["run", "headline_kpis", f"{data_dir}/sf0.001", "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 1
