"""The command-line runner."""

from __future__ import annotations

import tempfile

from starloom.__main__ import JOBS, main


def test_list_and_run_one_job(spark, tiny_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fact_songplays" in listed and set(listed) == set(JOBS)
    out = tempfile.mkdtemp(prefix="starloom-cli-") + "/by_state"
    assert main(["race_count_by_state", "--tables", tiny_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
