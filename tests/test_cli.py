"""The command line runs a job over a table folder."""

from __future__ import annotations

from jobsignal.__main__ import job_names, main

from .conftest import data_dir


def test_query_command(spark, capsys):
    assert "score_topics" in job_names()
    main(["query", "top_companies", data_dir("sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "job_postings" in out
