import json

import pytest

from tabcycle import cli
from tabcycle.plans.penguins.sql import COMPLETE_PENGUINS
from tabcycle.plans.serving.sql import REQUEST_SUMMARY
from tabcycle.session import STREAM_SETTINGS
from tests.support import assert_same_rows, column, run_sql


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in [*cli.JOBS, *cli.STREAMS])


def test_report_command_writes_all_rows(spark, small, tmp_path):
    cli.main(["report", "request_summary", small, str(tmp_path / "summary")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "summary")), run_sql(REQUEST_SUMMARY, small)
    )


def test_stream_deduplicates_across_runs_and_show_prints_table(
    spark, workspace, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    for arrival_no, body in enumerate(["first body", "second body"]):
        request = {"arrival_no": arrival_no, "request_id": "made up", "body": body}
        (tmp_path / "inbox" / f"{arrival_no}.json").write_text(json.dumps(request))
        cli.main(
            [
                "stream-requests-dedup",
                str(tmp_path / "inbox"),
                workspace.root,
                "--format",
                "json",
            ]
        )
    for setting in STREAM_SETTINGS:
        spark.conf.unset(setting)
    cli.main(["show", workspace.root, "first_requests"])
    stdout = capsys.readouterr().out
    assert "first body" in stdout and "second body" not in stdout


def test_trains_and_serves_incremental_vocabulary_model(small, workspace, capsys):
    cli.main(["plots-train-growing", f"{small}/cover_replies.parquet", workspace.root])
    cli.main(["plots-score", f"{small}/predict_requests.parquet", workspace.root])
    assert (
        "success" in capsys.readouterr().out and workspace.table("vocabulary").exists()
    )
