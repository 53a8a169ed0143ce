"""Tests for the shared directory and the CLI."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from sparkathlon import cli
from sparkathlon.runtime import new_scratch_path, get_shared_dir
from tests.support import write_csv_splits, read_output_csv


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_cli_options_match_job_parameters():
    options = ["--seed", "7", "--counts", '{"xml": 2}']
    args = cli.build_parser().parse_args(["synthetic-record", "in", "out", *options])
    assert (args.seed, args.total, args.counts) == (7, None, {"xml": 2})


def test_cli_runs_job(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    contacts = [
        {"contact_id": 1, "split": "valid", "deposit": 1},
        {"contact_id": 2, "split": "test"},
    ]
    cli.main(
        [
            "leaked-label",
            write_csv_splits(spark, tmp_path, "bank_contacts", contacts),
            str(tmp_path / "out"),
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"leaked_share": 1.0}
    assert read_output_csv(tmp_path / "out" / "predictions") == [
        {"contact_id": "2", "deposit": "1"}
    ]


def test_cli_runs_query(spark, tables, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["query", "correlation_matrix", tables, str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {"rows": 64}
