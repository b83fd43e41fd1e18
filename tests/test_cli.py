"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.ml.classifiers import Boosting, Ridge

pytestmark = pytest.mark.usefixtures("spark")


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(
        cli.find_jobs()
    )


def test_job_result_is_printed_or_saved(tiny_dir, tmp_path, capsys):
    cli.main(["class_balance", "--data", tiny_dir])
    assert "balanced_weight" in capsys.readouterr().out
    cli.main(
        [
            "income_box_statistics",
            "--data",
            tiny_dir,
            "--out",
            str(tmp_path),
            "--save",
            str(tmp_path),
        ]
    )
    assert len(pq.read_table(tmp_path / "income_box_statistics")) == 1
    assert (tmp_path / "income_outliers").is_dir()


def test_single_stage_requires_completed_upstream_stage(tiny_dir, tmp_path, capsys):
    command = ["stages", "--data", tiny_dir, "--out", str(tmp_path), "--only"]
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "clean"])
    assert (
        exc_info.value.code == 1
        and "stage collect, which is not finished" in capsys.readouterr().err
    )

    cli.main([*command, "collect"])
    assert json.loads(capsys.readouterr().out)["collect"]["columns"] == 32
    cli.main([*command, "clean"])
    assert (tmp_path / "cleaned" / "_SUCCESS").exists()
