"""The command-line runner knows every job and writes a job's result."""

from __future__ import annotations

import importlib

import pytest

from ordertrail import run
from ordertrail.sources.writes import read_latest
from tests.conftest import data_dir


def test_every_listed_job_exists():
    for module, names in run.JOB_MODULES.items():
        mod = importlib.import_module(f"ordertrail.{module}")
        for name in names:
            assert callable(getattr(mod, f"{name}_job"))


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        run.find_job("no_such_job")


def test_runner_writes_result(spark, tmp_path):
    out = str(tmp_path / "out")
    run.main(["order_intake_by_month", data_dir("sf0.001"), out])
    run.main(["order_intake_by_month", data_dir("sf0.001"), out])
    want = run.find_job("order_intake_by_month")(spark, data_dir("sf0.001")).count()
    assert read_latest(spark, out).count() == want
