import os

import pytest

from loadwright.__main__ import main
from loadwright.jobs import JOBS
from loadwright.operators.gates import GateFailed


def test_every_job_is_a_callable_of_session_and_folder():
    assert len(JOBS) >= 69 and all(callable(f) for f in JOBS.values())


def test_cli_writes_a_job_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["nps_daily_breakdown", sf001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns[0] == "date" and got.count() > 0


def test_a_failed_gate_fails_the_job(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(GateFailed) as failure:
        main(["nps_daily_checked", sf001, "--out", out])
    assert failure.value.result.minimum == 150_000 > failure.value.result.observed
    assert not os.path.exists(out)
