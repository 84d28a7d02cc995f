"""The command-line runner prints a job's rows or writes them as Parquet."""

from __future__ import annotations

import pytest

from policlinica import jobs
from policlinica.__main__ import main


def test_runner_prints_and_writes(spark, data_dir, work, capsys):
    source = str(data_dir / "sf0.001")
    main(["appointments_by_status", source, "--show", "2"])
    assert "cantidad" in capsys.readouterr().out
    main(["appointments_by_status", source, "--output", f"{work}/out"])
    assert spark.read.parquet(f"{work}/out").count() == jobs.appointments_by_status(spark, source).count()


def test_runner_rejects_unknown_jobs(data_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", str(data_dir / "sf0.001")])
