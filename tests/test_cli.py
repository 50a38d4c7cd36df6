"""The command-line runner."""

import os

from meterwise.__main__ import jobs, main


def test_lists_the_report_jobs():
    names = jobs()
    for expected in ("defaulters", "revenue_monthly", "usage_recent", "generate_bills",
                     "receivables_ageing"):
        assert expected in names


def test_runs_a_job_into_a_new_folder(spark, data_dir, tmp_path):
    out = str(tmp_path / "defaulters")
    main(["run", "defaulters", f"{data_dir}/sf0.001", "--output", out, "--format", "json"])
    assert any(f.endswith(".json") for f in os.listdir(out))
    assert spark.read.json(out).count() > 0
