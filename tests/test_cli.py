"""The command-line entry point."""

from __future__ import annotations

import os

from contrail.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "carrier_performance" in names and "quality_gate" in names and "load_flights" in names
    assert not any(n.startswith("_") for n in names)


def test_a_job_writes_its_result(spark, sf_small, tmp_path):
    out = os.path.join(str(tmp_path), "perf")
    assert main(["carrier_performance", sf_small, "--out", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert rows and {"carrier_code", "total_flights"} <= set(rows[0].asDict())


def test_quality_gate_exit_code_follows_the_checks(spark, sf_small):
    from contrail import jobs

    failed = any(r.status == "fail" for r in jobs.quality_gate(spark, sf_small).collect())
    assert main(["quality_gate", sf_small]) == (1 if failed else 0)
