"""The command line lists every report and writes a report's rows as Parquet."""

import os

import pytest

from outbreak_lens import __main__ as cli
from tests.conftest import sf_dir


def test_every_report_is_offered():
    names = cli.available_reports()
    assert "continent_death_pct" in names and "publish_all_reports" in names
    assert not any(n.startswith("_") for n in names)


def test_write_a_report(spark, scratch):
    out = os.path.join(scratch, "rollup")
    cli.main(["state_rollup", sf_dir("sf0.001"), "--write", out])
    back = spark.read.parquet(out)
    assert back.columns[:2] == ["state", "country"] and back.count() > 0


def test_staging_a_delivery_needs_an_output_folder(scratch):
    with pytest.raises(SystemExit):
        cli.main(["stage-csv", scratch])


def test_refresh_publishes_to_a_folder(spark, scratch):
    folder = os.path.join(scratch, "reports")
    cli.main(["refresh", sf_dir("sf0.001"), "--publish", folder, "--write", os.path.join(scratch, "summary")])
    assert spark.read.parquet(os.path.join(scratch, "summary")).where("recomputed").count() == 20
    assert spark.read.parquet(os.path.join(folder, "state_rollup")).count() > 0
