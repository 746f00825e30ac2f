"""End-to-end CLI tests, from importing source files to saving a result."""

import pytest

from skyledger import cli
from skyledger.plans.catalog import JOBS
from tests.made_up import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_import_then_run_with_job_option(spark, download, tmp_path):
    tables_dir = f"{tmp_path}/tables"
    result_dir = f"{tmp_path}/result"
    cli.main(["import", str(download), tables_dir])
    cli.main(
        ["run", "stations_by_year", tables_dir, "--year", "2011", "--save", result_dir]
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir).select("station_id")) == [
        ("NZ000000001",)
    ]


def test_prints_result_without_save_option(download, capsys):
    cli.main(["profile", str(download)])
    assert "daily/2010.csv.gz" in capsys.readouterr().out


def test_unknown_job_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "tables"])
    assert "invalid choice" in capsys.readouterr().err
