"""Tests for listing and running the built-in jobs from the command line."""

import pytest

from tests.support import collect_rows
from tillhouse.cli import find_jobs, main


def test_lists_all_jobs_with_descriptions_and_parameters(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(job.__doc__ and name in stdout for name, job in find_jobs().items())
    assert "price_outliers [factor=5]" in stdout


def test_run_accepts_parameters_and_writes_output(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "result")
    parameters = ["--set", "cutoff=2020-12-24", "--set", "horizon_days=1"]
    main(
        [
            "run",
            "revenue_forecast",
            "--data",
            awkward_data,
            "--output",
            output_path,
            *parameters,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_path).selectExpr("string(forecast_day)").distinct()
    ) == [("2020-12-24",)]


def test_run_prints_rows_without_output_path(awkward_data, capsys):
    main(["run", "revenue_country", "--data", awkward_data])
    assert "France" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("size=3", "no parameter 'size'"), ("count=x", "like 10")],
)
def test_invalid_parameter_exits_with_error_message(
    awkward_data, assignment, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        main(
            [
                "run",
                "product_revenue_performance",
                "--data",
                awkward_data,
                "--set",
                assignment,
            ]
        )
