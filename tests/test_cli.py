"""The command line runs the refresh and named reports."""

from medstrata.__main__ import main
from tests.conftest import scale_dir


def test_refresh_exits_with_failure_on_failing_checks(spark, capsys):
    assert main(["refresh", scale_dir("sf0.001")]) == 1
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines[-3:]] == ["sources", "unique", "not_null"]


def test_report_prints_a_named_report(spark, capsys):
    assert main(["report", "heavy_patients", scale_dir("sf0.001")]) == 0
    assert "P0000000001" in capsys.readouterr().out


def test_usage_without_arguments(capsys):
    assert main([]) == 2
    assert "refresh" in capsys.readouterr().out
