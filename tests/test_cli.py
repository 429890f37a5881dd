"""Test the command-line interface."""

import pytest

from shopcensus import Settings
from shopcensus.cli import main
from shopcensus.sources.tables import Table
from tests.compare import assert_same_rows, run_sql_definition


def test_builds_directory_from_settings_file_and_exports_csv(
    spark, odd, tmp_path, capsys
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        '{"gap_month": "202003", "min_months": 3, "tier_bounds": [1e6, 1e7, 1e8]}'
    )
    main(
        [
            "build",
            odd,
            f"{tmp_path}/out",
            "--settings",
            str(settings_path),
            "--directory-only",
        ]
    )
    assert "besar" in capsys.readouterr().out
    expected = run_sql_definition(
        "shop_directory", odd, Settings.from_json(settings_path.read_text())
    )
    assert_same_rows(Table(spark, f"{tmp_path}/out/shop_directory").read(), expected)

    main(["export", f"{tmp_path}/out/shop_directory", f"{tmp_path}/csv"])
    assert list(tmp_path.glob("csv/umkm=besar/*.csv"))


def test_query_writes_result_of_named_query(spark, odd, tmp_path):
    main(["query", "crawl_month_coverage", odd, f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql_definition("crawl_month_coverage", odd),
    )


def test_estimate_rerun_requires_resume_flag(spark, odd, tmp_path, capsys):
    main(["estimate", odd, str(tmp_path)])
    totals = capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["estimate", odd, str(tmp_path)])
    assert "already holds monthly_rollup" in capsys.readouterr().err
    main(["estimate", odd, str(tmp_path), "--resume"])
    assert "202008" in totals
    assert capsys.readouterr().out == totals


def test_load_output_can_be_used_as_stream_source(spark, odd, tmp_path):
    main(["load", odd, f"{tmp_path}/loaded"])
    main(
        [
            "stream",
            "coverage",
            f"{tmp_path}/loaded/snapshots",
            str(tmp_path),
            "--inputs",
            odd,
        ]
    )
    coverage = Table(spark, f"{tmp_path}/coverage").read().collect()
    statuses = run_sql_definition("crawl_file_load", odd)["status"].to_pylist()
    assert sum(row.scrapes for row in coverage) == statuses.count("ok")


def test_rejects_invalid_settings_with_error_message(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"first_month": "202101"}')
    with pytest.raises(SystemExit):
        main(["build", "in", "out", "--settings", str(tmp_path / "settings.json")])
    assert "the period is reversed" in capsys.readouterr().err
