import pytest

from marketlens.cli import find_jobs, main
from tests.support import assert_same_rows, run_reference_sql


def test_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "top_categories",
            sample_dir,
            "--length",
            "3",
            "--save",
            str(tmp_path),
            "--format",
            "parquet",
        ]
    )
    expected = run_reference_sql(sample_dir, "top_categories").sort_by("position")[:3]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_parses_slicer_and_grouping_options(spark, sample_dir, capsys):
    options = [
        "--groupings",
        "year",
        "--measures",
        "revenue",
        "--slicers",
        '{"year": [2023]}',
    ]
    main(["dashboard_measures", sample_dir, *options])
    stdout = capsys.readouterr().out
    assert "|2023|" in stdout and "|2022|" not in stdout


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in [*find_jobs(), "rebuild", "load_csv_folder"])
