"""The command-line runner."""

import pytest

from rxflow.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "top_products_by_region" in listed and "refresh_all_layers" in listed


def test_run_writes_a_new_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "chapters")
    assert main(["run", "most_common_chapters", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "chapter"]
    assert written.count() > 0


def test_warehouse_is_refused_by_jobs_that_store_nothing(small_dir):
    with pytest.raises(SystemExit):
        main(["run", "most_common_chapters", small_dir, "--warehouse", "anywhere"])
