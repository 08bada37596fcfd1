"""Tests for scratch storage, Spark session helpers and the CLI."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from hashmark import cli, scratch
from hashmark.lake.tables import Lake
from hashmark.session import default_setting, run_concurrently, use_all_cores
from hashmark.sources import filesystem
from tests.samples import read_csv_folder, to_sorted_tuples


def stub_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [scratch.get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(stub_session(master, {})[0])


def test_materialize_writes_files_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        Path(scratch.get_shared_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with filesystem.temporary_folder(spark, str(tmp_path)) as folder:
        filesystem.write_text(spark, f"{folder}/note.txt", "é")
        assert filesystem.read_text(spark, f"{folder}/note.txt") == "é"
    assert filesystem.list_names(spark, str(tmp_path)) == ["precious.txt"]


def test_default_setting_respects_existing_config_and_is_unset_on_exit(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 3), default_setting(
        spark, "hashmark.example", "on"
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("hashmark.example"),
        ) == ("8", "on")
    assert spark.conf.get("hashmark.example", None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first_context = ExitStack()
    first_context.enter_context(default_setting(spark, "hashmark.example", "on"))
    with default_setting(spark, "hashmark.example", "on"):
        first_context.close()
        assert spark.conf.get("hashmark.example") == "on"
    assert spark.conf.get("hashmark.example", None) is None


def test_use_all_cores_skips_repartition_with_enough_partitions(spark):
    df = spark.range(0, 1000, 1, 4 * spark.sparkContext.defaultParallelism)
    assert use_all_cores(df) is df


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_every_job_is_listed_in_cli_help_and_readme():
    jobs = cli.find_jobs()
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert "cover_rate_by_state" in jobs
    assert [
        name for name in jobs if name not in help_text or f"- `{name}`: " not in readme
    ] == []


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    options = [
        "--position",
        "WR",
        "--season",
        "2022",
        "--save-to",
        str(tmp_path / "out"),
        "--save-as",
        "csv",
    ]
    cli.main(["export_position_weekly", "--data-dir", small_dir, *options])
    assert set(read_csv_folder(tmp_path / "out").position) == {"WR"}


def test_cli_loads_dataset(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "load",
            "pbp",
            "--data-dir",
            small_dir,
            "--lake-root",
            str(tmp_path),
            "--seasons",
            "2021",
            "2022",
        ]
    )
    assert capsys.readouterr().out == "loaded\n"
    assert Lake(spark, str(tmp_path)).bronze("pbp").seasons() == {2021, 2022}
