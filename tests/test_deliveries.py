"""All deliveries in this file, including the malformed ones, are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hashmark.lake.tables import Lake
from hashmark.plans.lake import load_mixed_deliveries
from tests.samples import get_file_mtimes, to_sorted_tuples

TEXT_FILES = {
    "indexed.csv": ',game_id,play_id,season,play_desc\n0,a,68.0,2018," two\nlines, ""é"" "\n',
    "plain.csv": "game_id,play_id,season,play_desc\nb,1,2018,\n",
    "lines.json": '{"game_id": "c", "play_id": 2, "season": 2019, "drive": "first"}\n',
    "array.json": ' [{"game_id": "d", "play_id": 3.0, "season": 2020, "epa": 0.5}]',
    "keyless.csv": "game_id,season\nz,2018\n",
    "notes.txt": "not a table",
}


def write_and_load_deliveries(spark, folder, files, lake_root):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text)
    return load_mixed_deliveries(spark, str(folder), lake_root=lake_root)


@pytest.fixture
def lake(spark, tmp_path):
    (tmp_path / "first").mkdir()
    arrow_table = pa.table(
        {
            "game_id": ["e"],
            "play_id": [4.0],
            "season": [2021],
            "epa": [float("nan")],
            "drive": [7],
        }
    )
    pq.write_table(arrow_table, tmp_path / "first" / "typed.parquet")
    write_and_load_deliveries(
        spark, tmp_path / "first", TEXT_FILES, str(tmp_path / "lake")
    )
    return Lake(spark, str(tmp_path / "lake"))


def test_merges_schemas_across_formats_and_reports_rejected_files(lake):
    assert to_sorted_tuples(
        lake.bronze("pbp").read(),
        "game_id",
        "play_id",
        "play_desc",
        "epa",
        "drive",
        "source_format",
    ) == [
        ("a", 68, ' two\nlines, "é" ', None, None, "csv"),
        ("b", 1, None, None, None, "csv"),
        ("c", 2, None, None, "first", "json_lines"),
        ("d", 3, None, 0.5, None, "json_array"),
        ("e", 4, None, None, "7", "parquet"),
    ]
    rejected = to_sorted_tuples(
        lake.audit("deliveries").read().filter("outcome = 'rejected'"),
        "delivery",
        "missing_columns",
    )
    assert [
        (path.rpartition("/")[2], missing_columns) for path, missing_columns in rejected
    ] == [
        ("keyless.csv", ["play_id"]),
        ("notes.txt", ["game_id", "play_id", "season"]),
    ]


def test_incremental_load_overwrites_only_delivered_seasons_and_preserves_types(
    spark, lake, tmp_path
):
    other_season_mtimes = get_file_mtimes(f"{lake.root}/bronze/pbp/season=2020")
    stored_df = write_and_load_deliveries(
        spark,
        tmp_path / "second",
        {"new.csv": "epa,season,play_id,game_id\n1.5,2018,9,f\n"},
        lake.root,
    )
    assert to_sorted_tuples(stored_df, "game_id", "epa") == [
        ("c", None),
        ("d", 0.5),
        ("e", None),
        ("f", 1.5),
    ]
    assert (
        other_season_mtimes
        and get_file_mtimes(f"{lake.root}/bronze/pbp/season=2020")
        == other_season_mtimes
    )


def test_raises_on_null_season_or_missing_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="without a season"):
        write_and_load_deliveries(
            spark, tmp_path, {"plays.csv": "game_id,play_id,season\na,1,\n"}, None
        )
    with pytest.raises(FileNotFoundError):
        load_mixed_deliveries(spark, str(tmp_path / "absent"))
