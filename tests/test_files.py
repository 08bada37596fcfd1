import csv
import io
import json
import random
import zipfile
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.columns import (
    MissingColumnsError,
    empty_to_null,
    create_local_dataframe,
)
from hashmark.sources import foreign
from hashmark.sources.formats import (
    FILE_FORMATS,
    UnsupportedFormatError,
    read_files,
    write_files,
)
from hashmark.sources.landing import read_delivery
from tests.comparing import assert_same_rows
from tests.samples import session_settings, table, to_sorted_tuples

# Synthetic strings that break naive CSV readers and writers.
EDGE_CASE_STRINGS = [
    *",\"\\\n\r\t #'\x00a",
    '""',
    '\\"',
    "\r\n",
    "null",
    "NaN",
    "\\N",
    "é😀",
]


@pytest.fixture(scope="module")
def awkward_rows(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "x" * 50_000,
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices(EDGE_CASE_STRINGS, k=5)) for _ in range(300)),
    ]
    rows = [
        (
            text,
            2020 + n % 2,
            2**62 + n,
            0.1 + n,
            1e-7 * n,
            date(1999, 1, 2),
            datetime(2022, 3, 4, 5, 6, 7, n),
            text,
        )
        for n, text in enumerate(texts)
    ]
    schema = "first string, season int, id bigint, d double, f float, day date, at timestamp_ntz, last string"
    return create_local_dataframe(spark, [*rows, (None, 2020, *[None] * 6)], schema)


@pytest.mark.parametrize("partition_by", [None, "season"])
@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_round_trip_is_lossless(
    spark, tmp_path, awkward_rows, file_format, partition_by
):
    path = str(tmp_path / "a folder")
    write_files(awkward_rows, path, file_format, *filter(None, [partition_by]))
    expected_df = (
        empty_to_null(awkward_rows) if file_format in ("csv", "zip") else awkward_rows
    )
    assert_same_rows(
        read_files(spark, path, file_format, awkward_rows.schema),
        expected_df,
        tolerance=0,
    )


def parse_csv_column(text, column):
    return [row[column] for row in csv.DictReader(io.StringIO(text, newline=""))]


def test_csv_and_zip_outputs_are_readable_without_spark(tmp_path, awkward_rows):
    expected = sorted(row.last or "" for row in awkward_rows.collect())
    for file_format in ("csv", "zip"):
        write_files(awkward_rows, str(tmp_path / file_format), file_format)
    csv_contents = [file.read_bytes() for file in tmp_path.glob("csv/*.csv")]
    zip_contents = []
    for file in tmp_path.glob("zip/*.zip"):
        with zipfile.ZipFile(file) as archive:
            (member,) = archive.infolist()
            assert (
                member.filename.endswith(".csv")
                and member.compress_type == zipfile.ZIP_DEFLATED
            )
            zip_contents.append(archive.read(member))
    for contents in (csv_contents, zip_contents):
        assert (
            sorted(
                cell
                for content in contents
                for cell in parse_csv_column(content.decode(), "last")
            )
            == expected
        )


def test_json_output_includes_null_fields(spark, tmp_path):
    write_files(
        create_local_dataframe(spark, [(1, None)], "a int, b string"),
        str(tmp_path / "out"),
        "json",
    )
    assert json.loads(
        "".join(file.read_text() for file in tmp_path.glob("out/*.json"))
    ) == {"a": 1, "b": None}


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_does_not_overwrite_existing_files(spark, tmp_path, file_format):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises((AnalysisException, FileExistsError)):
        write_files(spark.range(1), str(tmp_path), file_format)
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(UnsupportedFormatError):
        write_files(spark.range(1), str(tmp_path / "out"), "xml")


def test_task_retry_does_not_duplicate_rows_in_zip_output(spark, tmp_path):
    def fail_once_midway(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")
            yield batch

    df = spark.range(0, 1000, 1, 2)
    path = str(tmp_path / "out")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        write_files(df.mapInArrow(fail_once_midway, df.schema), path, "zip")
    assert_same_rows(read_files(spark, path, "zip", df.schema), df)


def test_reads_projection_sheet_columns_by_header(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}Position,Notes,Player,My Proj,Projected Fantasy Points",
        'QB,x,"Doe, ""Jo"" ", 12.5 ,301.25',
        '#N/A,x,"Two\nLines",about 9,#N/A',
        ',x,Zoë,#N/A,""',
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    headers = ["Player", "Position", "My Proj", "Projected Fantasy Points"]
    assert to_sorted_tuples(
        foreign.read_projection_sheet(spark, str(tmp_path), headers)
    ) == [
        ('Doe, "Jo" ', "QB", 12.5, 301.25, 1),
        ("Two\nLines", None, None, None, 2),
        ("Zoë", None, None, None, 3),
    ]
    with pytest.raises(MissingColumnsError, match="Line, Site Proj"):
        foreign.read_projection_sheet(spark, str(tmp_path))


LEGACY_LAYOUTS = {
    foreign.read_indexed_csv: ",note,play_id,epa,down\n0,a,9007199254740993.0,0.1,{down}\n1,,7,0.2,\n",
    foreign.read_json: '[{{"play_id": 9007199254740993.0, "down": {down}, "note": "a"}},\n{{"play_id": 7}}]',
}


@pytest.mark.parametrize("read", LEGACY_LAYOUTS)
def test_legacy_readers_preserve_integer_precision_and_reject_fractions(
    spark, tmp_path, read
):
    schema = StructType.fromDDL("play_id bigint, down int, note string")
    for down in ("3.0", "3.5"):
        (tmp_path / down).write_text(LEGACY_LAYOUTS[read].format(down=down))
    df = read(spark, str(tmp_path / "3.0"), schema)
    assert df.dtypes == [("play_id", "bigint"), ("down", "int"), ("note", "string")]
    assert to_sorted_tuples(df) == [(7, None, None), (2**53 + 1, 3, "a")]
    with pytest.raises(Exception, match="down holds a number that is no int"):
        read(spark, str(tmp_path / "3.5"), schema).collect()


def test_skips_columns_with_blank_headers(spark, tmp_path):
    for name, text in {
        "sheet/1.csv": "a,,\n1,,\n",
        "indexed/1.csv": ",a\n0,1\n",
        "indexed/2.csv": ",a\n0,2\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    schema = StructType.fromDDL("a int")
    assert to_sorted_tuples(
        foreign.read_csv_by_header(spark, str(tmp_path / "sheet"), schema)
    ) == [(1,)]
    assert to_sorted_tuples(
        foreign.read_csv_by_header(spark, str(tmp_path / "indexed"), schema)
    ) == [(1,), (2,)]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        foreign.read_csv_by_header(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


def test_read_delivery_keeps_extra_columns_and_requires_declared_columns(
    spark, tmp_path
):
    totals_df = table(
        spark, "win_totals", [{"season": 2021, "line": float("nan")}, {"season": 2022}]
    )
    totals_df.withColumn("book", F.lit("b")).write.parquet(
        str(tmp_path / "wide/win_totals.parquet")
    )
    totals_df.drop("line").write.parquet(str(tmp_path / "narrow/win_totals.parquet"))
    totals_df.select("season").write.parquet(str(tmp_path / "officials.parquet"))
    assert to_sorted_tuples(
        read_delivery(spark, str(tmp_path / "wide"), "win_totals", [2021]),
        "line",
        "book",
    ) == [(None, "b")]
    assert to_sorted_tuples(
        read_delivery(spark, str(tmp_path), "officials", [2022])
    ) == [(2022,)]
    with pytest.raises(MissingColumnsError, match="line"):
        read_delivery(spark, str(tmp_path / "narrow"), "win_totals")
