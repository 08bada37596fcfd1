"""Helpers for comparing job output with reference SQL results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    exact, rounded = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(column.type):
            rounded[name] = pa.array(
                np.round(column.to_numpy().astype("float64"), 6) + 0.0
            )
        elif pa.types.is_list(column.type):
            exact[name] = pa.array(map(str, column.to_pylist()), pa.string())
        else:
            exact[name] = column
    sort_keys = pa.table(exact | rounded | {"_index": np.arange(len(table))})
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "_index"
        ]
    )


def _types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_same_rows(
    result: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (result, reference)
    )
    assert _types(actual) == _types(expected)
    assert len(actual) == len(expected)
    actual = _sorted(actual)
    expected = _sorted(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), f"values differ in {name}"


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    is_positive = np.asarray(labels) == 1
    values = np.asarray(scores)
    negatives = values[~is_positive]
    return float(
        np.mean(
            [
                (np.sign(score - negatives).mean() + 1) / 2
                for score in values[is_positive]
            ]
        )
    )
