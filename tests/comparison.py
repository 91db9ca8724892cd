"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickscale.plans.sql import steps

TABLES = (
    *("ticks", "pricing", "overshoot_feed", "dchange_feed", "scales", "currency_pairs"),
    *("paired_overshoot_feed", "paired_dchange_feed"),
)

# Sums and logarithms may differ in the last bits between engines; all other doubles are exact.
INEXACT_COLUMNS = {
    *(
        "mean_move_pct",
        "mean_overshoot_pct",
        "overshoot_ratio",
        "mean_ticks",
        "mean_seconds",
    ),
    *("exponent", "factor", "r2", "realized_vol_pct", "mean_return_pct"),
    *(
        "gain_pct",
        "loss_pct",
        "max_drawdown_pct",
        "coastline_pct",
        "running_coastline_pct",
    ),
    *("total_surprise", "mean_surprise", "max_surprise"),
}


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn


def get_expected_result(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL. Steps shared by queries are computed once per data directory."""
    conn = _get_connection(data_dir)
    for step, sql in steps(query_name).items():
        conn.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return conn.table(query_name).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    tables = [
        actual.toArrow(),
        expected if isinstance(expected, pa.Table) else expected.toArrow(),
    ]
    actual_fields, expected_fields = (
        [(f.name, f.type) for f in table.schema] for table in tables
    )
    assert (
        actual_fields == expected_fields
    ), f"{actual_fields} instead of {expected_fields}"
    sort_keys = [
        (name, "ascending") for name in actual.columns if name not in INEXACT_COLUMNS
    ]
    actual_table, expected_table = (table.sort_by(sort_keys) for table in tables)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual.columns:
        if name in INEXACT_COLUMNS:
            matches = np.isclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                rtol=1e-9,
                atol=1e-11,
            )
        else:
            matches = (
                pc.equal(actual_table[name], expected_table[name])
                .fill_null(False)
                .to_numpy()
            )
        matches = (
            matches
            | pc.and_(
                actual_table[name].is_null(), expected_table[name].is_null()
            ).to_numpy()
        )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{actual_table.take(first_mismatch).to_pylist()} != {expected_table.take(first_mismatch).to_pylist()}"
