"""Tests comparing approximate queries with exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import get_expected_result
from tickscale.plans import studies


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_root, odd_market) -> str:
    return odd_market if request.param == "odd" else f"{data_root}/sf0.01"


def assert_ranks_are_close(
    actual_pdf: pd.DataFrame,
    exact_pdf,
    group_cols: list[str],
    value_col: str,
    count_col: str,
):
    groups = {
        key: group[value_col].to_numpy() for key, group in exact_pdf.groupby(group_cols)
    }
    assert len(actual_pdf) == len(groups) * actual_pdf["q"].nunique()
    for row in actual_pdf.to_dict("records"):
        group = groups[tuple(row[key] for key in group_cols)]
        assert row[count_col] == len(group) and row[value_col] in group
        assert (group < row[value_col]).mean() <= row["q"] + 0.001
        assert (group <= row[value_col]).mean() >= row["q"] - 0.001


def test_spread_quantiles_have_a_small_rank_error(spark, data_dir):
    pairs_pdf = pd.read_parquet(f"{data_dir}/currency_pairs.parquet")
    ticks_pdf = (
        get_expected_result(data_dir, "ticks_clean").to_pandas().merge(pairs_pdf)
    )
    ticks_pdf["spread_pips"] = (ticks_pdf["ask"] - ticks_pdf["bid"]) / ticks_pdf[
        "pip_size"
    ]
    ticks_pdf["day_hour"] = ticks_pdf["ts"].dt.hour
    actual_pdf = studies.spread_quantiles(spark, data_dir).toPandas()
    assert_ranks_are_close(
        actual_pdf, ticks_pdf, ["instrument", "day_hour"], "spread_pips", "tick_count"
    )
