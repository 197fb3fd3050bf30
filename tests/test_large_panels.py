"""A fill plan grows with the ticker count, so it must not be broadcast even if its files are small."""

import pytest

from marketpanel.operators import joins
from marketpanel.plans.audit.jobs import macro_fill_audit
from marketpanel.plans.universe.steps import liquidity_join, sector_override
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "n_rows, join",
    [(10, "BroadcastHashJoin"), (11, "ShuffledHashJoin"), (41, "SortMergeJoin")],
)
def test_join_strategy_bounds_per_task_hash_table_size(
    spark, monkeypatch, n_rows, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(10**9).join(
        joins.shuffle_if_large(spark.range(n_rows)), "id"
    )
    assert join in get_query_plan(joined_df)
