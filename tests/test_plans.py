"""Test every plan on sample, edge-case and empty tables against its reference SQL in DuckDB.

Results of plans with no SQL equivalent are checked in their own modules' tests.
"""

import inspect

import pytest

from orderflow.plans.catalogue import all_plans, list_plans_with_sql
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    settings,
    started_together,
)

SETTINGS_BY_DATA = {
    "sample_dir": {},
    "awkward_dir": CLUSTER_LIKE_SETTINGS,
    "empty_dir": {},
}
NEVER_EMPTY = {"archive_on_size_limit", "reclaim_purged_space"}
# Physical plan nodes that compare every pair of rows or run Python code outside the JVM.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(df):
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in physical_plan]
    return df


@pytest.fixture(scope="module")
def steps_are_checked(spark):
    """Check the physical plan of every checkpoint and write, since the final plan omits them."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable(df)))
        )
        yield


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def checks(request, spark, steps_are_checked):
    data_dir = request.getfixturevalue(request.param)

    def check_plan(name):
        result_df = all_plans()[name](spark, data_dir)
        if name in list_plans_with_sql():
            assert_matches_sql(result_df, name, data_dir)
        else:
            expect_rows = request.param != "empty_dir" or name in NEVER_EMPTY
            assert bool(result_df.collect()) == expect_rows
        assert_scalable(result_df)

    with settings(spark, SETTINGS_BY_DATA[request.param]):
        with started_together(request, "name", check_plan) as outcomes:
            yield outcomes


def test_every_reference_query_has_a_plan():
    assert set(list_plans_with_sql()) <= set(all_plans())


def test_every_plan_has_a_docstring():
    assert not [name for name, plan in all_plans().items() if not inspect.getdoc(plan)]
