"""Test that broadcast and shuffle anti joins remove the same rows."""

import pytest

from shelfrank.llm.removal import anti_join
from tests.support import assert_rows_equal, get_executed_plan, settings


@pytest.mark.parametrize(("bound", "is_broadcast"), [(2, True), (1, False)])
def test_anti_join_broadcasts_keys_only_within_limit(spark, frame, bound, is_broadcast):
    df = frame(
        [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("c", 3)], "text string, key long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = anti_join(df, frame([(2,), (2,), (9,)], "key long"), "key", bound)
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == is_broadcast
    assert_rows_equal(filtered_df, [("a", 1), ("c", 3), ("c", 3)])
