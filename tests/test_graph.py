"""Tests for k-core filtering and connected components against pure Python references."""

from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from random import Random

import pytest

from shelfrank.operators.graph import connected_components, filter_k_core
from shelfrank.queries import cleaning
from shelfrank.queries.tables import PROCESSED_RATINGS_SQL
from shelfrank.sources.schemas import RATINGS
from tests.support import assert_rows_equal, collect_rows, run_sql, settings


def compute_reference_components(ratings):
    neighbours = defaultdict(set)
    for user, isbn, _ in ratings:
        neighbours["user", user].add(("item", isbn))
        neighbours["item", isbn].add(("user", user))
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        yield from (
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        )


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables", "empty_tables"])
def test_rating_graph_components_match_reference(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = compute_reference_components(
        collect_rows(run_sql(PROCESSED_RATINGS_SQL, tables_dir))
    )
    assert_rows_equal(cleaning.rating_graph_components(spark, tables_dir), expected)


def test_long_chain_is_one_component_and_user_and_item_ids_do_not_collide(frame):
    ratings = [
        *(
            (str(user), str(user + offset), 0)
            for user, offset in product(range(300), (0, 1))
        ),
        ("300", "x", 0),
    ]
    assert_rows_equal(
        connected_components(frame(ratings, RATINGS)),
        compute_reference_components(ratings),
    )


@pytest.mark.parametrize("length", [5, 300])
def test_k_core_prunes_dangling_chain_in_few_iterations(spark, frame, length):
    core = [(user, isbn, 7) for user, isbn in product("ab", "01")]
    chain = [
        (f"t{index}", str(index + offset), 1)
        for index, offset in product(range(1, length + 1), (0, 1))
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_table_count = len(list(checkpoint_dir.glob("table-*")))
    assert_rows_equal(filter_k_core(frame(core + chain, RATINGS), k=2), core)
    assert len(list(checkpoint_dir.glob("table-*"))) - initial_table_count <= 6
    assert_rows_equal(filter_k_core(frame(core + chain, RATINGS), k=3), [])


@pytest.mark.parametrize("seed", range(3))
def test_k_core_matches_reference_when_edges_span_batches(spark, frame, seed):
    rng = Random(seed)
    ratings = core = {
        (str(rng.randrange(150)), str(rng.randrange(150)), 1) for _ in range(530)
    }
    for _ in ratings:
        user_degrees, item_degrees = (
            Counter(row[key_index] for row in core) for key_index in (0, 1)
        )
        core = {
            row
            for row in core
            if user_degrees[row[0]] >= 3 and item_degrees[row[1]] >= 3
        }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        assert_rows_equal(filter_k_core(frame(list(ratings), RATINGS), k=3), core)
