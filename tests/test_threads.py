"""Tests for resolving the root story of each reply chain."""

import random

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import make_raw_df
from threadlake.operators.threads import find_roots


def collect_roots(parents, story_ids):
    comments_df = make_raw_df(
        "comments", [{"id": id_, "parent": parent} for id_, parent in parents.items()]
    )
    return collect_sorted_rows(
        find_roots(
            comments_df, make_raw_df("stories", [{"id": id_} for id_ in story_ids])
        )
    )


def reference_roots(parents, story_ids):
    """Yield the expected (comment id, root id, depth) by following parent links one at a time."""
    for comment_id in sorted(parents):
        visited, current_id = set(), comment_id
        while current_id in parents and current_id not in visited:
            visited.add(current_id)
            current_id = parents[current_id]
            if current_id in story_ids:
                yield comment_id, current_id, len(visited)
                break


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_find_roots_matches_reference_implementation(setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(11)
    parents = {
        id_: id_ - rng.choice([1, 1, 2, 3, 7, 0, -1] + [1] * 20)
        for id_ in range(1, 900)
    }
    parents |= {id_: rng.choice([None, 5_000]) for id_ in range(50, 900, 97)}
    story_ids = {0, *range(40, 900, 80)}
    expected = list(reference_roots(parents, story_ids))
    assert 16 < max(depth for *_, depth in expected) and len(expected) < len(parents)
    assert collect_roots(parents, story_ids) == expected


@pytest.mark.parametrize("length", [1, 8, 5_000])
def test_find_roots_resolves_any_depth_and_excludes_cycles(length):
    chain = {id_: id_ - 1 for id_ in range(1, length + 1)}
    cycle = {-id_: -(id_ % 777 + 1) for id_ in range(1, 778)}
    assert collect_roots(chain | cycle, {0}) == [(id_, 0, id_) for id_ in chain]
