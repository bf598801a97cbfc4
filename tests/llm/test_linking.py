from random import Random

import pytest

from fundgauge.llm import linking
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import brute_force_components, similar


@pytest.mark.parametrize("small_rim", [0, 1000])
def test_sparse_group_matches_brute_force_with_and_without_regrouping(
    spark, monkeypatch, small_rim
):
    monkeypatch.setattr(linking, "SMALL_RIM_BLOCKS", small_rim)
    rng = Random(3)
    sets_by_node = {
        node: {
            *rng.sample(range(20), rng.randint(10, 16)),
            *rng.sample(range(300), node % 5),
        }
        for node in range(400)
    }
    rows = [(node, node, sorted(values)) for node, values in sets_by_node.items()]
    sets_df = make_df(spark, "node long, label long, values array<long>", rows)
    members_df = sets_df.selectExpr(
        "0L AS group", "node", "size(values) AS size", "0D AS oddness"
    )
    expected = [
        (node, root)
        for node, root in brute_force_components(sets_by_node, similar).items()
        if node != root
    ]
    assert 30 < len(expected) < 300
    assert (
        collect_sorted_tuples(
            linking.link_blocks(
                linking.assign_blocks(members_df, 24), sets_df, 0.75, 24
            )
        )
        == expected
    )


def test_tiles_cover_all_pairs_except_core_core_and_remote_remote(spark):
    rows = [(0, n, 1, n % 2 == 0, n % 3 == 0) for n in range(60)]
    members_df = make_df(
        spark, "group long, node long, size long, core boolean, remote boolean", rows
    )
    tiles_by_node = {}
    for tile, node in collect_sorted_tuples(
        linking._rim_tiles(members_df, 4), "tile", "node"
    ):
        tiles_by_node.setdefault(node, set()).add(tile)
    for _, left, _, left_core, left_remote in rows:
        for _, right, _, right_core, right_remote in rows:
            if not (left_core and right_core) and not (left_remote and right_remote):
                assert tiles_by_node[left] & tiles_by_node[right]
            elif tiles_by_node[left] != tiles_by_node[right]:
                assert not tiles_by_node[left] & tiles_by_node[right]
