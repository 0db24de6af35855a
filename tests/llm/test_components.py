import random

import pytest

from siftwell.llm.components import connected_components
from tests.llm.support import reference_connected_components


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_matches_reference_for_chains_stars_and_degenerate_edges(frame, links_per_task):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        frame([*edges, (None, 5)], "a long, b long"), links_per_task
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_rows(frame):
    assert connected_components(frame([], "a long, b long")).collect() == []
