import random

from tests.support import make_df, values
from tillhouse.operators.components import connected_components


def compute_components(spark, nodes, edges):
    components_df = connected_components(
        make_df(spark, "node int", zip(nodes)), make_df(spark, "a int, b int", edges)
    )
    return values(components_df)


def test_finds_components_for_chains_stars_loops_and_isolated_nodes(spark):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(200)]
    star = [(399, node) for node in range(300, 399)]
    random_edges = [
        (rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)
    ]
    nodes = range(500)
    edges = [*chain, *star, *random_edges, *random_edges, (490, 490)]

    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    assert compute_components(spark, nodes, edges) == [
        (n, min(components[n]), len(components[n])) for n in nodes
    ]


def test_each_node_is_its_own_component_without_edges(spark):
    assert compute_components(spark, [1, 2], []) == [(1, 1, 1), (2, 2, 1)]
