from itertools import pairwise
from random import Random

from chronoloom.operators.graph import (
    connected_components,
    find_roots,
    build_shared_value_edges,
)
from tests.support import bag, create_df


def walk_to_root(parents: dict[int, int], node: int) -> tuple:
    for hops in range(len(parents) + 1):
        if node not in parents:
            return node, hops
        node = parents[node]
    return None, None


def test_find_roots_returns_root_or_null_on_cycle(spark):
    parents = dict(pairwise(Random(1).sample(range(100), 70)))
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 301, 301: 300}
    parents |= dict.fromkeys(range(400, 450), next(iter(parents)))
    roots_df = find_roots(create_df(spark, parents.items(), "node long, parent long"))
    assert bag(roots_df) == bag(
        (node, parent, *walk_to_root(parents, node)) for node, parent in parents.items()
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(2)
    nodes = range(700)
    edges = [
        *pairwise(range(200)),
        *((399, leaf) for leaf in range(200, 399)),
        (5, 5),
        (1, 0),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(130)]

    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_df(spark, zip(nodes), "node long"),
        create_df(spark, edges, "a long, b long"),
    )
    assert bag(components_df) == bag(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_nodes_sharing_a_value_get_one_edge_each(spark):
    df = create_df(
        spark,
        [(3, "x"), (1, "x"), (2, "x"), (4, "y"), (5, None), (6, None)],
        "node long, value string",
    )
    assert bag(build_shared_value_edges(df, ["value"])) == bag(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    )
