"""Test SimHash, pigeonhole search and connected components against brute-force results."""

import random
from itertools import product

import numpy as np
import pytest

from quaymark.llm.components import connected_components
from quaymark.llm.pigeonhole import (
    allocate_radii,
    group_correlated_bits,
    find_near_duplicate_edges,
)
from quaymark.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import create_df, get_executed_plan


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two words",
        "Émile\u00a0a b\x1cc",
        generate_text(0, 70_000),
    ]
    texts += [
        f"{generate_text(n % 5, 400)} {generate_text(n, n % 7)}" for n in range(60)
    ]
    rows = collect_sorted_by_id(near_duplicates(create_documents_df(spark, texts)))
    fingerprints = [brute_force.simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == brute_force.hamming_components(
        fingerprints, 3
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"), [(3, None, 16), (3, 2, 1024), (0, None, 4)]
)
def test_edge_search_connects_dense_clusters_and_chains(
    spark, distance, partitions, tile_rows
):
    rng = random.Random(2)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(100)]
    values += [flip_random_bits(values[0], rng.randint(1, 5)) for _ in range(400)]
    for _ in range(400):
        values.append(
            flip_random_bits(
                rng.choice(values[1:100] + values[500:]), rng.randint(2, 4)
            )
        )
    values = sorted({value - 2**63 for value in values})

    fingerprints_df = create_df(
        spark, {"fingerprint": "bigint"}, ({"fingerprint": value} for value in values)
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, distance, partitions, tile_rows
    )
    roots = dict(connected_components(edges_df).collect())
    expected = [
        values[root_index]
        for root_index in brute_force.hamming_components(values, distance)
    ]
    assert [roots.get(value, value) for value in values] == expected


def test_allocate_radii_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).exponential(size=(3, 4, 50)).cumsum(axis=1)
    radii, min_costs = allocate_radii(list(costs))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) + 3 == 4
    ]

    def compute_cost(allocation, column):
        return sum(
            costs[n, radius, column]
            for n, radius in enumerate(allocation)
            if radius >= 0
        )

    for column in range(50):
        assert tuple(radii[:, column]) in valid_allocations
        assert compute_cost(radii[:, column], column) == pytest.approx(
            min_costs[column]
        )
        assert min_costs[column] == pytest.approx(
            min(compute_cost(allocation, column) for allocation in valid_allocations)
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(4).integers(2, size=(500, 64))
    bits[:, ::4] = bits[:, :1]
    groups = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(groups[0]) == list(range(0, 64, 4))
    assert sorted(np.concatenate(groups)) == list(range(64))


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(5).sample(range(-500, 500), 150)
    path_nodes, star_nodes = nodes[:30], nodes[30:]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((star_nodes[0], leaf) for leaf in star_nodes),
    ]
    rows = ({"node": src, "root": dst} for src, dst in edges)
    components_df = connected_components(
        create_df(spark, {"node": "bigint", "root": "bigint"}, rows), 50
    )
    expected = {
        node: min(component)
        for component in (path_nodes, star_nodes)
        for node in component
        if node != min(component)
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, nothing_is_small):
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(1).upper(),
        generate_text(2),
        generate_text(3),
        generate_text(3),
        None,
        "",
    ]
    docs_df = create_documents_df(spark, texts, [4, 4, None, 4, None, None, 8, 7])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        get_executed_plan(deduplicated_df).count("Exchange hashpartitioning(key") == 2
    )
    assert "cast(key" not in get_executed_plan(deduplicated_df)
    rows = deduplicated_df.collect()
    assert sorted(rows, key=lambda row: row.text) == sorted(
        [
            (4, generate_text(1)),
            (4, generate_text(2)),
            (None, generate_text(3)),
            (7, ""),
        ],
        key=lambda row: row[1],
    )
