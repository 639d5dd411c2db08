"""Tests for linked customer groups, using breadth-first search as the reference."""

import random
from collections import defaultdict

import pytest

from duebook.operators.frames import create_small_dataframe
from duebook.operators.linking import find_connected_components
from duebook.queries import reports
from tests.support import assert_same_rows, run_sql


def components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        yield component


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir", "empty_dir"])
def test_groups_customers_transitively_by_shared_mobile(spark, request, book):
    data_dir = request.getfixturevalue(book)
    customers = run_sql(
        "SELECT identificacion, saldo_total_cliente FROM {customers}", data_dir
    )
    balances = dict(customers.fetchall())
    statement = """
        SELECT identificacion, telefono_limpio, tipo_telefono
        FROM {valid_phones} WHERE identificacion IS NOT NULL
    """
    edges = [(customer, customer) for customer in balances] + [
        (customer, int(number) if phone_type == "CELULAR" else customer)
        for customer, number, phone_type in run_sql(statement, data_dir).fetchall()
    ]

    expected = []
    for nodes in components(edges):
        group = [node for node in nodes if isinstance(node, str)]
        balance = float(sum(balances.get(customer, 0) for customer in group))
        expected += [(customer, min(group), len(group), balance) for customer in group]
    assert_same_rows(
        reports.linked_customer_groups(spark, data_dir).collect(), expected
    )


def test_component_root_is_smallest_node_for_paths_stars_and_cycles(spread_spark):
    rng = random.Random(8)
    path_nodes = list(range(200))
    cycle_nodes = rng.sample(range(200, 400), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
    ]
    edges += [(450, leaf) for leaf in range(400, 600) if leaf != 450]
    edges += [rng.sample(range(600, 900), 2) for _ in range(200)]
    directed_edges = {(max(edge), min(edge)) for edge in edges}

    roots_df = find_connected_components(
        create_small_dataframe(spread_spark, directed_edges, "node int, parent int")
    )
    expected = [
        (node, min(nodes))
        for nodes in components(edges)
        for node in nodes - {min(nodes)}
    ]
    assert_same_rows(roots_df.collect(), expected)
