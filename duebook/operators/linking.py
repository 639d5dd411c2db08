"""Group customers into connected components based on shared mobile numbers."""

from __future__ import annotations

import posixpath
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode, when

from duebook.functions.numbers import sum_or_zero
from duebook.functions.phones import MOBILE
from duebook.operators.customers import group_by_customer
from duebook.operators.frames import union_all
from duebook.operators.joins import find_hot_keys_per_join, salted_join
from duebook.storage import checkpoint, new_scratch_folder, store_table


def group_linked_customers(obligations: DataFrame, phones: DataFrame) -> DataFrame:
    """Return every customer with the id, size and total balance of their linked group.

    Landlines are ignored: they have no area code, so unrelated customers can have the same number.
    """
    balances = obligations.select("identificacion", "saldo_capital_mes")
    combined = union_all([balances, phones.select("identificacion")])
    customers = group_by_customer(combined).agg(
        sum_or_zero("saldo_capital_mes").alias("balance")
    )
    components = find_connected_components(build_shared_mobile_edges(phones)).toDF(
        "identificacion", "group_id"
    )
    members = checkpoint(
        customers.join(components, "identificacion", "left").withColumn(
            "group_id", coalesce("group_id", "identificacion")
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("balance").alias("group_balance")
    )
    return salted_join(
        members.drop("balance"), groups, ["group_id"], spread_by="identificacion"
    )


def build_shared_mobile_edges(phones: DataFrame) -> DataFrame:
    """Connect the n customers sharing a mobile number to their smallest id, using n - 1 edges."""
    mobiles = phones.filter(col("tipo_telefono") == MOBILE).dropna(
        subset="identificacion"
    )
    phone_nodes = checkpoint(
        mobiles.select(
            "telefono_limpio", col("identificacion").alias("node")
        ).distinct()
    )
    shared_phones = (
        phone_nodes.groupBy("telefono_limpio")
        .agg(F.min("node").alias("parent"), F.max("node").alias("largest"))
        .filter(col("parent") < col("largest"))
    )
    edges = salted_join(
        phone_nodes, shared_phones, ["telefono_limpio"], "inner", spread_by="node"
    )
    return edges.filter(col("node") > col("parent")).select("node", "parent").distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to the smallest node in its connected component.

    Both ``edges`` and the result contain distinct (``node``, ``parent``) pairs with
    ``parent < node``. Roots have no row in the result. This is the alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
    and the number of iterations is logarithmic in the length of the longest path.
    """
    scratch_dir = new_scratch_folder(edges.sparkSession, "components")
    for iteration in count():
        # Writing a table truncates the lineage and, unlike a checkpoint, also resets the size
        # estimates, which would otherwise be squared by every self-join.
        edges = store_table(edges, posixpath.join(scratch_dir, str(iteration)))
        if _is_star_forest(edges):
            return edges
        edges = _contract_stars(edges)


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step. Both preserve connectivity."""
    node = col("node")
    parent = col("parent")
    min_parent = col("smallest")
    hot_parents, hot_nodes = find_hot_keys_per_join(edges, ["parent"], ["node"])

    # Large-star: redirect each edge from its parent to that parent's smallest parent.
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star = salted_join(
        edges, grandparents, ["parent"], spread_by="node", hot_keys=hot_parents
    ).select(node, coalesce(min_parent, parent).alias("parent"))

    # Small-star: connect each node and its other parents to the node's smallest parent.
    min_parents = _get_min_parents(large_star)
    joined = salted_join(
        large_star, min_parents, ["node"], spread_by="parent", hot_keys=hot_nodes
    )
    child = when(parent == min_parent, node).otherwise(parent)
    return joined.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    num_roles = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("id")
        .agg(num_roles.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
