"""Test the execution properties that let jobs scale to large, skewed data."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from duebook.operators import joins
from duebook.operators.frames import create_small_dataframe
from duebook.operators.ordering import (
    RANGE_PARTITION_ID,
    with_range_partition_id,
    with_global_row_number,
    with_running_aggregate,
)
from duebook.operators.portfolio import enrich_portfolio
from duebook.operators.reports import rank_top_debtors
from duebook.queries import portfolio
from duebook.queries.book import Book
from duebook.storage import shared_folder
from tests.books import make_raw_df
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def events(spread_spark):
    """Rows with one dominant group key, a null group key and many tied values."""
    rng = random.Random(5)
    groups = ["hot"] * 8 + ["a", "z", None]
    values = [3, 3, 3, None, *range(-9, 9)]
    rows = [(rng.choice(groups), step, rng.choice(values)) for step in range(600)]
    rng.shuffle(rows)
    return create_small_dataframe(
        spread_spark, rows, "name string, step int, value int"
    )


@pytest.fixture
def skewed(spark):
    """Data with a third of its rows on one hot key, in a session with scaled-down AQE limits."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    key = when(col("row_id") % 3 == 0, "0").otherwise(col("row_id").cast("string"))
    return session.range(60_000, numPartitions=12).toDF("row_id").withColumn("key", key)


def assert_balanced_enrichment(df):
    """Assert that enrichment is correct and evenly partitioned, and return the executed plan.

    The ``key`` column is used as both the customer and the account join key.
    """

    def make_input_df(key_columns, **constants):
        literals = {name: lit(value) for name, value in constants.items()}
        return df.withColumns(dict.fromkeys(key_columns, col("key")) | literals)

    defaults = dict.fromkeys(
        ["saldo_capital_mes", "pago_minimo", "dias_mora", "estado_cliente"], "1"
    )
    enriched_df = enrich_portfolio(
        make_input_df(["identificacion", "obligacion"], **defaults),
        make_input_df(["cuenta"], pagos="1", estado_pago="APROBADO"),
        make_input_df(["identificacion"], telefono="none"),
    ).select(
        "row_id", "num_pagos", "saldo_total_cliente", spark_partition_id().alias("task")
    )

    result_pdf = enriched_df.toPandas()
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 6
    assert (result_pdf.num_pagos == result_pdf.saldo_total_cliente).all()
    assert result_pdf.num_pagos.value_counts().to_dict() == {1: 40_000, 20_000: 20_000}
    return get_executed_plan(enriched_df)


def test_salting_distributes_hot_key_without_aqe(skewed):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    plan = assert_balanced_enrichment(skewed)
    assert (
        sum("SortMergeJoin" in line and "_salt" in line for line in plan.splitlines())
        == 2
    )


def test_aqe_skew_join_splits_hot_key_missed_by_sampling(skewed, monkeypatch):
    monkeypatch.setattr(joins, "_SAMPLE_SHARE", 0.0)
    assert assert_balanced_enrichment(skewed).count("Join(skew=true)") == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, how):
    left_df = skewed.withColumn("key", when(col("row_id") % 5 > 0, col("key")))
    lookup_df = left_df.where("row_id < 900").groupBy("key").count()
    expected_df = left_df.join(lookup_df, "key", how)
    salted_df = joins.salted_join(left_df, lookup_df, ["key"], how)
    assert_same_rows(
        salted_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_phones_of_placeholder_id_without_obligations_are_filtered_before_aggregation(
    skewed,
):
    session = skewed.sparkSession
    phones_df = skewed.select(
        col("key").alias("identificacion"),
        (col("row_id") + 7_000_000_000).alias("telefono"),
    )
    obligations_df = make_raw_df(
        session, "obligations", [{"row_id": 1, "identificacion": "05"}]
    )
    enriched_df = enrich_portfolio(
        obligations_df, make_raw_df(session, "payments", []), phones_df
    )
    assert [row.celulares for row in enriched_df.collect()] == ["7000000005"]
    _, upstream_plan = get_executed_plan(enriched_df).split(
        "partial_collect_list", maxsplit=1
    )
    assert "LeftSemi" in upstream_plan


def test_etl_plan_is_parallel_and_jvm_only(spread_spark, sample_dir):
    plan = get_executed_plan(portfolio.enrich_tables(spread_spark, sample_dir))
    for node in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition"):
        assert node not in plan
    # Only the bounded list of hot keys may be broadcast.
    broadcast_inputs = re.findall(r"(?<!, )BroadcastExchange.*\n(.*)", plan)
    assert all(
        "LocalTableScan" in line and "_salts" in line for line in broadcast_inputs
    )


def test_etl_codegen_stays_below_jit_method_size_limit(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    portfolio.enrich_tables(session, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_payment_totals_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(portfolio.payment_totals(spark, sample_dir))
    assert "EqualTo(estado_pago,APROBADO)" in plan
    assert "struct<cuenta:string,pagos:string,estado_pago:string>" in plan


def test_top_debtors_apply_window_group_limit_before_shuffle(spread_spark, odd_dir):
    plan = get_executed_plan(rank_top_debtors(Book(spread_spark, odd_dir).customers))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_range_partitioning_splits_hot_key_evenly(events):
    partition_sizes = (
        with_range_partition_id(events, "name", "step")
        .groupBy(RANGE_PARTITION_ID)
        .count()
        .toPandas()["count"]
    )
    assert len(partition_sizes) == 5
    assert partition_sizes.max() < 1.5 * partition_sizes.mean()


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(events):
    ranked_df, row_count = with_global_row_number(
        events.fillna(0, "value"), "rank", desc("value"), "step"
    )
    rows = sorted(ranked_df.collect(), key=lambda row: (-row.value, row.step))
    assert [row.rank for row in rows] == list(range(1, row_count + 1))
    assert row_count == 600


@pytest.mark.parametrize(
    ("aggregate", "combine"), [(F.sum, sum), (F.min, min), (F.max, max)]
)
def test_running_aggregates_continue_across_partitions(events, aggregate, combine):
    def combine_non_null(*values):
        non_null_values = [value for value in values if value is not None]
        return combine(non_null_values) if non_null_values else None

    running_df = with_running_aggregate(
        events,
        "so_far",
        aggregate,
        "value",
        partition_by=["name"],
        order_by=[desc("step")],
    )
    rows = sorted(running_df.collect(), key=lambda row: -row.step)
    assert len(rows) == 600
    for name in ("hot", "a", "z", None):
        group = [row for row in rows if row.name == name]
        assert [row.so_far for row in group] == list(
            accumulate((row.value for row in group), combine_non_null)
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
