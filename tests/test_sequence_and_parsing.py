"""Global ranks equal a single-partition row_number; text parsing keeps exact values."""

import random
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledger_recon.functions.columns import parse_amount, parse_long, transaction_id
from ledger_recon.operators.sequence import assign_ids_after, with_rank


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_rank_equals_row_number_with_ties_and_nulls(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(i, rnd.choice([None, 1, 2, 2, 2, 3, 9])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t int")
    ranked = with_rank(df, ["t", "id"], "rk", num_partitions=partitions)
    ref = df.withColumn("rk2", F.row_number().over(Window.orderBy(F.col("t").asc_nulls_first(), "id")))
    assert ranked.join(ref, "id").where("rk <> rk2").count() == 0
    assert ranked.count() == 500


def test_rank_of_one_shared_value_is_split_across_partitions(spark):
    df = spark.range(2000).withColumn("t", F.lit(7))
    ranked = with_rank(df, ["t", "id"], "rk", num_partitions=8)
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1
    assert ranked.agg(F.min("rk"), F.max("rk"), F.countDistinct("rk")).first() == (1, 2000, 2000)


def test_fresh_ids_start_above_existing(spark):
    existing = spark.createDataFrame([(5,), (41,)], "x long")
    out = assign_ids_after(spark.range(3).withColumnRenamed("id", "k"), ["k"], "nid", existing, "x")
    assert sorted(r.nid for r in out.collect()) == [42, 43, 44]


AMOUNTS = {
    "12.345": D("12.35"), "1e3": D("1000.00"), " 990.00": D("990.00"), "-250.00": D("-250.00"), "0": D("0.00"),
    "1,250.00": None, "twenty": None, "": None, None: None, "0.005": D("0.01"), "-0.005": D("-0.01"),
    "9999999999999.99": D("9999999999999.99"), "9999999999999.995": None, "1e13": None, "+7": D("7.00"),
}


def test_amount_parsing(spark):
    df = spark.createDataFrame([(k,) for k in AMOUNTS], "a string")
    got = {r.a: r.v for r in df.select("a", parse_amount("a").alias("v")).collect()}
    assert got == AMOUNTS


def test_account_id_parsing(spark):
    cases = {" 100006 ": 100006, "-5": -5, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "": None, "12a": None, "\t12\n": 12, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    assert {r.a: r.v for r in df.select("a", parse_long("a").alias("v")).collect()} == cases


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=20))
def test_amount_parsing_matches_exact_decimal(spark, cents):
    texts = [str(D(c) / 100) for c in cents]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [D(c) / 100 for c in cents]


def test_transfer_id_is_sha256_prefix(spark):
    import hashlib

    key = "REQ_1-é"
    got = spark.range(1).select(transaction_id(F.lit(key))).first()[0]
    assert got == "TXN_" + hashlib.sha256(key.encode()).hexdigest()[:32]
