"""Integrity checks and profiles on small frames built here, odd rows included."""

from ledgerflow.operators import checks as C

from comparison import rows_of


def test_primary_key_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",), ("A",)], "k string")
    got = rows_of(C.key_violations(df, "k", "t"))
    assert got == sorted([("t", "a", 2), ("t", None, 1)], key=repr)


def test_unique_lets_nulls_repeat(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("Unknown ",), ("unknown",)], "v string")
    assert rows_of(C.unique_violations(df, "v", "t")) == [("t", "a", 2)]


def test_foreign_key_ignores_null_references(spark):
    child = spark.createDataFrame([("c1",), ("c9",), ("c9",), (None,)], "cid string")
    parent = spark.createDataFrame([("c1",), ("c2",)], "id string")
    got = rows_of(C.foreign_key_orphans(child, "cid", parent, "id", "tx"))
    assert got == [("tx", "cid", "c9", 2)]


def test_domain_and_length(spark):
    df = spark.createDataFrame([("Male",), ("m",), ("X",), ("X",), (None,)], "g string")
    assert rows_of(C.domain_violations(df, "g", ["Male", "Female", "Other"])) == [("X", 2), ("m", 1)]
    loc = spark.createDataFrame([("a" * 255,), ("b" * 256,)], "location string")
    assert rows_of(C.length_violations(loc, {"location": 255}, "customers")) == [("customers", "location", 255, 1)]


def test_null_counts_always_lists_every_column(spark):
    df = spark.createDataFrame([("x", None), ("y", None)], "log_id string, etl_date timestamp")
    assert rows_of(C.null_counts(df, ["log_id", "etl_date"])) == [("etl_date", 2), ("log_id", 0)]


def test_reasons_are_sorted_and_distinct(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1,)], "x int")
    r = df.select(C.reasons_array({"zeta": F.lit(True), "alpha": F.lit(True), "mid": F.lit(False)})).first()[0]
    assert r == ["alpha", "zeta"]
