"""Customers for outside analysts: pseudonyms and groups that are large enough."""

import hashlib
import hmac
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import canonical_text
from ledgerflow.plans.release import anonymised_customer_release, hide_rare, keyed_digest
from ledgerflow.plans.reports import customer_spend_summary
from ledgerflow.plans.validation import loaded_customers
from ledgerflow.sources import tables as T


@pytest.mark.parametrize("secret", ["example", "", "ключ", "long" * 40])
def test_pseudonyms_are_hmacs(spark, secret):
    values = ["C1", "", "Ünïcode", "x" * 200]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_digest(F.col("v"), secret)).collect()
    assert dict(rows) == {v: hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values}


def test_small_groups_lose_their_town_or_are_left_out(spark):
    people = (
        [(1980, "Male", "PUNE")] * 3  # Enough: released as they are.
        + [(1980, "Male", "AGRA")] * 2 + [(1980, "Male", None)]  # Enough only without their town.
        + [(None, None, "PUNE")] * 2  # Too few in any case.
        + [(None, "Female", None)] * 3  # NULL is a value like others.
    )
    rows = hide_rare(spark.createDataFrame(people, "birth_decade int, gender string, location string"), 3).collect()
    assert Counter(map(tuple, rows)) == {(1980, "Male", "PUNE"): 3, (1980, "Male", None): 3, (None, "Female", None): 3}


def test_release_matches_a_count_by_hand(spark, data_dir):
    folder, k = os.path.join(data_dir, "sf0.01"), 10
    people = {}
    for c in loaded_customers(T.bank_feed(spark, folder)).collect():
        decade = c["birth_date"] and c["birth_date"].year // 10 * 10
        people[c["customer_id"]] = (decade, c["gender"], canonical_text(c["location"]))
    sizes = Counter(people.values())
    rest = Counter(p[:2] for p in people.values() if sizes[p] < k)
    spent = {r["customer_id"]: (r["transactions"], r["total_amount"]) for r in customer_spend_summary(spark, folder).collect()}
    want = {}
    for customer, p in people.items():
        if sizes[p] >= k or rest[p[:2]] >= k:
            name = hmac.new(b"example", customer.encode(), hashlib.sha256).hexdigest()
            want[name] = (*p[:2], p[2] if sizes[p] >= k else None, *spent.get(customer, (0, 0.0)))
    rows = anonymised_customer_release(spark, folder).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
    assert min(Counter(tuple(r[1:4]) for r in rows).values()) >= k
