"""Jobs whose output is not fixed exactly, checked by their laws against a
brute-force computation on the small tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import canonical_text
from ledgerflow.plans import history, keys, reports, samples
from ledgerflow.plans.validation import loaded_customers, loaded_transactions
from ledgerflow.sources import tables as T


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_identity_clusters_match_union_find(spark, folder):
    cust = loaded_customers(T.bank_feed(spark, folder)).collect()
    parent = {c["customer_id"]: c["customer_id"] for c in cust}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for c in cust:
        if c["birth_date"] is None:
            continue
        if c["location"] is not None:
            groups[("t", c["birth_date"], canonical_text(c["location"]))].append(c["customer_id"])
        bal = c["account_balance"]
        if bal is not None and not math.isnan(bal):
            groups[("b", c["birth_date"], bal + 0.0)].append(c["customer_id"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for cid in parent:
        comps[find(cid)].append(cid)
    want = {cid: (min(ms), len(ms)) for ms in comps.values() for cid in ms}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in history.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_approx_distinct_within_error(spark, folder):
    feed = T.bank_feed(spark, folder)
    exact = {r["column_name"]: r["n"] for r in feed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in feed.columns]))
    ).where(F.col("v").isNotNull()).groupBy("column_name").agg(F.count_distinct("v").alias("n")).collect()}
    for r in samples.approx_distinct_per_column(spark, folder).collect():
        assert abs(r["distinct_values"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]


def test_quantiles_are_amounts_near_the_exact_rank(spark, folder):
    tx = loaded_transactions(T.bank_feed(spark, folder)).where(
        F.col("transaction_date").isNotNull() & F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount")
    )
    by_month = defaultdict(list)
    for r in tx.select(F.trunc("transaction_date", "month").alias("m"), "transaction_amount").collect():
        by_month[r["m"]].append(r["transaction_amount"])
    for r in samples.approx_amount_quantiles(spark, folder).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_laws(spark, folder):
    a = samples.sample_transactions_by_customer(spark, folder, fraction=0.1, seed=7)
    b = samples.sample_transactions_by_customer(spark, folder, fraction=0.1, seed=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == len(rows)
    customers = {r[0] for r in T.bank_feed(spark, folder).where(F.col("customerid").isNotNull()).select("customerid").distinct().collect()}
    assert {r["customer_id"] for r in rows} == customers


def test_top_locations_are_the_busiest(spark, folder):
    counts = defaultdict(int)
    for r in T.bank_feed(spark, folder).where(F.col("custlocation").isNotNull()).select("custlocation").collect():
        counts[canonical_text(r[0])] += 1
    tenth = sorted(counts.values(), reverse=True)[:10][-1]
    for r in samples.approx_top_locations(spark, folder).collect():
        assert r["lines"] == counts[r["location"]] and counts[r["location"]] >= tenth


def test_audit_ids_are_distinct_v4(spark, folder):
    import re

    rows = keys.assign_audit_ids(spark, folder).collect()
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(r["new_log_id"]) for r in rows)
    assert len({r["new_log_id"] for r in rows}) == len(rows)


def test_segments_cover_every_scored_customer(spark, folder):
    from ledgerflow.plans.models import customer_segments_kmeans

    seg = customer_segments_kmeans(spark, folder)
    summary = reports.spend_summary(loaded_transactions(T.bank_feed(spark, folder))).where(F.col("last_date").isNotNull())
    assert seg.count() == summary.count()
    assert seg.select("segment").distinct().count() > 1


def test_rankings_follow_a_plain_sort(spark, folder):
    base = [r for r in reports.customer_spend_summary(spark, folder).collect() if r["last_date"] is not None]
    n = len(base)

    def scores(key):
        return {r["customer_id"]: 1 + 5 * i // n for i, r in enumerate(sorted(base, key=key))}

    want = {
        "r_score": scores(lambda r: (r["last_date"], r["customer_id"])),
        "f_score": scores(lambda r: (r["transactions"], r["customer_id"])),
        "m_score": scores(lambda r: (r["total_amount"], r["customer_id"])),
    }
    got = reports.customer_rfm_scores(spark, folder).collect()
    assert len(got) == n
    assert all(r[c] == want[c][r["customer_id"]] for r in got for c in want)

    towns = reports.location_spend_ranking(spark, folder).collect()
    totals = sorted({r["total_amount"] for r in towns}, reverse=True)
    assert towns and all(r["rank"] == 1 + totals.index(r["total_amount"]) for r in towns)


def test_anomalies_match_exact_medians(spark, folder):
    from statistics import median_low

    from ledgerflow.plans import models

    by_customer = defaultdict(list)
    for r in loaded_transactions(T.bank_feed(spark, folder)).collect():
        amount = r["transaction_amount"]
        if r["customer_id"] is not None and amount is not None and not math.isnan(amount):
            hour = int(r["transaction_time"][:2]) if r["transaction_time"] else None
            by_customer[r["customer_id"]].append((r["transaction_id"], math.copysign(math.log1p(abs(amount)), amount), hour))
    want = set()
    for rows in by_customer.values():
        centre = median_low(x for _, x, _ in rows)
        spread = max(1.4826 * median_low(abs(x - centre) for _, x, _ in rows), 0.05)
        for key, x, hour in rows:
            z = abs(x - centre) / spread
            rare = hour is not None and sum(h == hour for _, _, h in rows) < 0.01 * len(rows)
            if (z > 3.5 and len(rows) >= 10) or (rare and z > 2):
                want.add(key)
    got = {r["transaction_id"] for r in models.transaction_amount_anomalies(spark, folder).collect()}
    assert want and got == want


def test_churn_model_ranks_customers_that_stop(spark, data_dir, tmp_path):
    import duckdb

    from ledgerflow.plans.models import customer_churn_model
    from ledgerflow.plans.reference_sql import short_date_sql

    feed = os.path.join(data_dir, "sf0.01")
    scores = {r["customer_id"]: r["probability"] for r in customer_churn_model(spark, feed, model_dir=str(tmp_path)).collect()}
    truth = dict(duckdb.sql(f"""
        WITH l AS (SELECT customerid AS c, {short_date_sql('transactiondate')} AS d, regexp_extract(file_name, '[0-9]{{8}}') AS f
                   FROM read_parquet('{feed}/bank_transaction_raw.parquet') WHERE customerid IS NOT NULL)
        SELECT c, count(*) FILTER (WHERE d BETWEEN DATE '2024-10-01' AND DATE '2024-12-29') = 0
        FROM l GROUP BY c HAVING count(*) FILTER (WHERE d < DATE '2024-10-01' AND f < '20241001') > 0""").fetchall())
    assert scores.keys() == truth.keys() and all(0 <= p <= 1 for p in scores.values())
    ranked = sorted(scores, key=scores.get)
    places = [i for i, c in enumerate(ranked, 1) if truth[c]]
    stayed = len(ranked) - len(places)
    auc = (sum(places) - len(places) * (len(places) + 1) / 2) / (len(places) * stayed)
    assert auc > 0.58
    assert (tmp_path / "customer_churn").is_dir() and (tmp_path / "customer_churn_metrics").is_dir()


def test_deviation_is_the_median_over_all_rows(spark):
    from statistics import median_low

    from ledgerflow.plans.models import amount_profiles

    amounts = [(i / 100) ** 2 for i in range(1001)]
    found = amount_profiles(spark.createDataFrame([(1, x, 9) for x in amounts], "customer_id long, log_amount double, hour int")).first()
    assert found["deviation"] == median_low(abs(x - median_low(amounts)) for x in amounts)


def test_tasks_that_sort_the_feed_grow_with_it(spark, data_dir, tmp_path, monkeypatch):
    import shutil

    from ledgerflow.plans.reports import transaction_bursts
    from ledgerflow.plans.validation import customer_attribute_conflicts
    from ledgerflow.sources import tables as T

    monkeypatch.setattr(T, "TASK_BYTES", 4096)
    for copies in (1, 2):
        shutil.copy(os.path.join(data_dir, "sf0.001", "bank_transaction_raw.parquet"), _folder(tmp_path, "bank_transaction_raw.parquet") / f"{copies}.parquet")
        tasks = T.sorting_tasks(spark, str(tmp_path), T.BANK_FEED)
        assert tasks >= copies * 10
        for job in (transaction_bursts, customer_attribute_conflicts):
            plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
            exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
            assert exchanges and all(f", {tasks}), REPARTITION_BY_NUM" in line for line in exchanges), plan


def _folder(root, name):
    (root / name).mkdir(exist_ok=True)
    return root / name
