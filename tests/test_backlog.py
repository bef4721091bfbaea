def test_a_long_backlog_is_streamed_in_few_batches(spark, tmp_path):
    from ledgerflow.streaming.feed_stream import CATCH_UP_BATCHES, files_per_batch

    for n in range(600):
        (tmp_path / f"{n}.csv").touch()
    assert files_per_batch(spark, str(tmp_path)) * CATCH_UP_BATCHES >= 600
    assert files_per_batch(spark, str(tmp_path), at_least=100) == 100


def batch(spark, *rows):
    """Made-up feed lines: transaction id, customer id, amount."""
    from ledgerflow.sources.tables import FEED_TEXT_COLUMNS

    values = [(t, c, "1/2/90", "M", "PUNE", "10", "1/3/24", "101010", a, "a.csv", n) for n, (t, c, a) in enumerate(rows)]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS) + ", file_name string, line_no bigint")


def plans_of_written(wh):
    """The plans of what ``wh`` stages from now on, by table."""
    plans = {}
    for name in ("stage", "stage_parts"):

        def spy(table, df, *rest, write=getattr(wh, name)):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            return write(table, df, *rest)

        setattr(wh, name, spy)
    return plans


def new_warehouse(spark):
    from ledgerflow.session import run_dir
    from ledgerflow.sources.warehouse import Warehouse

    return Warehouse(spark, run_dir(spark, "test-backlog"))


def test_a_batch_of_transactions_is_written_without_a_shuffle(spark):
    from ledgerflow.streaming import feed_stream

    wh = new_warehouse(spark)
    plans = plans_of_written(wh)
    lines = batch(spark, ("T1", "C1", "1"), ("T1", "C1", "2"), (None, "C1", "3"), (None, None, "4"), ("T2", None, "5"))
    feed_stream.append_transaction_batch(wh, lines, 0)
    assert "Exchange" not in plans[feed_stream.TXN_LINES]
    # Batches without lines, or with lines of one kind only, are published too.
    feed_stream.append_transaction_batch(wh, lines.limit(0), 1)
    feed_stream.append_transaction_batch(wh, batch(spark, ("T3", "C1", "6")), 2)
    feed_stream.fold_transactions(wh)
    found = {r["transaction_id"]: r["transaction_amount"] for r in wh.read("transactions").collect()}
    assert found == {"T1": 2.0, "T2": 5.0, "T3": 6.0}
    assert sorted(r["line_no"] for r in wh.read(feed_stream.QUARANTINE).collect()) == [2, 3]


def test_the_first_fold_joins_nothing(spark):
    from ledgerflow.streaming import feed_stream

    wh = new_warehouse(spark)
    feed_stream.append_transaction_batch(wh, batch(spark, ("T1", "C1", "1")), 0)
    plans = plans_of_written(wh)
    feed_stream.fold_transactions(wh)
    assert "Join" not in plans["transactions"] and wh.read("transactions").count() == 1


def test_a_batch_of_customers_is_written_without_a_shuffle(spark):
    from ledgerflow.streaming import feed_stream

    wh = new_warehouse(spark)
    plans = plans_of_written(wh)
    feed_stream.append_customer_batch(wh, batch(spark, ("T1", "C1", "1"), ("T2", "C1", "2"), ("T3", None, "3")), 0)
    assert "Exchange" not in plans[feed_stream.CUSTOMER_LINES]
    feed_stream.fold_customers(wh)
    assert [r["customer_id"] for r in wh.read("customers").collect()] == ["C1"]
