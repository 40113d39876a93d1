from __future__ import annotations

import re
from datetime import datetime

from tabreg.streaming.common import batch_timings, parquet_stream, run_recorded
from tabreg.streaming.current import at_time, current_rows, price_history_stream, read_history, stale_by_shop
from tabreg.streaming.snapshots import ReducedTable


def test_timings_cover_batches_that_a_run_has_forgotten(spark, tmp_path):
    source, timings = str(tmp_path / "in"), str(tmp_path / "timings")
    name = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(name)
    spark.conf.set(name, "10")
    try:
        for first in (0, 25):
            rows = spark.range(first, first + 25, numPartitions=25)
            rows.write.mode("append").parquet(source)
            stream = parquet_stream(spark, source, rows.schema, max_files_per_trigger=1).writeStream.format("parquet")
            query = stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(str(tmp_path / "out"))
            run_recorded(spark, query, timings)
            assert len(query.recentProgress) <= 10
    finally:
        spark.conf.set(name, before)
    got = batch_timings(spark, timings).orderBy("batch").collect()
    assert [(r.run, r.batch, r.rows) for r in got] == [(i // 25, i, 1) for i in range(50)]
    assert all(0 < r.scoring_seconds <= r.total_seconds for r in got)


def _listing(key, day, price, arrives=None):
    return key, "gold", "ring", 1, "a", "web", price, datetime(2026, 1, day), datetime(2026, 1, arrives or day)


LISTINGS = "id long, material string, shape string, weight int, brand string, shop string, price int, listed_at timestamp, ingested_at timestamp"


def test_snapshots_leave_lookups_unchanged(spark, tmp_path):
    table = ReducedTable(spark, f"{tmp_path}/table", current_rows, snapshot_every=3)
    rows = [_listing(k % 4, 1 + k * 7 % 20, k) for k in range(14)]
    for batch in range(7):
        for _ in range(2 if batch in (2, 4) else 1):  # a batch may be replayed, also after its snapshot
            table.append(spark.createDataFrame(rows[2 * batch : 2 * batch + 2], LISTINGS), batch)
        want = current_rows(spark.createDataFrame(rows[: 2 * batch + 2], LISTINGS))
        assert sorted(table.read().collect()) == sorted(want.collect())
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    snapshots = {f.split("upto=")[1][0] for f in table.read().inputFiles() if "upto=" in f}
    assert snapshots == {"5"} and re.search(r"PartitionFilters: \[[^\]]*batch#\d+L? > 5", plan)


def test_history_takes_in_late_rows(spark, tmp_path):
    source, table, checkpoint = (f"{tmp_path}/{n}" for n in ("in", "table", "checkpoint"))
    for rows in ([_listing(1, 5, 50), _listing(2, 1, 7)], [_listing(1, 9, 90), _listing(1, 5, 50), _listing(1, 5, 55, 6)], [_listing(1, 7, 70, 20)]):
        df = spark.createDataFrame(rows, LISTINGS)
        df.write.mode("append").parquet(source)
        price_history_stream(spark, source, df.schema, table, checkpoint)
    history = read_history(spark, table)
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.price) for r in history.where("id = 1").orderBy("valid_from").collect()]
    assert got == [(5, 7, 55), (7, 9, 70), (9, None, 90)]
    assert {r.id: r.price for r in at_time(history, datetime(2026, 1, 8)).collect()} == {1: 70, 2: 7}


def test_stale_listings_are_counted_by_shop(spark):
    stale = spark.createDataFrame([("web", 1, 95), ("web", 2, 100), (None, 3, 90)], "shop string, id long, idle_days int")
    assert sorted(map(tuple, stale_by_shop(stale).collect()), key=str) == [("web", 2, 100), (None, 1, 90)]
