"""Streaming jobs: results after a stop and restart equal the batch answer."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tillroll.plans import extracts, revenue
from tillroll.sources.tables import SCHEMAS, ShopTables
from tillroll.streaming import assembly, ingest, stalled, status
from tillroll.streaming import revenue as live


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="tillroll-stream-")


def land_in_waves(df, landing, waves=2):
    """Yield after each wave of rows lands as new files."""
    for part in df.randomSplit([1.0] * waves, seed=5):
        part.repartition(2).write.mode("append").parquet(landing)
        yield


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_revenue_resumes_without_double_counting(spark, data_root,
                                                       root):
    t = ShopTables(spark, f"{data_root}/sf0.001")
    for _ in land_in_waves(t.items, f"{root}/in"):
        live.start_daily_revenue(spark, f"{root}/in", t.orders, f"{root}/out",
                                 f"{root}/ck", files_per_batch=1
                                 ).awaitTermination()
    # A third run finds no new files and publishes nothing new.
    live.start_daily_revenue(spark, f"{root}/in", t.orders, f"{root}/out",
                             f"{root}/ck").awaitTermination()
    got = rows(live.read_daily_totals(spark, f"{root}/out"))
    assert got == rows(revenue.daily_revenue(t.orders, t.items))


def test_status_dedup_is_exactly_once(spark, data_root, root):
    log = ShopTables(spark, f"{data_root}/sf0.001").status_log
    for _ in land_in_waves(log, f"{root}/in", waves=3):
        status.start_status_dedup(spark, f"{root}/in", f"{root}/out",
                                  f"{root}/ck").awaitTermination()
    got = status.read_dedup_sink(spark, f"{root}/out")
    assert got.count() == log.select("event_id").distinct().count()
    assert rows(got) == rows(log.distinct())


def test_hourly_counts_count_every_distinct_event(spark, data_root, root):
    log = ShopTables(spark, f"{data_root}/sf0.001").status_log
    for _ in land_in_waves(log, f"{root}/in"):
        status.start_hourly_status_counts(spark, f"{root}/in", f"{root}/out",
                                          f"{root}/ck").awaitTermination()
    got = status.read_hourly_counts(spark, f"{root}/out")
    total = got.groupBy().sum("events").first()[0]
    assert total == log.select("event_id").distinct().count()


def test_watermarked_counts_never_exceed_full_counts(spark, data_root, root):
    log = ShopTables(spark, f"{data_root}/sf0.001").status_log
    for _ in land_in_waves(log, f"{root}/in"):
        status.start_hourly_status_counts_watermarked(
            spark, f"{root}/in", f"{root}/out", f"{root}/ck",
            lateness="1 day").awaitTermination()
    closed = {(r[0], r[2]): r[3] for r in
              status.read_watermarked_counts(spark, f"{root}/out").collect()}
    full = {(r[0], r[2]): r[3] for r in
            status.hourly_status_counts_stream(log).collect()}
    assert closed
    for key, n in closed.items():
        assert 0 < n <= full[key]
        assert key[0].minute == 0 and key[0].second == 0


def test_line_ingest_lands_each_line_once(spark, data_root, root):
    lines = ShopTables(spark, f"{data_root}/sf0.001").raw_lines
    for _ in land_in_waves(lines, f"{root}/in"):
        ingest.start_line_ingest(spark, f"{root}/in", f"{root}/tables",
                                 f"{root}/ck", files_per_batch=1
                                 ).awaitTermination()
    summary = {r["feed"]: tuple(r)[1:] for r in
               ingest.ingest_summary(spark, f"{root}/tables").collect()}
    bad = extracts.quarantine_bad_lines(lines)
    assert summary["orders"][0] == extracts.parse_order_lines(lines).count()
    assert summary["order_items"][0] == \
        extracts.parse_order_item_lines(lines).count()
    assert sum(v[1] for v in summary.values()) == bad.count()
    from tillroll.streaming.sinks import committed_batches
    typed = spark.read.parquet(*committed_batches(spark, f"{root}/tables/orders"))
    assert typed.count() == summary["orders"][0]


def test_replayed_ingest_batch_lands_once(spark, data_root, root):
    lines = ShopTables(spark, f"{data_root}/sf0.001").raw_lines
    # A batch that is replayed after a failure rewrites its own folders.
    ingest.load_batch(lines, 0, f"{root}/tables")
    ingest.load_batch(lines, 0, f"{root}/tables")
    summary = {r["feed"]: tuple(r)[1:] for r in
               ingest.ingest_summary(spark, f"{root}/tables").collect()}
    assert summary["orders"][0] == extracts.parse_order_lines(lines).count()
    assert sum(v[1] for v in summary.values()) == \
        extracts.quarantine_bad_lines(lines).count()


@pytest.mark.parametrize("waves,seed", [(1, 1), (4, 2), (3, 9)])
def test_stalled_orders_do_not_depend_on_arrival(spark, data_root, root, waves,
                                                 seed):
    log = ShopTables(spark, f"{data_root}/sf0.001").status_log
    for part in log.randomSplit([1.0] * waves, seed=seed):
        part.write.mode("append").parquet(f"{root}/in")
        stalled.start_stalled_orders(spark, f"{root}/in", f"{root}/out",
                                     f"{root}/ck").awaitTermination()
    events = {}
    for e in sorted(log.distinct().collect(),
                    key=lambda e: (e.changed_at, e.event_id)):
        events.setdefault(e.order_id, []).append(e)
    now = max(e[-1].changed_at for e in events.values())
    want = []
    for own in events.values():
        for e, after in zip(own, [*own[1:], None]):
            moved = after and after.changed_at
            if e.new_status == "PENDING_PAYMENT" and (
                    (moved or now) - e.changed_at > dt.timedelta(hours=24)):
                want.append((e.order_id, e.event_id, e.changed_at, moved))
    assert want
    assert rows(stalled.read_stalled_orders(spark, f"{root}/out")) == \
        sorted(want, key=repr)


def test_a_late_event_withdraws_an_alert(spark, root):
    """Made-up events: order 1 seems to wait for days until a late event."""
    def land(*events):
        spark.createDataFrame(
            [(i, o, s, dt.datetime(2023, 5, d), dt.datetime(2023, 5, 9), "web")
             for i, o, s, d in events], SCHEMAS["order_status_log"]
        ).write.mode("append").parquet(f"{root}/in")
        stalled.start_stalled_orders(spark, f"{root}/in", f"{root}/out",
                                     f"{root}/ck").awaitTermination()
        return {(r.order_id, r.moved_at and r.moved_at.day) for r in
                stalled.read_stalled_orders(spark, f"{root}/out").collect()}

    assert land((1, 1, "PENDING_PAYMENT", 1)) == set()
    assert land((2, 2, "PENDING_PAYMENT", 4)) == {(1, None)}
    assert land((3, 1, "CLOSED", 6)) == {(1, 6), (2, None)}
    assert land((4, 1, "PROCESSING", 2)) == {(2, None)}


def test_orders_come_together_in_any_order_of_arrival(spark, root):
    from tests.fixtures import ITEMS, ORDERS, frame
    # Lines first for some orders, headers first for others; line 1 comes twice.
    waves = [(ORDERS[:2], ITEMS[5:]), (ORDERS[2:], ITEMS[:6] + ITEMS[:1]),
             (ORDERS[:1], ITEMS[:1])]
    seen = []
    for headers, lines in waves:
        frame(spark, "shop_orders", headers).repartition(2).write.mode(
            "append").parquet(f"{root}/headers")
        frame(spark, "order_items", lines).repartition(3).write.mode(
            "append").parquet(f"{root}/lines")
        assembly.start_order_assembly(
            spark, f"{root}/headers", f"{root}/lines", f"{root}/out",
            f"{root}/ck", files_per_batch=1).awaitTermination()
        orders = assembly.read_assembled_orders(spark, f"{root}/out")
        seen.append({r.order_id: (r.has_header, r.lines, str(r.total))
                     for r in orders.collect()})
    assert seen[0][1] == (True, 0, "0.00")
    assert seen[0][8] == (False, 1, "100.00")
    assert seen[2] == seen[1] == {
        1: (True, 2, "100.10"), 2: (True, 3, "400.00"),
        3: (True, 1, "500.00"), 4: (True, 2, "0.30"), 5: (True, 1, "50.00"),
        6: (True, 2, "109.99"), 7: (True, 0, "0.00"), 8: (False, 1, "100.00")}


def test_a_repeated_revenue_batch_counts_once(spark, root):
    from tests.fixtures import shop
    from tillroll.streaming.sinks import read_latest_batch, write_batch
    t = shop(spark)
    for batch, lines in enumerate(["order_item_id < 5", "order_item_id >= 5",
                                   "order_item_id >= 5"]):
        number = min(batch, 1)  # the second batch runs twice
        earlier = read_latest_batch(spark, f"{root}/out",
                                    live.DAILY_TOTALS_SCHEMA, before=number)
        write_batch(live.add_lines(earlier, t["items"].where(lines),
                                   t["orders"]), f"{root}/out", number)
    got = rows(live.read_daily_totals(spark, f"{root}/out"))
    assert got == rows(revenue.daily_revenue(t["orders"], t["items"]))
