"""Stored records that merge as files arrive: carts and order versions."""

import datetime as dt
from pathlib import Path

from quayside.streaming.carts import CartJob
from quayside.streaming.merged_table import MergedTable
from quayside.streaming.order_table import VERSION_SCHEMA, OrderTableJob, merge_versions
from tests.conftest import assert_same_rows, write_lines


def click(session, event, product, minute, customer=None):
    """A click made up for the test."""
    return {"session_id": session, "customer_id": customer, "event_type": event,
            "event_timestamp": f"2026-07-08 10:{minute:02d}:00.000",
            "page_url": f"/products/{product}?from=test", "device_type": "Mobile"}


def test_late_removal_and_checkout_withdraw_a_cart(spark, tmp_path):
    raw, state = tmp_path / "raw", str(tmp_path / "state")
    write_lines(raw / "clickstream/dt=2026-07-08/a.json", [
        click("S1", "Add_To_Cart", "P1", 5, "C1"), click("S1", "add_to_cart", "P2", 6),
        click("S2", "add_to_cart", "P1", 5, "C1"), click("S2", "view_item", "P1", 6, "C2"),
        click("S3", "add_to_cart", "P1", 5), click("S4", "add_to_cart", "", 5)])
    CartJob(spark, str(raw), state).run()
    at = dt.datetime(2026, 7, 8, 10, 5)
    first = [("S1", "P1", "C1", at), ("S1", "P2", "C1", at.replace(minute=6)),
             ("S2", "P1", None, at), ("S3", "P1", None, at)]
    assert_same_rows(CartJob(spark, str(raw), state).abandoned(), first)
    write_lines(raw / "clickstream/dt=2026-07-09/b.json", [
        click("S1", "remove_from_cart", "P1", 5),    # at the same time: the removal wins
        click("S1", "remove_from_cart", "P2", 1),    # before the product was added
        click("S3", "checkout_start", "", 1)])
    for _ in range(2):
        job = CartJob(spark, str(raw), state)
        job.run()
        assert_same_rows(job.abandoned(), first[1:3])


def test_a_later_batch_leaves_stored_files_as_they_are(spark, tmp_path):
    raw, state = tmp_path / "raw", tmp_path / "state"

    def files():
        return {(str(p), p.stat().st_mtime_ns) for p in Path(state / "orders").rglob("*.parquet")}

    job = OrderTableJob(spark, str(raw), str(state))
    write_lines(raw / "orders/dt=2026-07-08/a.json",
                [{"order_id": o, "customer_id": "C", "status": "Completed"} for o in ("O1", "O2")])
    job.run()
    before = files()
    write_lines(raw / "orders/dt=2026-07-09/b.json",
                [{"order_id": "O1", "customer_id": "C", "status": "Returned"}])
    job.run()
    assert before and before < files()
    assert_same_rows(job.current_orders().select("order_id", "status"),
                     [("O1", "Returned"), ("O2", "Completed")])


def test_folded_batches_and_repeated_ones_change_nothing(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), VERSION_SCHEMA, merge_versions, fold_after=2)
    assert table.read().isEmpty()
    for batch in (0, 1, 1, 2):
        day = dt.date(2026, 7, 8 + batch)
        details = ("C", None, None, f"status {batch}", None)
        table.add(spark.createDataFrame([("O1", day, details, details, day)], VERSION_SCHEMA), batch)
        row = table.read().collect()
        assert [(r.low.status, r.first_dt) for r in row] == [(f"status {batch}", dt.date(2026, 7, 8))]
    assert (tmp_path / "folded").exists()
