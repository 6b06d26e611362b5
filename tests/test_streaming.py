"""Incremental runs and click streams over small raw files written here."""

from pyspark.sql import functions as F
from quayside.streaming.clickstream import ClickCounts, curate_clickstream, read_curated_clicks
from tests.conftest import write_lines


def test_click_streams_restart_without_loss_or_repeat(spark, tmp_path):
    raw = tmp_path / "raw"
    # made-up click events for the test, one with an unparseable time
    write_lines(raw / "clickstream/dt=2026-07-08/a.json",
                 [{"session_id": "S1", "event_timestamp": "2026-07-08 10:00:00.125",
                   "event_type": "view_item", "page_url": "/p", "device_type": "Mobile"},
                  {"session_id": "S1", "event_timestamp": "2026-07-08 10:00:01.000",
                   "event_type": "view_item", "page_url": "/p", "device_type": "Mobile"}])
    out, ckpt = str(tmp_path / "curated"), str(tmp_path / "ckpt")
    counts = ClickCounts(spark, str(raw), str(tmp_path / "counts"))
    curate_clickstream(spark, str(raw), out, ckpt)
    counts.run()
    write_lines(raw / "clickstream/dt=2026-07-08/b.json",
                 [{"session_id": "S2", "event_timestamp": "yesterday",
                   "event_type": "view_item", "page_url": "/q", "device_type": "Mobile"}])
    for _ in range(2):
        curate_clickstream(spark, str(raw), out, ckpt)
        counts.run()
    rows = read_curated_clicks(spark, out).collect()
    assert len(rows) == 3
    assert sorted(str(r.event_time) for r in rows) == [
        "2026-07-08 10:00:00.125000", "2026-07-08 10:00:01", "None"]
    got = {(r.event_type, r.device_type): (r.events, r.sessions) for r in counts.read().collect()}
    assert got == {("view_item", "Mobile"): (3, 2)}


def test_click_counts_move_sessions_once(spark, tmp_path):
    # made-up clicks
    clicks = spark.createDataFrame(
        [("S1", "view", "web", "2026-07-08"), ("S1", "view", "web", "2026-07-08")],
        "session_id string, event_type string, device_type string, dt string")
    counts = ClickCounts(spark, str(tmp_path / "raw"), str(tmp_path / "state"))
    spark.sparkContext.setJobGroup("click-counts", "")
    try:
        counts._process(clicks.withColumn("dt", F.col("dt").cast("date")), 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # one job groups the clicks by session, one writes them
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("click-counts")) == 2
    assert [(r.events, r.sessions) for r in counts.read().collect()] == [(2, 1)]
