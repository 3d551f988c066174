"""Keyed stateful streams over several landed files equal their batch forms."""

import os

from keelson.operators import events as ev
from keelson.operators import risk as rk
from keelson.operators import signals as sg
from keelson.streaming import stateful
from keelson.streaming.sources import read_stream, run_to_end
from tests.test_streams import land


def _run(spark, frame, out, ck):
    q = frame.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).outputMode(
        "append").trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(out)


def test_smoothing_stream_equals_batch(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001", "feature_log.parquet")
    raw = spark.read.parquet(src)
    landing = os.path.join(scratch_dir, "landing")
    # Files land in time order, as a live feed would write them.
    cuts = raw.selectExpr("percentile_approx(cast(ts as long), array(0.3, 0.7))").first()[0]
    land(raw.withColumn("_o", raw.ts.cast("long")), landing, "feature_log", cuts, "_o")
    glob = os.path.join(landing, "feature_log.parquet", "part-*")
    stream = read_stream(spark, glob, raw.schema.add("_o", "long"), 1)
    got = _run(spark, stateful.smoothed_stream(stream), os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c"))
    batch = sg.smoothed(raw)
    a = sorted((r.obs_id, round(r.p_smooth, 12), r.side) for r in got.collect())
    b = sorted((r.obs_id, round(r.p_smooth, 12), r.side) for r in batch.collect())
    assert a == b


def test_inventory_stream_equals_batch(spark, data_dir, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bot_events.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    land(raw.withColumn("_o", raw.timestamp.cast("long")), landing, "bot_events",
         raw.selectExpr("percentile_approx(cast(timestamp as long), array(0.5))").first()[0], "_o")
    glob = os.path.join(landing, "bot_events.parquet", "part-*")
    stream = read_stream(spark, glob, raw.schema.add("_o", "long"), 1)
    got = _run(spark, stateful.inventory_stream(ev.events_of(stream, "fill")), os.path.join(scratch_dir, "o"),
               os.path.join(scratch_dir, "c"))
    batch = rk.inventory(ev.events_of(raw, "fill"))
    cols = ["id", "shares", "cost", "realized"]
    a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got.select(*cols).collect())
    b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in batch.select(*cols).collect())
    assert a == b
