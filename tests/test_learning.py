import math

import pandas as pd
import pytest
from hypothesis import strategies as st

EV_SCHEMA = (
    "event_id bigint, userid string, timestamp bigint, label int, weight double, pos_bias double, "
    "item_bias double, item_var string, features array<string>"
)
PRIOR_SCHEMA = "userid string, interest string, mean double, var double, obs double, pos double"


def _ev(spark, rows):
    full = [(i, "u", 100 + i, lab, w, pb, ib, iv, ["i"]) for i, (lab, w, pb, ib, iv) in enumerate(rows)]
    return spark.createDataFrame(full, EV_SCHEMA)


CASES = [
    ([(1, 1.0, 0.0, 0.0, "0")], (0.401058, 0.806315, 1, 1)),
    ([(0, 1.0, 0.0, 0.0, "0")], (-0.401058, 0.806315, 1, 0)),
    ([(0, 1.0, 0.5, 0.0, "0")], (-0.5, 0.8, 1, 0)),
    ([(0, 2.0, 0.5, 0.0, "0")], (-0.802116, 0.675484, 1, 0)),
    ([(1, 1.0, 0.0, 0.0, "docid:0:0.5:0")], (0.366072, 0.811647, 1, 1)),
    ([(1, 1.0, 0.0, 0.0, "0"), (0, 2.0, 0.0, 0.0, "0")], (-0.404552, 0.574643, 2, 1)),
    ([(0, 2.0, 0.0, 0.0, "0"), (1, 1.0, 0.0, 0.0, "0")], (-0.398032, 0.581134, 2, 1)),
    ([(1, 1.0, 0.0, -10.0, "19")], (0.5, 0.8, 1, 1)),
]


finite = st.floats(min_value=-30, max_value=30, allow_nan=False)


def test_merging_events_in_batches_equals_one_merge(spark, sf001, tmp_path):
    from audiencelab.plans import sessions as SS

    events = spark.read.parquet(f"{sf001}/training_events.parquet").select(*SS.EVENT_COLUMNS)
    a, b = events.randomSplit([0.5, 0.5], seed=3)
    path = str(tmp_path / "t")
    SS.merge_events(None, a).write.parquet(path)
    SS.merge_events(spark.read.parquet(path), b).write.mode("append").parquet(path)
    SS.merge_events(spark.read.parquet(path), events).write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("event_id").distinct().count() == events.select("event_id").distinct().count()
