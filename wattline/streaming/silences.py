"""Keyed state that notices when a sensor falls silent, without a message from it.

The state of a sensor is the receive time of its last message, whether its silence since
then was reported, and the messages that the watermark has not reached yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SILENCE = "sensor_id string, topic string, last_ms bigint, resumed_ms bigint"
STATE = "last bigint, reported boolean, waiting array<bigint>"


def silences(routed: DataFrame, silence_seconds: float) -> DataFrame:
    """Silences of more than ``silence_seconds`` from a stream of routed messages.

    ``routed`` has sensor_id, topic and timestamp with a watermark, which all sensors move
    on together.  Returns sensor_id, topic, last_received and resumed.  A silence appears
    as soon as the watermark shows it, with a null ``resumed``, and again with the time of
    the next message; the two rows share sensor_id and last_received.  Times count in
    milliseconds, and repeated messages change nothing.
    """
    limit = round(silence_seconds * 1000)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, reported, waiting = state.get if state.exists else (None, False, [])
        times = np.unique(np.concatenate([np.array(waiting, np.int64), *[b["ms"].to_numpy(np.int64) for b in batches]]))
        reached = state.getCurrentWatermarkMs()
        ready = int(np.searchsorted(times, reached, side="right"))
        known = np.concatenate([[] if last is None else [last], times[:ready]]).astype(np.int64)
        long = np.flatnonzero(np.diff(known) > limit)
        found = [(int(known[i]), int(known[i + 1])) for i in long]
        if len(known):
            reported = reported and ready == 0
            last = int(known[-1])
            if not reported and reached - last > limit:
                reported = True
                found.append((last, None))
        state.update((last, reported, times[ready:].tolist()))
        wake = [int(t) - 1 for t in times[ready:ready + 1]] + ([last + limit] if last is not None and not reported else [])
        if wake:
            state.setTimeoutTimestamp(max(min(wake), reached, 1))
        if found:
            rows = pd.DataFrame([(*key, *f) for f in found], columns=["sensor_id", "topic", "last_ms", "resumed_ms"])
            yield rows.astype({"resumed_ms": "Int64"})

    times = routed.select("sensor_id", "topic", "timestamp", F.unix_millis("timestamp").alias("ms"))
    found = times.groupBy("sensor_id", "topic").applyInPandasWithState(run, SILENCE, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("sensor_id", "topic", F.timestamp_millis("last_ms").alias("last_received"), F.timestamp_millis("resumed_ms").alias("resumed"))
