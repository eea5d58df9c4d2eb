"""Keyed state that turns judged climate readings into notices of lasting faults.

The state of a target and alert type is the run of equal verdicts that it is in, the
verdict that settled last, and the readings that the watermark has not reached yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

NOTICE = "target_id string, type string, level string, event string, since double, TS double"
STATE = "alerting boolean, since double, settled boolean, reported boolean, times array<double>, raised array<boolean>"


def settle(times: np.ndarray, raised: np.ndarray, hold: float, state: tuple) -> tuple[list[tuple[str, float, float]], tuple]:
    """Notices (event, since, TS) of readings in time order, and the state after them.

    ``state`` is the current run's verdict and start, whether it has settled, and whether
    the last settled run was a fault.  Only runs, not readings, are walked through.
    """
    alerting, since, settled, reported = state
    found = []
    starts = np.flatnonzero(np.append(True, raised[1:] != raised[:-1])) if len(times) else []
    for first, end in zip(starts, [*starts[1:], len(times)]):
        if since is None or raised[first] != alerting:
            alerting, since, settled = bool(raised[first]), float(times[first]), False
        at = first + np.searchsorted(times[first:end], since + hold)
        if not settled and at < end:
            settled = True
            if alerting != reported:
                reported = alerting
                found.append(("started" if alerting else "ended", since, float(times[at])))
    return found, (alerting, since, settled, reported)


def fault_notices(judged: DataFrame, hold_seconds: float) -> DataFrame:
    """Notices from a stream of target_id, type, level, TS, alerts and eventTime.

    ``eventTime`` carries the watermark.  A time counts as alerting if any of its readings
    does; repeated readings change nothing.  Readings that come when the watermark has
    passed them are late and left out.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *last, times, raised = state.get if state.exists else (None, None, False, False, [], [])
        new = [b[["TS", "alerts"]] for b in batches]
        waiting = pd.concat([pd.DataFrame({"TS": np.array(times, float), "alerts": np.array(raised, int)}), *new])
        waiting = waiting.groupby("TS", sort=True)["alerts"].max()
        times, raised = waiting.index.to_numpy(), waiting.to_numpy() > 0
        reached = state.getCurrentWatermarkMs()
        ready = int(np.searchsorted(np.floor(times * 1000), reached, side="right"))
        found, last = settle(times[:ready], raised[:ready], hold_seconds, tuple(last))
        state.update((*last, times[ready:].tolist(), raised[ready:].tolist()))
        if ready < len(times):  # wake up when the watermark gets to the next reading
            state.setTimeoutTimestamp(max(int(np.floor(times[ready] * 1000)) - 1, reached + 1 if reached else 1))
        if found:
            yield pd.DataFrame([(*key, *f) for f in found], columns=["target_id", "type", "level", "event", "since", "TS"])

    return judged.groupBy("target_id", "type", "level").applyInPandasWithState(run, NOTICE, STATE, "append", GroupStateTimeout.EventTimeTimeout)
