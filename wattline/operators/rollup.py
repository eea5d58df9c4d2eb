"""Per-sensor, per-window summaries of decoded readings.

A rollup groups readings by ``sensor_id`` and an epoch-aligned tumbling window
of the device time, and applies a profile's formulas.  Formulas come in two
parts: ``aggregates`` (evaluated once per group, all in one ``agg`` so there is
a single shuffle with map-side partial aggregation) and ``outputs`` (evaluated
on the aggregated row).  "First" and "last" reading values follow the order
``(TS, TS_RECV)``; they are taken from one ``min``/``max`` over a struct per
rollup rather than one ``min_by`` per column.

Column pruning removes any aggregate whose output is not selected, so partial
views of the rollup (only the means, only the counters) cost only what they read.
The same functions serve batch history and streaming input; a stream adds a
watermark on ``eventTime`` and runs in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline import settings

# Means reported by the meter rollup: frequency, phase voltages, and the total
# and per-phase real power, current, reactive power and apparent power.
METER_MEANS = (
    "F", "W", "W1", "W2", "W3", "V1", "V2", "V3", "A", "A1", "A2", "A3",
    "VAR", "VAR1", "VAR2", "VAR3", "VA", "VA1", "VA2", "VA3",
)
# Power factors as (name, real power mean, apparent power mean).
METER_POWER_FACTORS = (("PF", "W", "VA"), ("PF1", "W1", "VA1"), ("PF2", "W2", "VA2"), ("PF3", "W3", "VA3"))
# Energy counters reported at their closing value.
METER_COUNTERS = ("FwdVAh", "FwdVARhC", "FwdVARhR", "FwdWh")


def event_time(ts: Column | None = None) -> Column:
    """Timestamp of an epoch-second double (default column ``TS``), rounded to
    the microsecond but never into the next minute.  Null for null, NaN, infinite
    or out-of-range times.
    """
    ts = F.col("TS") if ts is None else ts
    last = (F.floor(ts / 60).cast("double") + 1) * F.lit(60_000_000.0) - 1
    micros = F.least(F.rint(ts * F.lit(1_000_000.0)), last)
    finite = ts.isNotNull() & ~F.isnan(ts) & (F.abs(ts) != F.lit(float("inf")))
    return F.when(finite, F.timestamp_micros(micros.try_cast("bigint")))


def with_event_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("eventTime", event_time())


def window_seconds_expr(window: Column) -> Column:
    """Window start as epoch seconds (a double)."""
    return F.unix_micros(window.getField("start")) / F.lit(1_000_000.0)


@dataclass(frozen=True)
class RollupSpec:
    """Formulas of one profile's rollup; see the module docstring."""

    aggregates: tuple[Column, ...]
    outputs: tuple[Column, ...]


def meter_spec(window_seconds: int = settings.WINDOW_SECONDS,
               sample_rate_hz: float = settings.SAMPLE_RATE_HZ,
               compat: bool = False) -> RollupSpec:
    """The per-minute power summary.

    Means skip nulls and propagate NaN; power factor is the ratio of mean real
    to mean apparent power (null when either is null or apparent power is 0);
    ``srl`` comes from the first reading and ``TS_RECV`` and the counters from
    the last; ``delta_FwdWh`` is the counter growth inside the window and
    ``data_percent`` the rows received per expected row, uncapped.  With
    ``compat`` the three non-real counters repeat the real-energy counter, the
    layout of existing rollup tables that stored them that way.
    """
    expected = float(window_seconds) * float(sample_rate_hz)
    aggregates = (
        F.min(F.struct("TS", "TS_RECV", "srl", "FwdWh")).alias("_first"),
        F.max(F.struct("TS", "TS_RECV", *METER_COUNTERS)).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(c) for c in METER_MEANS],
    )
    counters = [
        (F.col("_last.FwdWh") if compat and c != "FwdWh" else F.col(f"_last.{c}")).alias(c)
        for c in METER_COUNTERS
    ]
    outputs = (
        F.col("sensor_id"),
        F.col("_first.srl").alias("srl"),
        *[F.col(c) for c in METER_MEANS],
        *[F.try_divide(F.col(w), F.col(va)).alias(pf) for pf, w, va in METER_POWER_FACTORS],
        F.col("_last.TS_RECV").alias("TS_RECV"),
        *counters,
        (F.col("_last.FwdWh") - F.col("_first.FwdWh")).alias("delta_FwdWh"),
        ((F.col("rows") / F.lit(expected)) * F.lit(100.0)).alias("data_percent"),
        F.col("TS"),
    )
    return RollupSpec(aggregates, outputs)


def temperature_spec() -> RollupSpec:
    """Per-minute zone temperature: mean temperature, first location, last receive time."""
    aggregates = (
        F.min(F.struct("TS", "TS_RECV", "Zone", "Lane", "room")).alias("_first"),
        F.max(F.struct("TS", "TS_RECV")).alias("_last"),
        F.avg("temperature").alias("temperature"),
    )
    outputs = (
        F.col("sensor_id"),
        F.col("_last.TS_RECV").alias("TS_RECV"),
        F.col("_first.Zone").alias("Zone"),
        F.col("_first.Lane").alias("Lane"),
        F.col("_first.room").alias("room"),
        F.col("temperature"),
        F.col("TS"),
    )
    return RollupSpec(aggregates, outputs)


def climate_spec() -> RollupSpec:
    """Per-minute climate of a node: mean temperature, humidity and battery voltage."""
    means = ("temperature", "humidity", "battery_voltage")
    return RollupSpec(
        (F.max(F.struct("TS", "TS_RECV")).alias("_last"), *[F.avg(c).alias(c) for c in means]),
        (F.col("sensor_id"), F.col("id"), F.col("_last.TS_RECV").alias("TS_RECV"), *[F.col(c) for c in means], F.col("TS")))


def formula_rollup(
    readings: DataFrame,
    aggregates: Sequence[Column | str],
    outputs: Sequence[Column | str] | None = None,
    window: str = settings.WINDOW,
    lateness: str | None = None,
    keys: Sequence[str] = ("sensor_id",),
) -> DataFrame:
    """Group readings by ``keys`` and tumbling window and apply formulas.

    ``aggregates`` are aggregate Columns or Spark SQL strings; ``outputs`` (if
    given) are evaluated on the aggregated rows, where ``TS`` holds the window
    start in epoch seconds.  ``readings`` must carry ``eventTime``; with
    ``lateness`` a watermark is declared on it (streams).
    """
    aggs = [F.expr(a) if isinstance(a, str) else a for a in aggregates]
    if not aggs:
        raise ValueError("a rollup needs at least one aggregate")
    source = readings.withWatermark("eventTime", lateness) if lateness else readings
    grouped = source.groupBy(*keys, F.window("eventTime", window).alias("window")).agg(*aggs)
    grouped = grouped.withColumn("TS", window_seconds_expr(F.col("window"))).drop("window")
    if outputs is None:
        return grouped
    return grouped.select(*[F.expr(o) if isinstance(o, str) else o for o in outputs])


def meter_rollup(readings: DataFrame, window: str = settings.WINDOW, lateness: str | None = None,
                 window_seconds: int = settings.WINDOW_SECONDS,
                 sample_rate_hz: float = settings.SAMPLE_RATE_HZ, compat: bool = False,
                 keep_rows: bool = False) -> DataFrame:
    """The 34-column meter rollup of time-checked meter readings with ``eventTime``."""
    spec = meter_spec(window_seconds, sample_rate_hz, compat)
    outputs = list(spec.outputs)
    if keep_rows:
        outputs.insert(-1, F.col("rows"))
    return formula_rollup(readings, spec.aggregates, outputs, window, lateness)


def temperature_rollup(readings: DataFrame, window: str = settings.WINDOW,
                       lateness: str | None = None) -> DataFrame:
    """The 7-column zone-temperature rollup of time-checked readings with ``eventTime``."""
    spec = temperature_spec()
    return formula_rollup(readings, spec.aggregates, spec.outputs, window, lateness)


def climate_rollup(readings: DataFrame, window: str = settings.WINDOW, lateness: str | None = None) -> DataFrame:
    """The 7-column climate rollup of time-checked readings with ``eventTime``, one row
    per gateway, node and window."""
    spec = climate_spec()
    return formula_rollup(readings, spec.aggregates, spec.outputs, window, lateness, keys=("sensor_id", "id"))


def tumbling_window(readings: DataFrame, window: str = settings.WINDOW) -> DataFrame:
    """Each reading with its epoch-aligned, half-open window ``[start, end)``."""
    windowed = readings.select("sensor_id", "TS", F.window("eventTime", window).alias("w"))
    return windowed.select("sensor_id", "TS", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"))
