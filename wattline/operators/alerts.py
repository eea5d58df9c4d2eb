"""Battery and temperature alert rules for climate readings.

Each rule is a Column predicate, so a reading is tested by every rule in one
pass and yields zero to two alert rows (the battery rule is independent; the
two temperature rules exclude each other).  Rules are stateless: a lasting
fault alerts on every reading, repeats included.  Null and NaN values raise no
alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each alert type's level and the value that it judges.
LEVELS = {"BatteryVoltage": "warn", "FaultyTemperature": "warn", "AnomalousTemperature": "danger"}
JUDGED = {"BatteryVoltage": "battery_voltage", "FaultyTemperature": "temperature", "AnomalousTemperature": "temperature"}
ALERT_COLUMNS = ("sensor_id", "TS", "TS_RECV", "target_id", "level", "type", "title", "description")


@dataclass(frozen=True)
class Thresholds:
    battery_low: float = 3.1        # volts; at or below is low
    temperature_low: float = 7.0    # degrees; at or below is implausible
    temperature_high: float = 80.0  # degrees; above is implausible
    temperature_hot: float = 32.0   # degrees; above (and not implausible) may be a fire


def target_id(sensor_id: Column, node_id: Column) -> Column:
    """``<sensor_id>_<id>`` with the node id written as a double (``n1_3.0``)."""
    return F.concat(sensor_id, F.lit("_"), node_id.cast("string"))


def _known(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def _alert(target: Column, kind: str, title: str, text: Column) -> Column:
    return F.struct(
        F.lit(LEVELS[kind]).alias("level"),
        F.lit(kind).alias("type"),
        F.lit(title).alias("title"),
        F.concat(F.lit("["), target, F.lit("]"), text).alias("description"),
    )


def rule_predicates(t: Thresholds = Thresholds()) -> dict[str, Column]:
    """Alert type -> predicate over ``temperature`` and ``battery_voltage``."""
    temp = F.col("temperature")
    volts = F.col("battery_voltage")
    return {
        "BatteryVoltage": _known(volts) & (volts <= F.lit(t.battery_low)),
        "FaultyTemperature": _known(temp) & ((temp > F.lit(t.temperature_high)) | (temp <= F.lit(t.temperature_low))),
        "AnomalousTemperature": _known(temp) & (temp > F.lit(t.temperature_hot)) & (temp <= F.lit(t.temperature_high)),
    }


def alert_records(readings: DataFrame, thresholds: Thresholds = Thresholds(),
                  types: tuple[str, ...] | None = None) -> DataFrame:
    """Alerts raised by climate readings (``sensor_id, TS, TS_RECV, id,
    temperature, battery_voltage``).

    ``types`` limits the rules applied (default: all three).
    Columns: sensor_id, TS, TS_RECV, target_id, level, type, title, description.
    """
    rules = rule_predicates(thresholds)
    target = F.col("target_id")
    reading = F.concat(F.lit("[Temperature:"), F.col("temperature").cast("string"), F.lit("]"))
    candidates = {
        "BatteryVoltage": _alert(
            target, "BatteryVoltage", "Sensor Battery Low",
            F.lit("The sensor's battery is low. Need to be charged. Please replace the battery and charge it."),
        ),
        "FaultyTemperature": _alert(
            target, "FaultyTemperature", "Faulty Temperature Sensor",
            F.concat(F.lit("Temperature sensor is giving false value: "), reading),
        ),
        "AnomalousTemperature": _alert(
            target, "AnomalousTemperature", "Anomalous Temperature Detected!",
            F.concat(F.lit("Unusual temperature readings found (might be fire): "), reading),
        ),
    }
    chosen = [k for k in candidates if types is None or k in types]
    with_target = readings.select(
        "sensor_id", "TS", "TS_RECV", "temperature", "battery_voltage",
        target_id(F.col("sensor_id"), F.col("id")).alias("target_id"),
    )
    raised = F.array_compact(F.array(*[F.when(rules[k], candidates[k]) for k in chosen]))
    return with_target.select("sensor_id", "TS", "TS_RECV", "target_id", F.inline(raised))


def form_encode(text: Column) -> Column:
    """Form encoding of UTF-8 text: letters, digits and ``. - * _`` stay, a space
    becomes ``+`` and every other byte ``%XX``."""
    return F.url_encode(text)


def alert_requests(alerts: DataFrame, base: str) -> DataFrame:
    """Each alert with the GET request that reports it to the alert endpoint."""
    url = F.concat(
        F.lit(base), F.lit("?target_id="), form_encode(F.col("target_id")),
        F.lit("&level="), F.col("level"),
        F.lit("&type="), F.col("type"),
        F.lit("&title="), form_encode(F.col("title")),
        F.lit("&description="), form_encode(F.col("description")),
    )
    return alerts.select(*ALERT_COLUMNS, url.alias("url"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per (target_id, type) with their receive-time range."""
    return alerts.groupBy("target_id", "type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("TS_RECV").alias("first_received"),
        F.max("TS_RECV").alias("last_received"),
    )


def judged_readings(readings: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every reading judged by each alert type: target_id, TS, type, level and alerts (1 or 0).

    Null and NaN values are not judged, and readings without a finite device time are left out.
    """
    checks = F.array_compact(F.array(*[
        F.when(_known(F.col(JUDGED[kind])), F.struct(
            F.lit(kind).alias("type"), F.lit(LEVELS[kind]).alias("level"), rule.cast("bigint").alias("alerts")))
        for kind, rule in rule_predicates(thresholds).items()]))
    return readings.where(F.abs("TS") < F.lit(float("inf"))).select(
        target_id(F.col("sensor_id"), F.col("id")).alias("target_id"), "TS", F.inline(checks))


def notice_requests(notices: DataFrame, base: str) -> DataFrame:
    """Each notice of a fault's start or end with the GET request that reports it."""
    url = F.concat(F.lit(base), F.lit("?target_id="), form_encode(F.col("target_id")), *[
        part for c in ("level", "type", "event", "since") for part in (F.lit(f"&{c}="), F.col(c).cast("string"))])
    return notices.withColumn("url", url)


def alert_episodes(readings: DataFrame, thresholds: Thresholds = Thresholds(), bucket_seconds: int = 60) -> DataFrame:
    """One row per fault: an unbroken run of device times that raise an alert type.

    A time without that alert ends the run, silence does not; times whose judged
    value is null or NaN are left out, as are unusable device times.  ``alerts``
    counts the run's alerts, and ``ongoing`` says whether the target has no later time.

    A run is known by the last quiet time before it.  That time is found inside time
    buckets and carried between them in one row per bucket, so a busy target's
    readings are never put in order in one task.
    """
    keys = ["target_id", "type"]
    times = (
        judged_readings(readings, thresholds)
        .groupBy(*keys, "level", "TS").agg(F.sum("alerts").alias("alerts"))
        .withColumn("quiet", F.when(F.col("alerts") == 0, F.col("TS")))
        .withColumn("bucket", F.floor(F.col("TS") / F.lit(float(bucket_seconds))))
    )
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy(*keys, "bucket").agg(F.max("quiet").alias("quiet"), F.max("TS").alias("TS")).select(
        *keys, "bucket", F.max("quiet").over(earlier).alias("carried"), F.max("TS").over(Window.partitionBy(*keys)).alias("latest"))
    before = F.max("quiet").over(Window.partitionBy(*keys, "bucket").orderBy("TS"))
    runs = times.withColumn("before", before).where(F.col("alerts") > 0).join(carried, [*keys, "bucket"])
    return runs.groupBy(*keys, "level", F.coalesce("before", "carried").alias("after")).agg(
        F.min("TS").alias("first_TS"), F.max("TS").alias("last_TS"), F.sum("alerts").alias("alerts"),
        (F.max("TS") == F.max("latest")).alias("ongoing")).drop("after")
