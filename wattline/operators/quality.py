"""Data-quality reports over messages, the registry and stored readings.

Each report is an aggregation that reduces its input before any join:
message counts are pre-aggregated per topic (map-side partial aggregation
absorbs a hot topic) and only then matched against the per-sensor topic table.
Per-sensor orderings (counter resets, missing minutes) are split into time
buckets so that no task ever holds the whole history of a busy sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline import settings
from wattline.operators.rollup import window_seconds_expr


def topic_minute_counts(messages: DataFrame, window: str = settings.WINDOW,
                        lateness: str | None = settings.TOPIC_COUNT_LATENESS) -> DataFrame:
    """Raw messages per topic and receive-time minute, registered or not.

    On a stream the watermark on the receive time lets finished windows be
    appended; on a batch it has no effect.
    """
    source = messages.withWatermark("timestamp", lateness) if lateness else messages
    counted = source.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counted.select("topic", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "messages")


def _per_topic(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_received"),
        F.max("timestamp").alias("last_received"),
    )


def unrouted_topics(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Message topics that no current registry topic equals, with counts and range."""
    return _per_topic(messages).join(topics.select("topic"), "topic", "left_anti")


def sensor_last_seen(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Every registered sensor with its routed message count and last receive time."""
    per_topic = _per_topic(messages).select("topic", "messages", "last_received")
    joined = topics.select("sensor_id", "topic").join(per_topic, "topic", "left")
    return joined.select(
        "sensor_id", "topic",
        F.coalesce(F.col("messages"), F.lit(0).cast("bigint")).alias("messages"),
        "last_received",
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages equal in topic, value and receive time, with their size.

    Nulls count as equal.  Messages are counted by one hash first; only those whose hash
    repeats are shuffled and compared.
    """
    keyed = messages.withColumn("hash", F.xxhash64("topic", "timestamp", "value"))
    repeated = keyed.groupBy("hash").count().where("count > 1").select("hash")
    grouped = keyed.join(repeated, "hash", "left_semi").groupBy("topic", "value", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2)


def clock_skew_report(times: DataFrame, lead_tolerance: float = settings.LEAD_TOLERANCE_SECONDS) -> DataFrame:
    """Per sensor: readings, smallest and largest device lead over receive time,
    and the readings a lead tolerance would reject.

    ``times`` holds ``sensor_id, TS, TS_RECV`` of accepted readings.
    """
    usable = times.where(F.col("TS").isNotNull() & ~F.isnan("TS") & (F.abs("TS") != F.lit(float("inf"))))
    lead = F.col("TS") - F.col("TS_RECV")
    return usable.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(lead).alias("min_lead"),
        F.max(lead).alias("max_lead"),
        F.count(F.when(lead > F.lit(lead_tolerance), F.lit(1))).alias("ahead_rows"),
    )


def reject_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per (profile, reason) and the number of sensors affected."""
    return quarantine.groupBy("profile", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sensor_id").alias("sensors"),
    )


def with_previous_counter(readings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Readings with the real-energy counter of the sensor's previous reading.

    Returns sensor_id, TS, TS_RECV, prev_FwdWh (null for a sensor's first reading) and
    FwdWh; readings without a time or counter are left out.  Readings are ordered per sensor by ``(TS, TS_RECV, FwdWh)``.  The ordering is
    computed inside time buckets of ``bucket_seconds``; the first reading of a
    bucket is compared with the last reading of the sensor's previous non-empty
    bucket, found from one summary row per bucket.
    """
    valid = readings.where(
        F.col("TS").isNotNull() & ~F.isnan("TS") & F.col("FwdWh").isNotNull() & ~F.isnan("FwdWh")
    ).select("sensor_id", "TS", "TS_RECV", "FwdWh",
             F.floor(F.col("TS") / F.lit(float(bucket_seconds))).alias("bucket"))

    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("TS", "TS_RECV", "FwdWh")
    ordered = valid.withColumn("prev_FwdWh", F.lag("FwdWh").over(in_bucket))

    last_of_bucket = valid.groupBy("sensor_id", "bucket").agg(
        F.max(F.struct("TS", "TS_RECV", "FwdWh")).getField("FwdWh").alias("last_FwdWh")
    )
    by_bucket = Window.partitionBy("sensor_id").orderBy("bucket")
    carried = last_of_bucket.select(
        "sensor_id", "bucket", F.lag("last_FwdWh").over(by_bucket).alias("carried_FwdWh")
    )
    joined = ordered.join(carried, ["sensor_id", "bucket"], "left")
    prev = F.coalesce(F.col("prev_FwdWh"), F.col("carried_FwdWh"))
    return joined.select("sensor_id", "TS", "TS_RECV", prev.alias("prev_FwdWh"), "FwdWh")


def counter_resets(readings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Readings whose real-energy counter is below the sensor's previous reading."""
    return with_previous_counter(readings, bucket_seconds).where(F.col("FwdWh") < F.col("prev_FwdWh"))


def location_energy(readings: DataFrame, registry: DataFrame, period_seconds: int = 3600) -> DataFrame:
    """Energy used per building part and period, across window edges and counter resets.

    A reading adds what the counter grew by since the sensor's previous reading,
    however long ago; a reset adds nothing.  Sensors that the registry doesn't list
    share a null location.  Growth is summed per sensor before it meets the registry.
    """
    finite = readings.where(F.abs("FwdWh") < F.lit(float("inf")))
    start = F.floor(F.col("TS") / F.lit(float(period_seconds))).cast("double") * F.lit(float(period_seconds))
    growth = F.greatest(F.col("FwdWh") - F.coalesce("prev_FwdWh", "FwdWh"), F.lit(0.0))
    used = with_previous_counter(finite).groupBy("sensor_id", start.alias("TS")).agg(F.sum(growth).alias("energy"))
    located = registry.groupBy("sensor_id").agg(F.max_by("location", "entry_pos").alias("location"))
    return used.join(located, "sensor_id", "left").groupBy("location", "TS").agg(
        F.sum("energy").alias("energy_Wh"), F.count(F.lit(1)).alias("meters"))


def missing_minutes(keys: DataFrame, window_seconds: int = settings.WINDOW_SECONDS) -> DataFrame:
    """Window starts between a sensor's first and last rollup row that have no row.

    ``keys`` holds the ``(sensor_id, TS)`` keys of a rollup, each once.  Gaps are
    found between consecutive keys of a sensor, so the work is proportional to the
    number of keys plus the number of missing minutes.  A gap is cut into a million
    windows, then a thousand, then one, so that a clock set back by decades makes no
    large array.
    """
    step = float(window_seconds)
    following = Window.partitionBy("sensor_id").orderBy("TS")
    gaps = keys.select("sensor_id", "TS", F.lead("TS").over(following).alias("next_TS")).where(
        F.col("next_TS") - F.col("TS") > F.lit(step)
    )
    first = F.col("TS") + F.lit(step)
    parts = gaps.select("sensor_id", first.alias("TS"), F.round((F.col("next_TS") - first) / F.lit(step)).cast("bigint").alias("windows"))
    for size in (1_000_000, 1_000, 1):
        index = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("windows") - 1) / size)))
        parts = parts.select("sensor_id", "TS", "windows", index.alias("part")).select(
            "sensor_id", (F.col("TS") + F.col("part") * F.lit(size * step)).alias("TS"),
            F.least(F.col("windows") - F.col("part") * size, F.lit(size)).alias("windows"))
    return parts.select("sensor_id", "TS")


def energy_between_windows(readings: DataFrame, window: str = settings.WINDOW) -> DataFrame:
    """Real-energy growth between a sensor's consecutive non-empty windows.

    Together with the growth inside the windows this is the meter's whole
    consumption; it is negative after a counter reset.  ``readings`` has
    ``eventTime``.  Only one row per sensor and window is put in order.
    """
    reading = F.struct("TS", "TS_RECV", "FwdWh")
    ends = readings.groupBy("sensor_id", F.window("eventTime", window).alias("w")).agg(
        F.min(reading).alias("first"), F.max(reading).alias("last"))
    before = Window.partitionBy("sensor_id").orderBy("start")
    return ends.select("sensor_id", window_seconds_expr(F.col("w")).alias("start"), "first", "last").select(
        "sensor_id", F.lag("start").over(before).alias("prev_TS"), F.col("start").alias("TS"),
        (F.col("first.FwdWh") - F.lag("last.FwdWh").over(before)).alias("between_FwdWh"),
    ).where(F.col("prev_TS").isNotNull())
