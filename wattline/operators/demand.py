"""Load of meters: its peaks, and the climate that it goes with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.alerts import Thresholds

DAY = 86_400
MINUTE = 60


def peak_demand(minutes: DataFrame, length: int = 15) -> DataFrame:
    """Highest mean load of ``length`` minutes in a row, per meter and UTC day.

    ``minutes`` has sensor_id, TS (a minute's start) and W, one row per meter and minute;
    minutes whose W is null, NaN or infinite count as missing, and a window misses none.
    Returns sensor_id, day, demand_W and TS, the earliest start of such a window.  A window
    belongs to the day in which it starts; its last minutes may lie in the next one, so
    they are copied there and no meter's whole history is put in order in one task.
    """
    last = (length - 1) * 60
    day = lambda ts: F.floor(ts / DAY) * F.lit(float(DAY))
    days = F.explode(F.array_distinct(F.array(day(F.col("TS")), day(F.col("TS") - last))))
    usable = minutes.where(F.abs("W") < F.lit(float("inf"))).select("sensor_id", "TS", "W", days.alias("day"))
    window = Window.partitionBy("sensor_id", "day").orderBy("TS").rowsBetween(0, length - 1)
    full = usable.select("sensor_id", "day", "TS", F.avg("W").over(window).alias("demand_W"), F.max("TS").over(window).alias("end"), F.count("TS").over(window).alias("n"))
    full = full.where((F.col("n") == length) & (F.col("end") - F.col("TS") == last) & (F.col("TS") >= F.col("day")))
    best = full.groupBy("sensor_id", "day").agg(F.max(F.struct("demand_W", (-F.col("TS")).alias("start"))).alias("best"))
    return best.select("sensor_id", "day", "best.demand_W", (-F.col("best.start")).alias("TS"))


def climate_at_reading(meters: DataFrame, climate: DataFrame, registry: DataFrame, t: Thresholds = Thresholds(), bucket_seconds: int = 600) -> DataFrame:
    """Each meter reading with the temperature last measured in the same building part.

    A sensor's building part is the location of its last registry entry.  The measurement
    can be of any age but not later than the reading; of several at the same time the
    highest temperature counts, and implausible ones never do.  climate_TS and temperature
    are null if there is none or the meter is not registered.

    Readings and measurements are put in order inside time buckets, and the last
    measurement is carried between them in one row per bucket.
    """
    located = registry.groupBy("sensor_id").agg(F.max_by("location", "entry_pos").alias("location"))
    plausible = (F.col("temperature") > t.temperature_low) & (F.col("temperature") <= t.temperature_high)
    measured = climate.where(plausible).join(located, "sensor_id").where("location is not null").groupBy("location", "TS").agg(F.max("temperature").alias("temperature"))
    bucket = F.floor(F.col("TS") / bucket_seconds).alias("bucket")
    keys = ["location", "bucket"]
    readings = meters.join(located, "sensor_id", "left").select(*keys[:1], bucket, "TS", F.struct("sensor_id", "TS_RECV", "W").alias("reading"))
    events = readings.withColumn("last", F.lit(None).cast("struct<TS:double,temperature:double>")).unionByName(
        measured.select("location", bucket, "TS", F.struct("TS", "temperature").alias("last")), allowMissingColumns=True)
    earlier = Window.partitionBy("location").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.where("location is not null").groupBy(*keys).agg(F.max("last").alias("last")).select(*keys, F.max("last").over(earlier).alias("carried"))
    until = Window.partitionBy(*keys).orderBy("TS").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("last", F.when(F.col("location").isNotNull(), F.max("last").over(until))).where("reading is not null").join(carried, keys, "left")
    value = F.coalesce("last", "carried")
    return found.select("reading.sensor_id", "TS", "reading.TS_RECV", "reading.W", "location", value["TS"].alias("climate_TS"), value["temperature"].alias("temperature"))


def energy_load_curve(readings: DataFrame) -> DataFrame:
    """Energy used per meter and minute, without gaps: sensor_id, TS, energy_Wh, estimated.

    What a meter's counter grew by between two readings is spread evenly over the time
    between them; where it fell, it was reset and nothing is counted.  Every minute from a
    meter's first to its last reading has a row, ``estimated`` if no reading lies in it.
    Of readings with equal TS the first received counts, so repeated rows change nothing;
    those whose counter is null, NaN or infinite don't count.  ``readings`` has usable times.

    Readings are put in order inside days, and a day's last one is carried to the next.
    """
    finite = readings.where(F.abs("FwdWh") < F.lit(float("inf")))
    counted = finite.groupBy("sensor_id", "TS").agg(F.min(F.struct("TS_RECV", "FwdWh")).alias("r")).select(
        "sensor_id", F.floor(F.col("TS") / DAY).alias("day"), F.struct("TS", "r.FwdWh").alias("now"))
    ends = counted.groupBy("sensor_id", "day").agg(F.max("now").alias("last"))
    carried = ends.select("sensor_id", "day", F.lag("last").over(Window.partitionBy("sensor_id").orderBy("day")).alias("carried"))
    before = F.lag("now").over(Window.partitionBy("sensor_id", "day").orderBy("now.TS"))
    steps = counted.withColumn("before", before).join(carried, ["sensor_id", "day"]).withColumn("before", F.coalesce("before", "carried", "now"))
    minute = lambda ts: F.floor(ts / MINUTE)
    parts = steps.select(
        "sensor_id", F.col("before.TS").alias("since"), F.col("now.TS").alias("until"),
        F.greatest(F.col("now.FwdWh") - F.col("before.FwdWh"), F.lit(0.0)).alias("growth"),
        minute(F.col("before.TS")).alias("first"), minute(F.col("now.TS")).alias("last"))
    for size in (1_000_000, 1_000, 1):  # a gap of years makes no large array
        block = F.explode(F.sequence(F.floor(F.col("first") / size), F.floor(F.col("last") / size)))
        parts = parts.withColumn("block", block).withColumns({
            "first": F.greatest("first", F.col("block") * size), "last": F.least("last", F.col("block") * size + (size - 1))})
    start = F.col("first") * F.lit(float(MINUTE))
    inside = F.greatest(F.least("until", start + MINUTE) - F.greatest("since", start), F.lit(0.0))
    share = F.coalesce(F.try_divide(inside, F.col("until") - F.col("since")), F.lit(0.0))
    return parts.groupBy("sensor_id", start.alias("TS")).agg(
        F.sum(F.col("growth") * share).alias("energy_Wh"), F.every(F.col("first") != minute(F.col("until"))).alias("estimated"))
