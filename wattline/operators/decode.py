"""Decode routed payloads into typed readings, keeping every rejected row.

Input is ``receive_stamp`` output (``sensor_id, TS_RECV, value``).  The rule
is the same for every profile:

* drop trailing commas, split on commas, trim spaces around each token;
* a null or empty payload, or the wrong number of tokens, is ``field_count``;
* a numeric token that is not an ASCII decimal number (NaN and Infinity
  allowed), or an integer field that is not a whole number in INT range, is
  ``bad_value``;
* text fields keep the token exactly as split, untrimmed.

Accepted rows carry the typed fields and a null ``reason``; rejected rows carry
null fields, the ``reason`` and the payload.  Accepted plus rejected rows equal
the input rows, so nothing is silently lost.  Windowed jobs additionally reject
accepted rows whose device time is unusable as ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline import settings
from wattline.functions.payload import is_whole_int, number, payload_pattern, strip_trailing_commas, tokens
from wattline.operators.profiles import Profile

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
BAD_TIME = "bad_time"


def _split(stamped: DataFrame, keep: list[str], payload: str) -> DataFrame:
    """Strip and split each payload once; per-field projections read the array."""
    body = strip_trailing_commas(F.col(payload))
    return stamped.select(*keep, F.col(payload).alias("payload"), body.alias("_body")).select(
        *keep, "payload", "_body", tokens(F.col("_body")).alias("_tokens")
    )


def _field_values(profile: Profile) -> list[Column]:
    """Typed value of each field, read from the split tokens."""
    values = []
    for i, field in enumerate(profile.fields):
        token = F.get(F.col("_tokens"), i)
        if field.kind == "text":
            values.append(token)
        elif field.kind == "int":
            value = number(token)
            values.append(F.when(is_whole_int(value), value.cast("int")))
        else:
            values.append(number(token))
    return values


def _rejection_reason(profile: Profile) -> Column:
    """The rejection reason of a split payload, null when it is accepted."""
    kinds = [f.kind for f in profile.fields]
    ok = F.coalesce(F.col("_body").rlike(payload_pattern(kinds)), F.lit(False))
    for i, field in enumerate(profile.fields):
        if field.kind == "int":
            ok = ok & is_whole_int(number(F.get(F.col("_tokens"), i)))
    count_ok = (
        F.col("payload").isNotNull()
        & (F.col("payload") != F.lit(""))
        & (F.size("_tokens") == F.lit(len(profile.fields)))
    )
    return F.when(~count_ok, F.lit(FIELD_COUNT)).when(~ok, F.lit(BAD_VALUE))


def _with_reason(split: DataFrame, keep: list[str], reason: Column) -> DataFrame:
    """Attach the rejection reason as the output of a one-row generator.

    A filter on the reason (accepted rows, rejected rows) cannot be pushed
    below a generator, so the payload is validated once; a plain projection
    would let Catalyst copy the validation into every pushed-down predicate.
    """
    return split.select(*keep, "payload", "_tokens", F.inline(F.array(F.struct(reason.alias("reason")))))


def decode(stamped: DataFrame, profile: Profile, payload: str = "value") -> DataFrame:
    """Decode every row; see the module docstring.

    Columns: the input's columns other than ``payload``, the profile's fields,
    ``reason`` and ``payload`` (the raw text of every row, accepted or not).
    """
    keep = [c for c in stamped.columns if c != payload]
    checked = _with_reason(_split(stamped, keep, payload), keep, _rejection_reason(profile))
    accepted_row = F.col("reason").isNull()
    return checked.select(
        *keep,
        *[F.when(accepted_row, v).cast(f.spark_type).alias(f.name)
          for v, f in zip(_field_values(profile), profile.fields)],
        "reason",
        "payload",
    )


def decode_by_channel(stamped: DataFrame, profiles: tuple[Profile, ...], payload: str = "value") -> DataFrame:
    """Decode rows of several profiles in one pass, choosing the profile by ``channel``.

    Only the time and the rejection reason are kept, in a layout common to all
    profiles: the input's columns other than ``payload``, ``profile`` (the
    profile's type), ``TS``, ``reason`` and ``payload``.  Rows on channels of no
    listed profile are dropped.  One scan serves every profile, where separate
    decodes would read the messages once per profile.
    """
    keep = [c for c in stamped.columns if c != payload]
    channels = [p.channel for p in profiles]
    split = _split(stamped.where(F.col("channel").isin(channels)), keep, payload)
    kind = reason = ts = None
    for p in profiles:
        this = F.col("channel") == F.lit(p.channel)
        time = _field_values(p)[p.field_names.index("TS")]
        kind = F.when(this, F.lit(p.type)) if kind is None else kind.when(this, F.lit(p.type))
        reason = F.when(this, _rejection_reason(p)) if reason is None else reason.when(this, _rejection_reason(p))
        ts = F.when(this, time) if ts is None else ts.when(this, time)
    checked = _with_reason(split, keep, reason)
    return checked.select(
        *keep, kind.alias("profile"), F.when(F.col("reason").isNull(), ts).alias("TS"), "reason", "payload"
    )


def as_decoded(decoded: DataFrame) -> DataFrame:
    """Present :func:`decode` output with ``raw`` = payload on rejected rows only."""
    cols = [c for c in decoded.columns if c != "payload"]
    return decoded.select(*cols, F.when(F.col("reason").isNotNull(), F.col("payload")).alias("raw"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted readings only, without ``reason`` and ``payload``."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "payload", "raw")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def strict(decoded: DataFrame) -> DataFrame:
    """Accepted readings; the job fails on the first rejected payload."""
    failure = F.raise_error(
        F.concat(F.lit("rejected payload ("), F.col("reason"), F.lit(") from sensor "),
                 F.coalesce(F.col("sensor_id"), F.lit("?")))
    )
    checked = decoded.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure))
    return checked.drop("reason", "payload", "raw")


# Timestamps count microseconds in 64 bits.
LAST_SECOND = 9.2e12


def bad_time(
    ts: Column | None = None,
    ts_recv: Column | None = None,
    lead_tolerance: float | None = settings.LEAD_TOLERANCE_SECONDS,
) -> Column:
    """True when a device time cannot place a reading in a window.

    Null, NaN, infinite or unrepresentable times, and times more than ``lead_tolerance`` seconds
    ahead of the receive time (a fast clock that would drag the watermark of
    the whole fleet forward), are unusable.  ``lead_tolerance=None`` checks
    only that the time is a finite number that a timestamp can hold.
    """
    ts = F.col("TS") if ts is None else ts
    ts_recv = F.col("TS_RECV") if ts_recv is None else ts_recv
    unusable = ts.isNull() | F.isnan(ts) | (F.abs(ts) > F.lit(LAST_SECOND))
    if lead_tolerance is None:
        return unusable
    return unusable | ((ts - ts_recv) > F.lit(lead_tolerance))


def with_time_check(decoded: DataFrame,
                    lead_tolerance: float | None = settings.LEAD_TOLERANCE_SECONDS) -> DataFrame:
    """Mark accepted rows with an unusable device time as ``bad_time``."""
    return decoded.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & bad_time(lead_tolerance=lead_tolerance), F.lit(BAD_TIME))
        .otherwise(F.col("reason")),
    )


def quarantine_rows(decoded: DataFrame, profile_name: str) -> DataFrame:
    """Rejected rows in the reject-table layout: sensor_id, profile, reason, TS_RECV, raw."""
    return rejected(decoded).select(
        "sensor_id", F.lit(profile_name).alias("profile"), "reason", "TS_RECV", F.col("payload").alias("raw")
    )
