"""Sensor profiles: the payload layout and the rollup formulas of each kind.

A profile is named ``<type>_<channel>`` after the registry's channel numbers.
Its ``fields`` give the payload layout in wire order; the decoded reading is
``sensor_id, TS_RECV`` followed by those fields.  Profiles with a rollup carry
their per-window formulas in :mod:`wattline.operators.rollup`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Registry channel number -> topic type.  Other channels have an empty type.
CHANNEL_TYPES = {1: "rish", 3: "sch", 5: "temp", 7: "dht"}

# Power-meter payload fields in wire order: serial, device time, whole-meter
# apparent/real/reactive power, power factor, line-line and line-neutral volts,
# current, frequency; then the same seven measures for phases 1, 2 and 3; then
# the four cumulative energy counters.
METER_FIELDS = (
    "srl", "TS",
    "VA", "W", "VAR", "PF", "VLL", "VLN", "A", "F",
    "VA1", "W1", "VAR1", "PF1", "V12", "V1", "A1",
    "VA2", "W2", "VAR2", "PF2", "V23", "V2", "A2",
    "VA3", "W3", "VAR3", "PF3", "V31", "V3", "A3",
    "FwdVAh", "FwdWh", "FwdVARhR", "FwdVARhC",
)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "double", "int" (a whole number written as int or double) or "text"

    @property
    def spark_type(self) -> T.DataType:
        return {"double": T.DoubleType(), "int": T.IntegerType(), "text": T.StringType()}[self.kind]


@dataclass(frozen=True)
class Profile:
    name: str
    type: str
    channel: int
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Schema of an accepted reading: sensor_id, TS_RECV, then the fields."""
        return T.StructType(
            [T.StructField("sensor_id", T.StringType(), False),
             T.StructField("TS_RECV", T.DoubleType(), False)]
            + [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        )


METER = Profile("sch_3", "sch", 3, tuple(Field(n, "double") for n in METER_FIELDS))

TEMPERATURE = Profile(
    "temp_5", "temp", 5,
    (Field("TS", "double"), Field("Zone", "int"), Field("Lane", "int"),
     Field("room", "text"), Field("temperature", "double")),
)

CLIMATE = Profile(
    "dht_7", "dht", 7,
    (Field("TS", "double"), Field("id", "double"), Field("temperature", "double"),
     Field("humidity", "double"), Field("battery_voltage", "double")),
)

PROFILES = {p.name.lower(): p for p in (METER, TEMPERATURE, CLIMATE)}
BY_TYPE = {p.type: p for p in (METER, TEMPERATURE, CLIMATE)}


def profile(name: str) -> Profile:
    """Look a profile up by name (``sch_3``) or type (``sch``), ignoring case."""
    key = name.strip().lower()
    if key in PROFILES:
        return PROFILES[key]
    if key in BY_TYPE:
        return BY_TYPE[key]
    raise KeyError(f"unknown sensor profile {name!r}; known: {sorted(PROFILES)}")
