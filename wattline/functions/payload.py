"""Column expressions that split and type comma-separated sensor payloads.

A payload is the text of one reading: fields separated by commas, with no
header and no quoting.  Devices pad tokens with spaces and append stray
trailing commas, so both are tolerated.

Validation is one anchored regular expression over the whole payload, built
from the profile's field kinds, so a row costs one match however many fields
it has; each field is then typed with a plain cast.  Everything here is a
built-in Spark expression, so decoding stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written in ASCII: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; or NaN / Infinity in any
# letter case, optionally signed.  Possessive quantifiers and an atomic group
# leave one way to match each token, so a payload that fails late in a long
# field list is rejected in linear time instead of by exhaustive backtracking.
NUMBER = r"[+-]?+(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+|[+-]?+(?i:nan|infinity)"
# A numeric token with the spaces around it.
_NUMERIC_TOKEN = f" *+(?>{NUMBER}) *+"
# A text token: anything but a comma.
_TEXT_TOKEN = "[^,]*+"

INT_MIN = -2147483648
INT_MAX = 2147483647


def payload_pattern(kinds: Sequence[str]) -> str:
    """Regex that a payload without trailing commas must match in full.

    ``kinds`` lists the field kinds in wire order; ``text`` fields accept any
    token, every other kind a number.
    """
    parts = [_TEXT_TOKEN if k == "text" else _NUMERIC_TOKEN for k in kinds]
    return r"\A" + ",".join(parts) + r"\z"


def strip_trailing_commas(payload: Column) -> Column:
    return F.regexp_replace(payload, r",+\z", "")


def tokens(body: Column) -> Column:
    """Tokens of a payload already stripped of trailing commas; spaces are kept."""
    return F.split(body, ",", -1)


def number(token: Column) -> Column:
    """Double value of a token of a payload that matched its pattern.

    The cast reads every valid form except a signed NaN, which is the only
    valid token it leaves null.
    """
    return F.coalesce(F.trim(token).try_cast("double"), F.lit(float("nan")))


def is_whole_int(value: Column) -> Column:
    """True when a double is a whole number inside the INT range."""
    return F.coalesce(
        ~F.isnan(value)
        & (value >= F.lit(INT_MIN))
        & (value <= F.lit(INT_MAX))
        & (value == F.floor(value)),
        F.lit(False),
    )
