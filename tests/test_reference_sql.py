"""Every job of wattline.plans against its reference SQL run by DuckDB."""

import pytest

from wattline.plans import batch
from support import data_dir


def test_strict_decode_fails_on_the_test_tables(spark):
    with pytest.raises(Exception, match="rejected payload"):
        batch.strict_meter_decode(spark, data_dir("sf0.001")).collect()
