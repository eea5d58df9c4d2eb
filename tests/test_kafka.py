"""Options of the Kafka source, checked on a session that only takes notes."""

import pytest

from wattline.sources.kafka import read_kafka


class Notes:
    """Stands in for a Spark session: keeps what a reader is told."""

    def __init__(self):
        self.told = {}
        self.read, self.readStream = self, self

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def load(self):
        return self.told


BASIC = {"format": "kafka", "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "data", "startingOffsets": "earliest"}


def test_streams_start_at_the_earliest_record():
    assert read_kafka(Notes(), bootstrap_servers="a:9092,b:9092", streaming=True) == BASIC


def test_batches_end_at_the_latest_record():
    assert read_kafka(Notes(), bootstrap_servers="a:9092,b:9092") == BASIC | {"endingOffsets": "latest"}


def test_given_options_win():
    given = {"startingOffsets": '{"data":{"0":5}}', "maxOffsetsPerTrigger": "1000", "kafka.security.protocol": "SSL"}
    assert read_kafka(Notes(), bootstrap_servers="a:9092,b:9092", topic="other", streaming=True, options=given) == BASIC | {"subscribe": "other"} | given


def test_a_source_is_required():
    with pytest.raises(ValueError, match="bootstrap_servers or path"):
        read_kafka(Notes())
