"""wattline: building-sensor telemetry on Spark.

Raw broker or Kafka messages are routed to sensors through a registry, decoded
into typed power-meter, zone-temperature and climate readings, summarised per
sensor and event-time minute, checked against battery and temperature alert
rules, and upserted into file or JDBC tables.  Every transformation is a
``DataFrame -> DataFrame`` function that works the same on batch and on
Structured Streaming input; only sources and sinks know the difference.
"""

__version__ = "0.1.0"
