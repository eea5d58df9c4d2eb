"""Defaults shared by the jobs.  Every job takes these as parameters."""

# Rollup window and the sample rate a healthy meter reports at (rows per second).
WINDOW = "1 minute"
WINDOW_SECONDS = 60
SAMPLE_RATE_HZ = 1.0

# Allowed event-time lateness for streaming rollups.
LATENESS = "5 minutes"

# A reading whose device time is more than this many seconds ahead of its
# receive time is rejected as 'bad_time' before it can move the watermark.
LEAD_TOLERANCE_SECONDS = 60.0

# How long a fault must last, and be gone, before its start and its end are reported.
HOLD_SECONDS = 60.0

# A registered device counts as silent after this many seconds without a message.
SILENCE_SECONDS = 300.0

# Watermark of the raw per-topic message counter (receive time).
TOPIC_COUNT_LATENESS = "1 second"

# Kafka topic that carries all sensor records.
KAFKA_TOPIC = "data"
