"""Delta and Kafka branches: run only where the connector is on the classpath."""

import os

import pytest
from chatlens.streaming.sinks import UpsertSink


def has_format(spark, fmt: str, **options) -> bool:
    try:
        reader = spark.read.format(fmt)
        for key, value in options.items():
            reader = reader.option(key, value)
        reader.load(os.devnull).schema
        return True
    except Exception as error:
        missing = ("DATA_SOURCE_NOT_FOUND", "Failed to find data source", "ClassNotFound")
        return not any(text in str(error) for text in missing)


def test_kafka_source_available(spark):
    if not has_format(spark, "kafka"):
        pytest.skip("the Kafka connector is not on the classpath")
    from chatlens.sources.envelopes import read_envelope_stream

    stream = read_envelope_stream(spark, "chat-messages", fmt="kafka",
                                  options={"kafka.bootstrap.servers": "localhost:9092"})
    assert stream.columns == ["topic_partition", "topic_offset", "broker_ts", "key", "value"]
