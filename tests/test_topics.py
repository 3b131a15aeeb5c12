"""Test topic resolution. No broker is started, so Kafka tests cover only options and columns."""

import pytest

from postflow.schemas import MESSAGE_COLUMNS
from postflow.sources.topics import FolderTopic, from_kafka, open_topic, to_kafka
from postflow.streaming.runner import start_foreach_batch
from tests.builders import START, create_table_df, create_df, tagged
from tests.results import values


def test_location_without_scheme_opens_folder_topic(spark, folder):
    assert isinstance(open_topic(spark, folder), FolderTopic)


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/tagged?kafka.group.id=board"
    )
    assert topic.read_options().items() >= {
        ("kafka.bootstrap.servers", "a.example:9092,b.example:9092"),
        ("subscribe", "tagged"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
        ("kafka.group.id", "board"),
    }
    assert topic.write_options()["topic"] == "tagged"


def test_kafka_max_offsets_per_trigger_has_overridable_default(spark):
    location = "kafka://a.example:9092/tagged"
    assert int(open_topic(spark, location).stream_options()["maxOffsetsPerTrigger"]) > 0
    custom_topic = open_topic(spark, f"{location}?maxOffsetsPerTrigger=7")
    assert custom_topic.stream_options()["maxOffsetsPerTrigger"] == "7"


def test_folder_backlog_is_read_in_bounded_batches_in_offset_order(
    spark, folder, as_if_large
):
    topic = FolderTopic(spark, f"{folder}-topic", max_batch_bytes=1)
    batches = []
    messages = [tagged(sent=second) for second in range(40)]
    topic.publish(create_table_df(spark, "tagged_messages", reversed(messages)))
    start_foreach_batch(
        topic.stream(),
        lambda batch, _: batches.append(values(batch, "log_offset")),
        folder,
    ).awaitTermination()
    assert len(batches) > 1
    assert sum(batches, []) == [message["log_offset"] for message in messages]


@pytest.mark.parametrize("location", ["kafka://a.example:9092", "kafka:///tagged"])
def test_kafka_location_requires_brokers_and_topic_name(spark, location):
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, location)


def test_kafka_records_convert_to_and_from_messages(spark):
    record = (b"1", b"{}", 3, 2**33, START)
    columns = ("key", "value", "partition", "offset", "timestamp")
    messages = from_kafka(create_df(spark, [record], *columns))
    assert values(messages, *MESSAGE_COLUMNS) == [record]
    assert values(to_kafka(messages), "key", "value") == [record[:2]]
