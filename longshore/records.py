"""Broker record schemas and column names shared by all streaming sources and ingestion jobs."""

RECORD_SCHEMA = """
    topic string, partition_no int, msg_offset bigint, appended_at timestamp_ntz,
    msg_key string, msg_value string
"""
COMMIT_SCHEMA = """
    group_name string, topic string, partition_no int, from_offset bigint, until_offset bigint,
    committed_at timestamp_ntz
"""
TOPIC_PARTITION = ["topic", "partition_no"]
POSITION = [*TOPIC_PARTITION, "msg_offset"]
PAYLOAD = "msg_value"
