-- Every topic record.
SELECT msg_offset, topic_partition, published_at, value FROM quake_messages
