-- Every message, offset and value.
SELECT msg_offset, value FROM quake_messages
