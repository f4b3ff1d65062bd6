-- Every non-null message value.
SELECT value FROM quake_messages WHERE value IS NOT NULL
