"""Sources and sinks: landed tables, the event table, message folders and the feed service."""
