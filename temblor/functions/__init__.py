"""Column functions: clocks, labels, URLs and the message codec."""

from temblor.functions.clocks import (
    epoch_ms_to_timestamp, timestamp_to_epoch_ms, utc_date, utc_hour, utc_text, window_start,
)
from temblor.functions.text import (
    coordinates_text, hour_label, hover_text, html_escape, plain_double_text, request_url,
)

__all__ = [
    "coordinates_text", "epoch_ms_to_timestamp", "hour_label", "hover_text", "html_escape",
    "plain_double_text", "request_url", "timestamp_to_epoch_ms", "utc_date", "utc_hour",
    "utc_text", "window_start",
]
