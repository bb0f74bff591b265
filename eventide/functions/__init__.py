"""Column expressions shared by the operators (all JVM-side built-ins)."""

from eventide.functions.keys import (
    bucket_of,
    bucket_range,
    path_md5,
    row_key,
    row_key_time_ms,
)
from eventide.functions.time import (
    epoch_ms_to_date,
    epoch_ms_to_text,
    epoch_ms_to_timestamp,
    local_text_to_epoch_ms,
    ms_literal,
)

__all__ = [
    "bucket_of",
    "bucket_range",
    "epoch_ms_to_date",
    "epoch_ms_to_text",
    "epoch_ms_to_timestamp",
    "local_text_to_epoch_ms",
    "ms_literal",
    "path_md5",
    "row_key",
    "row_key_time_ms",
]
