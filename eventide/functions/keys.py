"""Row keys of the event log and their salt buckets.

An event-log row key is ``uid[0:2] | yyyyMMddHHmmssSSS | uid[2:8]``: the first
two characters of the user id spread writes over key buckets, the envelope time
in UTC keeps a bucket time-ordered, and six more user characters separate users
within one millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEP = "|"

# Envelope-time format inside the row key.
KEY_TIME_PATTERN = "yyyyMMddHHmmssSSS"

# Digits of the radixes a bucket range may be written in.
RADIX_DIGITS = {10: "0123456789", 16: "0123456789abcdef"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_key(uid: Column | str, log_time_ms: Column | str) -> Column:
    """``uid[0:2]|yyyyMMddHHmmssSSS|uid[2:8]`` of the envelope time in UTC.

    The caller guarantees a uid of at least 8 characters (code points).
    """
    uid = _col(uid)
    return F.concat(
        F.substring(uid, 1, 2),
        F.lit(KEY_SEP),
        F.date_format(F.timestamp_millis(_col(log_time_ms)), KEY_TIME_PATTERN),
        F.lit(KEY_SEP),
        F.substring(uid, 3, 6),
    )


def row_key_time_ms(key: Column | str) -> Column:
    """Epoch milliseconds of the 17 time digits between the two separators (UTC)."""
    digits = F.substring_index(F.substring_index(_col(key), KEY_SEP, 2), KEY_SEP, -1)

    def part(pos: int, n: int) -> Column:
        return F.substring(digits, pos, n).try_cast("int")

    seconds = F.concat(F.substring(digits, 13, 2), F.lit("."), F.substring(digits, 15, 3))
    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        seconds.try_cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when(F.length(digits) == 17, F.unix_millis(ts))


def bucket_of(key: Column | str) -> Column:
    """The salt bucket of a row key: its text before the first separator."""
    return F.substring_index(_col(key), KEY_SEP, 1)


def bucket_range(lo: str, hi: str, radix: int = 16) -> list[str]:
    """Buckets ``lo..hi`` inclusive, in ``radix`` with lower-case digits, padded to ``len(hi)``."""
    if radix not in RADIX_DIGITS:
        raise ValueError(f"bucket radix must be 10 or 16, not {radix}")
    start, stop = int(lo, radix), int(hi, radix)
    width = len(hi)
    if start > stop:
        return []
    digits = RADIX_DIGITS[radix]

    def render(n: int) -> str:
        out = ""
        while n:
            n, d = divmod(n, radix)
            out = digits[d] + out
        return (out or "0").rjust(width, "0")

    return [render(n) for n in range(start, stop + 1)]


def path_md5(path: Column | str) -> Column:
    """Lower-case hex MD5 of a path's UTF-8 bytes, the key of saved file offsets."""
    return F.md5(F.encode(_col(path), "UTF-8"))
