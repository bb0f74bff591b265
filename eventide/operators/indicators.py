"""The indicators: page views, exact unique visitors, the user table and retention.

All of them read the typed event schema ``log``:
``log_time_ms, time_ms, date, type, aid, uid, tid, ip`` (plus any identity
columns).  ``aid`` (the app) is the reporting dimension and stays text, so a
NULL app is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_to_date, local_text_to_epoch_ms
from eventide.operators.dedup import first_rows, nulls_last

# The event type that registers a user.
REGISTER_TYPE = "register"

# Retention horizons: users active N calendar days after registering.
RETENTION_DAYS = (3, 5, 7)

# Smallest long, ordering a stored user without a registration time first.
_EARLIEST = -(2**63)


def daily_pv(log: DataFrame, keys: Sequence[str] = ("aid", "date")) -> DataFrame:
    """Page views: every event per app and day, whatever its type."""
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"))


def daily_uv(log: DataFrame, keys: Sequence[str] = ("aid", "date")) -> DataFrame:
    """Exact distinct users per app and day; all NULL users together are one visitor."""
    return daily_pv_uv(log, keys).drop("pv")


def daily_pv_uv(log: DataFrame, keys: Sequence[str] = ("aid", "date")) -> DataFrame:
    """Page views and exact unique visitors per app and day in one row.

    Counting first per ``(app, day, user)`` lets each partition pre-aggregate
    before the shuffle, so a user with a huge share of the events costs one row
    per partition; the second step counts those rows.
    """
    per_user = log.groupBy(*keys, "uid").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.sum("_n").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv"))


def select_registrations(log: DataFrame, register_type: str = REGISTER_TYPE,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Registration events (type equal to ``register_type``, case-sensitive).

    Gives ``aid, uid, tid, reg_time_ms, reg_date`` after the ``keep`` columns.
    """
    return log.where(F.col("type") == register_type).select(
        *keep, "aid", "uid", "tid",
        F.col("time_ms").alias("reg_time_ms"), F.col("date").alias("reg_date"))


def _latest(value: str, time: Column, newest: bool, *ties: Column) -> Column:
    """The value of the latest (or earliest) record where it is not NULL."""
    packed = F.when(F.col(value).isNotNull(), F.struct(time, *ties, F.col(value).alias("v")))
    return (F.max(packed) if newest else F.min(packed))["v"]


def user_table(registrations: DataFrame, keep: str = "last", tz: str = "UTC") -> DataFrame:
    """One row per user from their registrations, column by column.

    ``keep='last'``: the latest registration time, and per column the value of
    the latest registration where it is not NULL, so a later NULL never erases a
    value.  ``keep='first'`` takes the earliest instead.  Ties on time go to the
    greater text for ``last`` and the smaller for ``first``.  NULL users are skipped.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    newest = keep == "last"
    t = F.col("reg_time_ms")
    regs = registrations.where(F.col("uid").isNotNull())
    out = regs.groupBy("uid").agg(
        _latest("aid", t, newest).alias("aid"),
        _latest("tid", t, newest).alias("tid"),
        (F.max(t) if newest else F.min(t)).alias("reg_time_ms"))
    return out.withColumn("reg_date", epoch_ms_to_date("reg_time_ms", tz))


def stored_users(users: DataFrame, tz: str = "UTC") -> DataFrame:
    """A stored user table with its local ``reg_time`` text read as epoch milliseconds."""
    return users.select("uid", "aid", "tid", local_text_to_epoch_ms("reg_time", tz).alias("reg_time_ms"))


def merge_user_table(stored: DataFrame, registrations: DataFrame) -> DataFrame:
    """Update a user table with new registrations, later ones winning column by column.

    ``stored`` has ``uid, aid, tid, reg_time_ms`` (time may be NULL, counting as
    earlier than any registration).  Stored rows and registrations are ordered by
    time; on equal times a registration beats the stored row, and among
    registrations the greater text wins.  A NULL never erases a value.
    """
    old = stored.select("uid", "aid", "tid", "reg_time_ms", F.lit(0).alias("_src"))
    new = registrations.where(F.col("uid").isNotNull()) \
        .select("uid", "aid", "tid", "reg_time_ms", F.lit(1).alias("_src"))
    t = F.coalesce(F.col("reg_time_ms"), F.lit(_EARLIEST))
    both = old.unionByName(new)
    return both.groupBy("uid").agg(
        _latest("aid", t, True, F.col("_src")).alias("aid"),
        _latest("tid", t, True, F.col("_src")).alias("tid"),
        F.max("reg_time_ms").alias("reg_time_ms"))


# A user's state: the latest value of each column with its time; of equal times, a registration
# beats the stored table (``new``) and then the greater text wins.
USER_STATE_SCHEMA = ("uid string, aid_at struct<ms: bigint, new: int, value: string>, "
                     "tid_at struct<ms: bigint, new: int, value: string>, reg_time_ms bigint")


def user_states(users: DataFrame, new: bool) -> DataFrame:
    """``uid, aid, tid, reg_time_ms`` rows as user states, for ``merge_states``; NULL users are skipped."""
    t = F.coalesce(F.col("reg_time_ms"), F.lit(_EARLIEST))
    at = [F.when(F.col(c).isNotNull(), F.struct(t.alias("ms"), F.lit(int(new)).alias("new"), F.col(c).alias("value")))
          .alias(f"{c}_at") for c in ("aid", "tid")]
    return users.where(F.col("uid").isNotNull()).select("uid", *at, "reg_time_ms")


def merge_states(states: DataFrame) -> DataFrame:
    """One state per user.  Merging in parts, in any order or more than once gives the same."""
    return states.groupBy("uid").agg(*[F.max(c).alias(c) for c in ("aid_at", "tid_at", "reg_time_ms")])


def users_of_states(states: DataFrame) -> DataFrame:
    """The user table ``uid, aid, tid, reg_time_ms`` that merged states stand for."""
    return states.select("uid", F.col("aid_at.value").alias("aid"), F.col("tid_at.value").alias("tid"), "reg_time_ms")


def attach_registration(log: DataFrame, users: DataFrame) -> DataFrame:
    """Add each event's user ``reg_time_ms`` and ``reg_date``, matched on ``uid`` alone.

    A left join: events of unknown or NULL users keep NULL.  Adaptive execution
    broadcasts the user table when its measured size allows and otherwise splits
    partitions of very active users (skew join).
    """
    return log.join(users.select("uid", "reg_time_ms", "reg_date"), "uid", "left")


def first_of_day(log: DataFrame, keys: Sequence[str] = ("date", "uid"),
                 columns: Sequence[str] = ("aid", "time_ms")) -> DataFrame:
    """Each user's first event of each day across apps: by time, then app (NULL last)."""
    order = [F.col("time_ms"), *nulls_last("aid")]
    return first_rows(log.where(F.col("uid").isNotNull()), keys, order, columns)


def retention_counts(kept: DataFrame, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Per app and day, kept events whose user registered exactly N days earlier."""
    counts = [F.count(F.when(F.col("date") == F.date_add(F.col("reg_date"), n), 1)).alias(f"come{n}")
              for n in days]
    return kept.groupBy("aid", "date").agg(*counts)


def daily_retention(log: DataFrame, users: DataFrame, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Retention per app and activity day.

    Drops NULL users, keeps each user's first event of the day across all apps
    (credited to that event's app), looks up the registration date, and counts
    users whose day is exactly N calendar days after it.  All-zero rows are kept.
    """
    kept = first_of_day(log)
    return retention_counts(attach_registration(kept, users), days)


def retention_of_log(log: DataFrame, keep: str = "last", days: Sequence[int] = RETENTION_DAYS,
                     tz: str = "UTC") -> DataFrame:
    """``daily_retention`` of a log whose own registrations make the user table.

    Reads the log once: a grouping by day and user gives the first event and the
    day's last registration (``keep='first'``: its first), and the one of all days
    is then picked among a user's days.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    pick = F.max if keep == "last" else F.min
    first = F.min(F.struct("time_ms", F.col("aid").isNull().alias("_no_aid"), "aid"))
    registered = F.when(F.col("type") == REGISTER_TYPE, F.col("time_ms"))
    daily = log.where(F.col("uid").isNotNull()).groupBy("date", "uid") \
        .agg(first.alias("_first"), pick(registered).alias("_registered"))
    reg_time = pick("_registered").over(Window.partitionBy("uid"))
    kept = daily.select("date", F.col("_first.aid").alias("aid"), reg_time.alias("reg_time_ms"))
    return retention_counts(kept.withColumn("reg_date", epoch_ms_to_date("reg_time_ms", tz)), days)
