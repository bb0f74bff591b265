"""The user table as state of an incremental job: each batch stores the users it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.functions.time import epoch_ms_to_date
from eventide.operators import indicators
from eventide.streaming.store import BatchStore


def update_users(store: BatchStore, registrations: DataFrame, batch_id: int, base_users: DataFrame | None) -> None:
    """Store the users whom a batch's registrations change, as they stand after it."""
    new = indicators.user_states(registrations, new=True)
    uids = new.select("uid").distinct()
    known = store.read("users", before=batch_id).join(uids, "uid", "left_semi").unionByName(new)
    if base_users is not None:
        known = known.unionByName(indicators.user_states(base_users, new=False).join(uids, "uid", "left_semi"))
    store.write("users", indicators.merge_states(known), batch_id)


def users_as_of(store: BatchStore, base_users: DataFrame | None, batch_id: int | None = None,
                uids: DataFrame | None = None) -> DataFrame:
    """The user table after batch ``batch_id`` (default: the latest): stored users and those changed since.

    With ``uids`` (a column ``uid``) only those users are read, so a batch
    looks up its own users without rebuilding the whole table.
    """
    states = store.read("users", upto=batch_id)
    if base_users is not None:
        states = states.unionByName(indicators.user_states(base_users, new=False))
    if uids is not None:
        states = states.join(uids, "uid", "left_semi")
    merged = indicators.users_of_states(indicators.merge_states(states))
    return merged.withColumn("reg_date", epoch_ms_to_date("reg_time_ms"))
