"""What users do over time: visits, funnels, active users, retention rates and channel value.

All functions read the typed event schema of ``indicators`` and skip events without a
user; a NULL app or channel is its own group.  None of them brings a busy user's events
into one task: events are first folded into short time slots, whose number is bounded by
the time covered and not by the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.indicators import RETENTION_DAYS
from eventide.operators.reports import report_aid

# Inactivity that ends a visit.
SESSION_GAP_MS = 30 * 60_000

DAY_MS = 86_400_000

# Slots in which users online are counted on their own; one has at most this many distinct times.
ONLINE_SLOT_MS = 60_000

# Slots that hold a user's clicks; one has at most this many distinct times.
FUNNEL_SLOT_MS = 60_000

# Days of the windows of daily, weekly and monthly active users.
ACTIVE_WINDOWS = {"day_users": 1, "week_users": 7, "month_users": 30}

# Text of a decimal number, as JSON writes it.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def time_slot(time_col: str, width_ms: int) -> Column:
    """Number of the slot of ``width_ms`` that a time lies in; times before 1970 have negative slots."""
    return F.expr(f"{time_col} div {width_ms}L - IF({time_col} % {width_ms}L < 0, 1L, 0L)")


def user_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each user in each app: ``aid, uid, start_ms, end_ms, events``.

    An event more than ``gap_ms`` after the previous one starts a new visit.  Events in one
    slot of that width always share a visit, so only slots are put in order.
    """
    slots = log.where("uid IS NOT NULL").groupBy("aid", "uid", time_slot("time_ms", gap_ms).alias("_slot")).agg(
        F.min("time_ms").alias("start_ms"), F.max("time_ms").alias("end_ms"), F.count(F.lit(1)).alias("events"))
    in_order = Window.partitionBy("aid", "uid").orderBy("_slot")
    pause = F.try_subtract("start_ms", F.lag("end_ms").over(in_order))
    opens = F.coalesce(pause > gap_ms, F.lit(True)).cast("int")
    visits = slots.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(in_order))
    return visits.groupBy("aid", "uid", "_visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events")).drop("_visit")


def peak_online_users(visits: DataFrame) -> DataFrame:
    """Most users online at once per app and UTC day, and when first: ``aid, date, peak_users, peak_ms``.

    A user is online from ``start_ms`` to ``end_ms`` of a visit, both included, on every day it touches.
    Arrivals and departures are summed per millisecond, then per slot, so that no task orders more
    than the times of one slot or the slots of one day, however many visits an app has.
    """
    days = visits.withColumn("_day", F.explode(F.sequence(time_slot("start_ms", DAY_MS), time_slot("end_ms", DAY_MS))))
    midnight = F.col("_day") * DAY_MS
    comes, goes = F.greatest("start_ms", midnight), F.col("end_ms") + 1
    steps = F.array(F.struct(comes.alias("ms"), F.lit(1).alias("change")), F.struct(goes.alias("ms"), F.lit(-1).alias("change")))
    changes = (days.select("aid", "_day", F.inline(steps)).where(time_slot("ms", DAY_MS) == F.col("_day"))
               .groupBy("aid", "_day", "ms").agg(F.sum("change").alias("change")))
    slot = ["aid", "_day", "_slot"]
    inside = changes.withColumn("_slot", time_slot("ms", ONLINE_SLOT_MS)) \
        .withColumn("_online", F.sum("change").over(Window.partitionBy(*slot).orderBy("ms")))
    slots = inside.groupBy(*slot).agg(F.sum("change").alias("change"),
                                      F.max(F.struct("_online", (-F.col("ms")).alias("_before"))).alias("_peak"))
    earlier = Window.partitionBy("aid", "_day").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    online = F.col("_peak._online") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = (slots.select("aid", "_day", F.struct(online.alias("users"), F.col("_peak._before").alias("before")).alias("_peak"))
             .groupBy("aid", "_day").agg(F.max("_peak").alias("_peak")))
    return peaks.select("aid", F.date_from_unix_date(F.col("_day").cast("int")).alias("date"),
                        F.col("_peak.users").alias("peak_users"), (-F.col("_peak.before")).alias("peak_ms"))


def purchase_funnel(log: DataFrame, steps: Sequence[str] = ("view", "click", "purchase")) -> DataFrame:
    """Users per app and day who viewed, then clicked, then purchased: ``viewers, clickers, buyers``.

    Equal times count as in order.  A user buys if a click lies between their first view and
    their last purchase of the day; days without a view give no row.
    """
    viewed, clicked, bought = (F.when(F.col("type") == step, F.col("time_ms")) for step in steps)
    user = ["aid", "date", "uid"]
    slots = log.where(F.col("uid").isNotNull() & F.col("type").isin(*steps)) \
        .groupBy(*user, time_slot("time_ms", FUNNEL_SLOT_MS).alias("_slot")) \
        .agg(F.min(viewed).alias("_view"), F.max(bought).alias("_purchase"), F.collect_set(clicked).alias("_clicks"))
    day = Window.partitionBy(*user)
    slots = slots.withColumn("_view", F.min("_view").over(day)).withColumn("_purchase", F.max("_purchase").over(day))
    after_view = F.exists("_clicks", lambda t: t >= F.col("_view"))
    between = F.exists("_clicks", lambda t: (t >= F.col("_view")) & (t <= F.col("_purchase")))
    users = slots.where("_view IS NOT NULL").groupBy(*user).agg(F.max(after_view).alias("_clicker"), F.max(between).alias("_buyer"))
    return users.groupBy("aid", "date").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("_clicker").alias("clickers"), F.count_if("_buyer").alias("buyers"))


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Exact distinct users per app over the 1, 7 and 30 days up to each day with events.

    A user enters a window on an active day and leaves it when the window has passed or at
    their next active day, which enters them again.  Running sums of these changes count each
    user once, with four rows for an active day whatever the window's length.
    """
    days = log.where("uid IS NOT NULL").select("aid", "uid", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("aid", "uid").orderBy("date"))

    def change(date: Column, active: int, **users: int) -> Column:
        return F.struct(date.alias("date"), F.lit(active).alias("_active"),
                        *[F.lit(users.get(name, 0)).alias(name) for name in ACTIVE_WINDOWS])

    enters = change(F.col("date"), 1, **dict.fromkeys(ACTIVE_WINDOWS, 1))
    leaves = [change(F.least("_next", F.date_add("date", n)), 0, **{name: -1}) for name, n in ACTIVE_WINDOWS.items()]
    changes = days.withColumn("_next", following).select("aid", F.inline(F.array(enters, *leaves)))
    totals = changes.groupBy("aid", "date").agg(F.sum("_active").alias("_active"), *[F.sum(c).alias(c) for c in ACTIVE_WINDOWS])
    so_far = Window.partitionBy("aid").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("aid", "date", "_active", *[F.sum(c).over(so_far).alias(c) for c in ACTIVE_WINDOWS]) \
        .where("_active > 0").drop("_active")


def retention_rates(retention: DataFrame, users: DataFrame, days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Retention counts with the users who registered N days earlier and the rate of both.

    A returning user counts for the app of their day's first event and a registered one for the
    app in the user table, so a rate can exceed 1.  It is NULL where nobody registered.
    """
    came, registered = [f"come{n}" for n in days], [f"registered{n}" for n in days]
    returned = retention.select("aid", "date", F.lit(1).alias("_row"), *came, *[F.lit(0).alias(c) for c in registered])
    new = users.groupBy("aid", "reg_date").agg(F.count(F.lit(1)).alias("_n"))
    shifted = [F.struct(F.date_add("reg_date", n).alias("date"), F.lit(0).alias("_row"), *[F.lit(0).alias(c) for c in came],
                        *[(F.col("_n") if m == n else F.lit(0).cast("long")).alias(f"registered{m}") for m in days]) for n in days]
    both = returned.unionByName(new.select("aid", F.inline(F.array(*shifted))))
    sums = both.groupBy("aid", "date").agg(F.sum("_row").alias("_row"), *[F.sum(c).alias(c) for c in came + registered])
    rates = [F.try_divide(f"come{n}", f"registered{n}").alias(f"rate{n}") for n in days]
    return sums.where("_row > 0").select("aid", "date", *came, *registered, *rates)


def channel_value(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Users, buyers and revenue of each channel and registration day.

    ``purchases`` has ``uid, time_ms, amount`` (text).  They count from the user's registration
    on; one whose amount is no decimal number adds 0 but makes a buyer.
    """
    amount = F.when(F.col("amount").rlike(NUMBER_TEXT), F.col("amount").try_cast("double"))
    known = users.select("tid", "reg_date", "uid", "reg_time_ms")
    counted = purchases.join(known, "uid").where("time_ms >= reg_time_ms") \
        .select("tid", "reg_date", "uid", F.lit(1).alias("bought"), F.coalesce(amount, F.lit(0.0)).alias("amount"))
    everyone = known.select("tid", "reg_date", "uid", F.lit(0).alias("bought"), F.lit(0.0).alias("amount"))
    per_user = everyone.unionByName(counted).groupBy("tid", "reg_date", "uid") \
        .agg(F.max("bought").alias("bought"), F.sum("amount").alias("amount"))
    return per_user.groupBy("tid", "reg_date").agg(
        F.count(F.lit(1)).alias("users"), F.sum("bought").alias("buyers"), F.sum("amount").alias("revenue"))


def report_drift(log: DataFrame, report: DataFrame) -> DataFrame:
    """Apps and days whose stored page views or visitors differ from those of the log.

    Apps are compared as numbers, so '7' and '007' are one; events of other apps are left out.
    Missing rows and NULL counters count as 0.
    """
    per_user = log.select(report_aid("aid").alias("aid"), F.col("date").alias("report_date"), "uid") \
        .where("aid IS NOT NULL").groupBy("aid", "report_date", "uid").agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("long")
    logged = per_user.groupBy("aid", "report_date").agg(F.sum("_n").alias("log_pv"), F.count(F.lit(1)).alias("log_uv")) \
        .select("aid", "report_date", zero.alias("stored_pv"), "log_pv", zero.alias("stored_uv"), "log_uv")
    stored = report.select("aid", "report_date", F.coalesce(F.col("pv").cast("long"), zero).alias("stored_pv"), zero.alias("log_pv"),
                           F.coalesce(F.col("uv").cast("long"), zero).alias("stored_uv"), zero.alias("log_uv"))
    counts = ["stored_pv", "log_pv", "stored_uv", "log_uv"]
    both = stored.unionByName(logged).groupBy("aid", "report_date").agg(*[F.sum(c).alias(c) for c in counts])
    return both.where("stored_pv != log_pv OR stored_uv != log_uv")
