"""Each app's visitors per day as bitmaps, from which any span of days is counted exactly.

Users get lasting numbers when they first occur.  A bitmap holds the numbers of one range, so a
day's visitors are a few small rows, and the visitors of a span are the union of its days' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.dedup import null_safe_on
from eventide.streaming.store import BatchStore

# Lower bits of monotonically_increasing_id: the row within its partition.
ROW_BITS = (1 << 33) - 1


def join_bitmaps(sets: DataFrame) -> DataFrame:
    """One bitmap per app, day and range of numbers."""
    return sets.groupBy("aid", "date", "range").agg(F.bitmap_or_agg("members").alias("members"))


class VisitorSets:
    """The store of user numbers and visitor sets under ``path``, filled batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = BatchStore(spark, path, {
            "numbered": "uid string, part int, row bigint",
            "numbers": "uid string, number bigint",
            "visitors": "aid string, date date, range bigint, members binary",
        }, folds={"visitors": join_bitmaps, "numbered": lambda rows: rows.limit(0)})

    def _number_users(self, visits: DataFrame, batch_id: int) -> None:
        """Number the users no earlier batch had, without gaps and without sorting them in one task."""
        known = self.store.read("numbers", before=batch_id)
        users = visits.select("uid").distinct()
        # Merge joins: a broadcast would send the numbers of all users through the driver in every batch.
        new = users.join(known.select("uid").hint("merge"), null_safe_on(users, known, ["uid"]), "left_anti")
        place = F.monotonically_increasing_id()
        self.store.write("numbered", new.select("uid", F.shiftright(place, 33).cast("int").alias("part"),
                                                place.bitwiseAND(F.lit(ROW_BITS)).alias("row")), batch_id)
        numbered = self.store.read("numbered", only=batch_id)
        parts = numbered.groupBy("part").agg(F.count("*").alias("n"))
        first = F.sum("n").over(Window.orderBy("part")) - F.col("n") + F.lit(known.count())
        self.store.write("numbers", numbered.join(parts.select("part", first.alias("first")), "part")
                         .select("uid", (F.col("first") + F.col("row")).alias("number")), batch_id)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add the visits ``aid, date, uid`` of a batch; a NULL app or user counts as one of its own."""
        visits = events.select("aid", "date", "uid").distinct()
        self._number_users(visits, batch_id)
        numbers = self.store.read("numbers", upto=batch_id)
        found = visits.join(numbers.withColumnRenamed("uid", "_uid").hint("merge"), F.col("uid").eqNullSafe(F.col("_uid")))
        self.store.write("visitors", found.groupBy("aid", "date", F.bitmap_bucket_number("number").alias("range"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")), batch_id)

    def visitors(self, spans: Column) -> DataFrame:
        """``aid, from_date, to_date, visitors`` for the spans that each ``date`` lies in.

        ``spans`` is an array of structs ``from_date, to_date`` made from the column ``date``.
        """
        sets = self.store.read("visitors").select("aid", F.explode(spans).alias("span"), "range", "members")
        joined = sets.groupBy("aid", "span", "range").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
        return joined.groupBy("aid", "span").agg(F.sum("n").cast("long").alias("visitors")) \
            .select("aid", "span.from_date", "span.to_date", "visitors")


def calendar_spans() -> Column:
    """The day, the week from Monday and the month that ``date`` lies in."""
    date, week, month = F.col("date"), F.trunc("date", "week"), F.trunc("date", "month")
    span = lambda first, last: F.struct(first.alias("from_date"), last.alias("to_date"))
    return F.array(span(date, date), span(week, F.date_add(week, 6)), span(month, F.last_day(month)))
