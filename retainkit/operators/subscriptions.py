"""Subscription periods: how recurring revenue moves and how long subscribers stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainkit.operators.rfm import MONEY

SUBSCRIBER = ["domain", "customer"]
#: Fees that differ by less count as equal.
LEAST_CHANGE = 0.005
#: Periods that one task spreads over months, about 30 rows each.
PERIODS_PER_TASK = 20_000


def _month_start_from(day: str) -> Column:
    """The first day of a month that is not before ``day``."""
    return F.add_months(F.trunc(F.date_sub(day, 1), "month"), 1)


def revenue_movements(periods: DataFrame) -> DataFrame:
    """What changed the monthly fees of each domain between one month's first day and the next.

    A period adds its fee at the first month start it covers and takes it away at the first one
    after it, so a subscriber has rows only for months in which something changed.  Exactly
    repeated rows count once; fees of 0 or less are ignored.  Months without a change have no row.
    """
    fee = F.col("monthly_fee").cast(MONEY)
    covered = (
        periods.distinct()
        .filter("monthly_fee > 0")
        .select(*SUBSCRIBER, fee.alias("fee"), _month_start_from("start_date").alias("from"), _month_start_from("end_date").alias("to"))
        .filter("to IS NULL OR from < to")
    )
    begin = F.struct(F.col("from").alias("month"), F.col("fee").alias("step"))
    end = F.struct(F.col("to").alias("month"), (-F.col("fee")).alias("step"))
    changes = covered.select(*SUBSCRIBER, F.inline(F.array(begin, end))).filter("month IS NOT NULL").groupBy(*SUBSCRIBER, "month").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy(*SUBSCRIBER).orderBy("month")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    fees = (
        changes.filter("step != 0")
        .withColumn("after", F.sum("step").over(so_far))
        .withColumn("before", F.col("after") - F.col("step"))
        .withColumn("had_fee", F.coalesce(F.max("after").over(earlier) > 0, F.lit(False)))
    )
    begins, ends = F.col("before") == 0, F.col("after") == 0

    def total(when: Column, amount: Column) -> Column:
        return F.sum(F.when(when, amount).otherwise(F.lit(0).cast(MONEY)))

    step = F.col("step")
    months = fees.groupBy("domain", "month").agg(
        total(begins & ~F.col("had_fee"), step).alias("new_fees"),
        total(begins & F.col("had_fee"), step).alias("returned_fees"),
        total(~begins & (step > 0), step).alias("raised"),
        total(~ends & (step < 0), -step).alias("lowered"),
        total(ends, -step).alias("lost"),
        F.sum("step").alias("step"),
        F.max(F.abs("step")).alias("largest"),
    )
    # One row per domain and month from here on.
    closing = F.sum("step").over(Window.partitionBy("domain").orderBy("month"))
    amounts = ["opening", "new_fees", "returned_fees", "raised", "lowered", "lost", "closing"]
    return (
        months.withColumn("closing", closing)
        .withColumn("opening", F.col("closing") - F.col("step"))
        .filter(F.col("largest") >= LEAST_CHANGE)
        .select("domain", "month", *(F.round(a, 2).cast("double").alias(a) for a in amounts))
    )


def survival_curves(periods: DataFrame, as_of: _dt.date) -> DataFrame:
    """Kaplan-Meier survival of subscribers by domain and the year they joined.

    Ages count 30-day months from the earliest start to the latest end; pauses don't matter.  Who
    is still there on ``as_of`` is at risk up to that age and never leaves.  One row for each age
    at which someone left.  Periods that start on or after ``as_of`` or never ran are ignored.
    """
    today = F.lit(as_of)
    stays = F.col("end_date").isNull() | (F.col("end_date") > today)
    people = (
        periods.filter((F.col("start_date") < today) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))))
        .groupBy(*SUBSCRIBER)
        .agg(F.min("start_date").alias("joined"), F.max("end_date").alias("left"), F.bool_or(stays).alias("there"))
    )
    age = F.floor(F.datediff(F.when(F.col("there"), today).otherwise(F.col("left")), "joined") / 30)
    ages = people.groupBy("domain", F.year("joined").alias("cohort"), age.cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(~F.col("there")).alias("left_count")
    )
    # One row per domain, year and age from here on.
    by_age = Window.partitionBy("domain", "cohort").orderBy("month")
    at_risk = F.sum("subscribers").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = 1 - F.col("left_count") / F.col("at_risk")
    return (
        ages.withColumn("at_risk", at_risk)
        .filter("left_count > 0")
        .withColumn("survival", F.product(stay).over(by_age))
        .select("domain", "cohort", "month", "at_risk", "left_count", "survival")
    )


def disagreements(exports: DataFrame, periods: DataFrame, as_of: _dt.date) -> DataFrame:
    """Subscribers on whom an export and the subscription periods disagree, one row per finding.

    ``exports`` has domain, customer, label (1: gone, null: unreadable) and fee.  By its periods
    a subscriber is gone if all of them ended by ``as_of``; its fee is that of the period that
    started last.  Findings are 'no periods' and 'not exported' where one side lacks the
    subscriber, 'label' and 'fee' where both have it with other values; ``exported`` and
    ``billed`` hold these.  Exactly repeated rows count once.
    """
    there = F.max(F.col("end_date").isNull() | (F.col("end_date") > F.lit(as_of)))
    last_fee = F.max_by("monthly_fee", F.struct("start_date", "period_id"))
    billed = periods.groupBy(*SUBSCRIBER).agg(F.struct((~there).cast("int").alias("label"), last_fee.alias("fee")).alias("billed"))
    exported = exports.select(*SUBSCRIBER, F.struct("label", "fee").alias("exported")).distinct()

    def finding(name: str, when: Column, value: str | None = None) -> Column:
        sides = [(F.col(f"{side}.{value}") if value else F.lit(None)).cast("double").alias(side) for side in ("exported", "billed")]
        return F.when(when, F.struct(F.lit(name).alias("finding"), *sides))

    both = F.col("exported").isNotNull() & F.col("billed").isNotNull()
    findings = F.array(
        finding("no periods", F.col("billed").isNull()),
        finding("not exported", F.col("exported").isNull()),
        finding("label", both & ~F.col("exported.label").eqNullSafe(F.col("billed.label")), "label"),
        finding("fee", both & (F.abs(F.col("exported.fee") - F.col("billed.fee")) >= LEAST_CHANGE), "fee"),
    )
    return exported.join(billed, SUBSCRIBER, "full").select(*SUBSCRIBER, F.inline(F.array_compact(findings)))


def departures_after_changes(periods: DataFrame, last_month: _dt.date, months: int = 6) -> DataFrame:
    """Do subscribers leave after their fee changes?  One row per domain, year and change.

    Fees on the first days of months are compared with those one month before, up to
    ``last_month``.  A subscriber has left if it has no fee ``months`` later.  ``expected_left``
    is how many would have left like their peers: subscribers of the same domain and year of
    joining whose fee stayed the same in that month.  Changes without peers are left out.
    Periods are exchanged once, by subscriber, into partitions whose number grows with them; only
    counts leave these partitions.
    """
    number = lambda day: F.year(day) * 12 + F.month(day)
    final = F.lit(last_month.year * 12 + last_month.month)
    paid = periods.filter("monthly_fee > 0")
    # the periods are small, so adaptive execution would put millions of them into one partition
    counted = paid.repartition(-(-paid.count() // PERIODS_PER_TASK) or 1, *SUBSCRIBER).distinct()
    ends = F.coalesce(number(_month_start_from("end_date")) - 1, final + months)
    covered = (
        counted.withColumn("joined", F.year(F.min("start_date").over(Window.partitionBy(*SUBSCRIBER))))
        .withColumn("from", number(_month_start_from("start_date")))
        .withColumn("to", F.least(ends, final + months))
        .filter("from <= to")
    )
    fees = (
        covered.select(*SUBSCRIBER, "joined", F.explode(F.sequence("from", "to")).alias("month"), F.col("monthly_fee").cast(MONEY).alias("fee"))
        .groupBy(*SUBSCRIBER, "joined", "month")
        .agg(F.sum("fee").alias("fee"))
    )
    by_month = Window.partitionBy(*SUBSCRIBER).orderBy("month")
    rise = F.col("fee") - F.col("before")
    change = F.when(rise >= LEAST_CHANGE, "raised").when(rise <= -LEAST_CHANGE, "lowered").otherwise("unchanged")
    counts = (
        fees.withColumn("before", F.max("fee").over(by_month.rangeBetween(-1, -1)))
        .withColumn("left", F.max("fee").over(by_month.rangeBetween(months, months)).isNull().cast("bigint"))
        .filter(F.col("before").isNotNull() & (F.col("month") <= final))
        .groupBy("domain", "joined", "month", change.alias("change"))
        .agg(F.count("*").alias("changes"), F.sum("left").alias("left_count"))
    )
    group = ["domain", "joined", "month"]
    # One pass over the counts: peers are the unchanged row of the same group.
    unchanged = F.col("change") == "unchanged"
    share = F.max(F.when(unchanged, F.col("left_count") / F.col("changes"))).over(Window.partitionBy(*group))
    return (
        counts.withColumn("share", share)
        .filter(~unchanged & F.col("share").isNotNull())
        .groupBy("domain", F.floor((F.col("month") - 1) / 12).cast("int").alias("year"), "change")
        .agg(F.sum("changes").alias("changes"), F.sum("left_count").alias("left_count"), F.sum(F.col("changes") * F.col("share")).alias("expected_left"))
    )
