"""The sends fact kept as a table between runs, of which a run works out only what can have changed.

Three things can change a send: a new log line with its key, another listing for its address,
and a new version of its listing. Each run finds the sends that one of them touches, works
those out again and rewrites only months in which a row differs.

``rows/run=N/month=M`` has the sends of a month as run N left them, those without a listing
included, as they may get one. ``addresses/run=N`` has the listing of each address. ``log/run=N``
says which run has the current rows of each month and what every date changed. It is written
last: a run without it never happened, and the next one does its work again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.functions.columns import count_where
from mailyard.operators import facts, staging
from mailyard.operators.temporal import version_in_force
from mailyard.session import read_if_present, stored_once

#: What can differ between two states of one send; its key fixes date, message type and address.
_STATE = ["bounced", "message_id", "campaign_id", "touch_number", "slug", "lead_key"]
_SEND = ["send_id", "sent_on", "message_type", "address"]
_ROWS = (
    "send_id string, sent_on date, message_type string, address string, bounced boolean, message_id string, campaign_id string, "
    "touch_number int, slug string, lead_key string, run int, month string"
)
_CHANGES = "run_date date, rows_added bigint, rows_changed bigint, rows_removed bigint, rows_total bigint"
_LOG = f"months map<string,int>, addresses int, listings timestamp_ntz, statuses timestamp_ntz, message_types string, total bigint, dates array<struct<{_CHANGES.replace(' ', ':').replace(',:', ',')}>>, run int"


class SendsFact:
    """The stored fact under ``folder``; there is none before the first run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        log = read_if_present(spark, os.path.join(folder, "log"), _LOG)
        #: One row for each run, with one entry for each landing date.
        self.log = [] if log is None else log.orderBy("run").collect()
        self.last = self.log[-1] if self.log else None

    def _at(self, part: str, run: int) -> str:
        return os.path.join(self.folder, part, f"run={run}")

    def changes(self) -> DataFrame:
        """What each landing date changed: rows added, changed and removed, and the rows there were afterwards."""
        return self.spark.createDataFrame([tuple(d) for r in self.log for d in r.dates], _CHANGES)

    def stored(self, months: Sequence[str] | None = None) -> DataFrame:
        """All sends of known types, or those of some months, with or without a listing."""
        current = {} if self.last is None else self.last.months
        paths = [os.path.join(self._at("rows", run), f"month={m}") for m, run in current.items() if months is None or m in months]
        if not paths:
            return self.spark.createDataFrame([], _ROWS)
        return self.spark.read.schema(_ROWS).option("basePath", os.path.join(self.folder, "rows")).parquet(*paths)

    def fact(self) -> DataFrame:
        """The fact as ``build_fact_sends`` gives it."""
        known = self.stored().filter(F.col("lead_key").isNotNull())
        return known.withColumns({"date_day": F.col("sent_on"), "delivered": ~F.col("bounced")}).select(*facts.FACT_SENDS_COLUMNS)

    def advance(
        self,
        send_lines: DataFrame,
        dates: Sequence[dt.date],
        message_types: DataFrame,
        staged_status: DataFrame,
        staged_leads: DataFrame,
        dim_lead: DataFrame,
        copied_at: tuple[dt.datetime | None, dt.datetime | None],
        full_refresh: bool = False,
    ) -> "SendsFact":
        """Take in the log lines that landed on ``dates``, and what newer copies changed; all copies count from the first date.

        ``copied_at`` has the times of the listing and status copies that the staged files
        come from. Dates already taken in are left out, and without any there is no run.
        ``full_refresh`` works out every send again from all of ``send_lines``, whose changes
        count from the first new date; so does a run after the lookup of message types has changed.
        """
        done = {d.run_date for r in self.log for d in r.dates}
        dates = sorted(set(dates) - done)
        digest = str(message_types.agg(F.sum(F.xxhash64("message_type", "campaign_id", "touch_number").cast("decimal(38,0)"))).first()[0])
        full_refresh = full_refresh or (self.last is not None and self.last.message_types != digest)
        if not dates and not full_refresh:
            return self
        run = len(self.log)
        first = dates[0] if dates else max(done)

        landed = F.to_date("landed_at")
        if not full_refresh:
            lines = send_lines.filter(F.col("landed_at").between(F.lit(dates[0]), F.lit(dates[-1] + dt.timedelta(1))) & landed.isin(dates))
            day = landed
        else:
            lines, day = send_lines, F.lit(first)
        lines = staging.stage_sends(lines.withColumn("run_date", day), keep=["run_date"]).filter(F.col("send_id").isNotNull())
        lines = facts.classify_sends(lines, message_types).groupBy("run_date", *_SEND, "campaign_id", "touch_number")
        lines = stored_once(lines.agg(F.max("bounced").alias("bounced"), F.min("message_id").alias("message_id")), "new-sends")

        addresses, changed_addresses = self._addresses(run, staged_status, staged_leads, copied_at, full_refresh)
        touched = self._touched(lines, changed_addresses, dim_lead, full_refresh)
        states = stored_once(self._states(lines, touched, addresses, dim_lead, first, full_refresh), "send-states")

        found = {r.run_date: r for r in _changes_by_date(states).collect()}  # one row per landing date
        total, report = (self.last.total if self.last is not None else 0), []
        for date in dates or [first]:
            r = found.get(date)
            added, changed, removed = (r.added, r.changed, r.removed) if r else (0, 0, 0)
            total += added - removed
            report.append((date, added, changed, removed, total))

        months = self._write(run, states)
        written_addresses = run if changed_addresses is not None else self.last.addresses
        # A refresh without new dates is no date's run, so only its total is kept.
        entry = (months, written_addresses, *copied_at, digest, total, report if dates else [])
        self.spark.createDataFrame([entry], _LOG.removesuffix(", run int")).coalesce(1).write.mode("overwrite").parquet(self._at("log", run))
        return SendsFact(self.spark, self.folder)

    def _addresses(self, run: int, staged_status, staged_leads, copied_at, full_refresh: bool) -> tuple[DataFrame, DataFrame | None]:
        """The listing of every address, and the addresses that have another one than before; None if no copy is new."""
        if self.last is not None and not full_refresh and copied_at == (self.last.listings, self.last.statuses):
            return self.spark.read.parquet(self._at("addresses", self.last.addresses)), None
        facts.address_listings(staged_status, staged_leads).write.mode("overwrite").parquet(self._at("addresses", run))
        now = self.spark.read.parquet(self._at("addresses", run))
        if self.last is None:
            return now, now.select("address")
        before = self.spark.read.parquet(self._at("addresses", self.last.addresses)).withColumnRenamed("slug", "slug_before")
        other = now.join(before, "address", "full").filter(~F.col("slug").eqNullSafe(F.col("slug_before")))
        return now, stored_once(other.select("address"), "changed-addresses")

    def _touched(self, lines: DataFrame, changed_addresses: DataFrame | None, dim_lead: DataFrame, full_refresh: bool) -> DataFrame:
        """The stored sends that a new line, a changed address or a new lead version can affect."""
        if self.last is None or full_refresh:
            return self.stored()
        keys = lines.select("send_id").distinct()
        if changed_addresses is None:
            months = [r[0] for r in lines.select(_month()).distinct().collect()]
            return self.stored(months).join(keys, "send_id", "left_semi")
        versions = dim_lead if self.last.listings is None else dim_lead.filter(F.col("valid_from") > F.lit(self.last.listings))
        mark = lambda df, name: stored_once(df.distinct(), name).withColumn(name, F.lit(True))
        marked = (
            self.stored().join(mark(keys, "new line"), "send_id", "left").join(mark(changed_addresses, "new listing"), "address", "left")
            .join(mark(versions.select("slug"), "new version"), "slug", "left")
        )
        return marked.filter("`new line` or `new listing` or `new version`")

    def _states(self, lines: DataFrame, touched: DataFrame, addresses: DataFrame, dim_lead: DataFrame, first: dt.date, full_refresh: bool) -> DataFrame:
        """Every touched send on each date that has something new for it: its state before and after, and whether that is its last date."""
        own = ["campaign_id", "touch_number", "bounced", "message_id"]
        was = F.struct(*_STATE)
        # In a refresh a stored send says only what it was; what it is now comes from the lines.
        told = [F.lit(None).cast(touched.schema[c].dataType).alias(c) if full_refresh else F.col(c) for c in own]
        old = touched.select(F.lit(first).alias("run_date"), *_SEND, *told, was.alias("was"))
        new = lines.select("run_date", *_SEND, *own, F.lit(None).cast(old.schema["was"].dataType).alias("was"))
        days = old.unionByName(new).groupBy("run_date", *_SEND).agg(
            F.max("campaign_id").alias("campaign_id"), F.max("touch_number").alias("touch_number"),
            F.max("bounced").alias("bounced"), F.min("message_id").alias("message_id"), F.max("was").alias("was"),
        )
        days = stored_once(days, "send-days")
        sends = days.select(*_SEND).distinct().join(addresses, "address", "left")
        versions = version_in_force(sends.filter(F.col("slug").isNotNull()), dim_lead.select("slug", "valid_from", "lead_key"), "slug", "sent_on", "valid_from", "lead_key")
        placed = sends.select("send_id", "slug").join(versions.select("send_id", "lead_key"), "send_id", "left")

        so_far = Window.partitionBy("send_id").orderBy("run_date")
        known = {
            "campaign_id": F.max("campaign_id").over(so_far), "touch_number": F.max("touch_number").over(so_far),
            "bounced": F.max("bounced").over(so_far), "message_id": F.min("message_id").over(so_far),
        }
        days = days.join(placed, "send_id").select("run_date", *_SEND, "was", "slug", "lead_key", *[c.alias(name) for name, c in known.items()])
        # A send whose lines are gone has no bounce flag, and so no place in the fact.
        now = F.struct(*[F.when(F.col("bounced").isNotNull(), F.col(c)).alias(c) if c == "lead_key" else F.col(c) for c in _STATE])
        days = days.withColumn("now", now)
        return days.select(
            "run_date", *_SEND, "now", F.coalesce(F.lag("now").over(so_far), "was").alias("before"),
            F.first("was").over(so_far).alias("was"), F.lead("run_date").over(so_far).isNull().alias("is_last"),
        )

    def _write(self, run: int, states: DataFrame) -> dict[str, int]:
        """Rewrite the months that have a send which isn't as stored, and return which run has each month."""
        final = states.filter(F.col("is_last") & ~F.col("now").eqNullSafe(F.col("was"))).select(*_SEND, "now.*", _month())
        months = [r[0] for r in final.select("month").distinct().collect()]
        current = {} if self.last is None else dict(self.last.months)
        if months:
            kept = self.stored(months).drop("run").join(final.select("send_id"), "send_id", "left_anti")
            rows = kept.unionByName(final.filter(F.col("bounced").isNotNull())).hint("rebalance", F.col("month"))
            rows.write.mode("overwrite").partitionBy("month").parquet(self._at("rows", run))
            left = {r[0] for r in self.spark.read.schema(_ROWS).parquet(self._at("rows", run)).select("month").distinct().collect()}
            current = {m: r for m, r in current.items() if m not in months} | {m: run for m in months if m in left}
        return current


def _month():
    return F.date_format("sent_on", "yyyy-MM").alias("month")


def _changes_by_date(states: DataFrame) -> DataFrame:
    """How many sends came into the fact, changed in it and left it, by landing date."""
    before, now = F.col("before.lead_key").isNotNull(), F.col("now.lead_key").isNotNull()
    return states.groupBy("run_date").agg(
        count_where(~before & now).alias("added"), count_where(before & now & ~F.col("before").eqNullSafe(F.col("now"))).alias("changed"),
        count_where(before & ~now).alias("removed"),
    )
