"""How requests follow and overlap each other, and what sets floods apart.

A flooding client may send a third of all requests.  So clients are never
ordered as a whole: their time is cut into stretches, and what crosses a cut is
carried over as one row.
"""

from __future__ import annotations

from collections import deque
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB
from httplog.operators.detect import THRESHOLD, WINDOW
from httplog.session import run_folder

SECOND = 1_000_000


def page_flow(docs: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Where visitors go next from each endpoint: moves, distinct clients and the
    share of all requests of the endpoint.

    The next page is that of the client's following request, by time and doc_id,
    if it comes less than ``gap`` later, else null: the visit ended.
    """
    width = TB.parse_interval(gap) * SECOND
    us = F.unix_micros("timestamp")
    rows = docs.where(F.col("timestamp").isNotNull()).select("ip_address", "endpoint", "doc_id", us.alias("us"), F.floor(us / F.lit(width)).alias("stretch"))
    request = F.struct("us", "doc_id", "endpoint")
    # The following request lies in the same stretch, or comes first in the next one.
    key = ["ip_address", "stretch"]
    firsts = rows.groupBy(*key).agg(F.min(request).alias("first")).select("ip_address", (F.col("stretch") - 1).alias("stretch"), "first")
    following = F.lead(request).over(Window.partitionBy(*key).orderBy("us", "doc_id"))
    placed = rows.withColumn("following", following).join(firsts, key, "left").withColumn("following", F.coalesce("following", "first"))
    moves = placed.select("endpoint", F.when(F.col("following.us") - F.col("us") < width, F.col("following.endpoint")).alias("next_endpoint"), "ip_address")
    found = moves.groupBy("endpoint", "next_endpoint", "ip_address").agg(F.count(F.lit(1)).alias("n")).groupBy("endpoint", "next_endpoint").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("clients")
    )
    return found.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("endpoint")))


def requests_in_flight(docs: DataFrame) -> DataFrame:
    """For each UTC minute in which a request starts: how many do, and the most
    requests that were being answered at one instant, with its earliest time.

    A request lasts from its time to ``response_ms`` milliseconds later, which is
    no longer part of it.  Requests that take no time or have none play no part.
    """
    start = F.unix_micros("timestamp")
    lasting = docs.where("timestamp is not null and response_ms > 0")
    change = lambda at, by: F.struct(at.alias("us"), F.lit(by).alias("change"))
    events = lasting.select(F.inline(F.array(change(start, 1), change(start + F.col("response_ms") * 1000, -1))))
    minute = (F.col("us") - F.pmod("us", F.lit(60 * SECOND))).alias("minute")
    # A flood's requests of one instant become one row before they are ordered.
    instants = events.groupBy("us").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")).select("us", "change", "started", minute)
    # One row a minute is ordered in one task: half a million a year.
    before = F.sum("change").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    minutes = minutes.select("minute", "started", F.coalesce(before, F.lit(0)).alias("carried")).where("started > 0")
    begun = minutes.select("minute", F.col("minute").alias("us"), F.lit(0).alias("change"))
    each = instants.select("minute", "us", "change").unionByName(begun).groupBy("minute", "us").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("minute").orderBy("us").rowsBetween(Window.unboundedPreceding, 0))
    peaks = each.withColumn("level", level).groupBy("minute").agg(F.max(F.struct("level", (-F.col("us")).alias("sooner"))).alias("peak"))
    return minutes.join(peaks, "minute").select(
        F.timestamp_micros("minute").alias("minute_start"), F.col("started").cast("bigint").alias("started"),
        (F.col("carried") + F.col("peak.level")).cast("bigint").alias("peak_in_flight"), F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"),
    )


def _admitted(limit: int, span: int):
    def admit(instants: pa.Table) -> pa.Table:
        """How many requests of each instant pass the limit, in order of time."""
        instants = instants.sort_by("us")
        recent, active, passed = deque(), 0, []
        for us, n in zip(instants.column("us").to_pylist(), instants.column("n").to_pylist(), strict=True):
            while recent and recent[0][0] <= us - span:
                active -= recent.popleft()[1]
            passed.append(min(n, limit - active))
            active += passed[-1]
            recent.append((us, passed[-1]))
        return pa.table({"ip_address": instants.column("ip_address"), "us": instants.column("us"), "admitted": pa.array(passed, pa.int64())})

    return admit


def rate_limit_trial(docs: DataFrame, limit: int = THRESHOLD, span: str = WINDOW) -> DataFrame:
    """What a limit of ``limit`` requests a client within ``span`` would have refused: per
    client its requests, those refused, the first of these, and the time that answering them took.

    A request passes if fewer than ``limit`` of the client's earlier ones passed
    less than ``span`` before it; refused ones don't count.  Requests of one instant
    go by doc_id.  Whether a request passes depends on the ones before, so time
    is cut where a client was silent for a whole span, and only instants with
    their number of requests are gone through in order, and only where they can
    exceed the limit.
    """
    width = TB.parse_interval(span) * SECOND
    rows = docs.where(F.col("timestamp").isNotNull()).select("ip_address", "doc_id", "response_ms", F.unix_micros("timestamp").alias("us"))
    slot = F.floor(F.col("us") / F.lit(width)).alias("slot")
    instants = rows.groupBy("ip_address", "us").agg(F.count(F.lit(1)).alias("n")).select("*", slot)
    slots = instants.groupBy("ip_address", "slot").agg(F.sum("n").alias("n"))
    # Slots without a gap have the same difference to their number.
    burst = (F.col("slot") - F.row_number().over(Window.partitionBy("ip_address").orderBy("slot"))).alias("burst")
    bursts = slots.select("ip_address", "slot", "n", burst)
    large = bursts.groupBy("ip_address", "burst").agg(F.sum("n").alias("n")).where(F.col("n") > limit).select("ip_address", "burst")
    doubtful = instants.join(bursts.select("ip_address", "slot", "burst"), ["ip_address", "slot"]).join(large, ["ip_address", "burst"])
    passed = doubtful.select("ip_address", "us", "n", "burst").groupBy("ip_address", "burst").applyInArrow(_admitted(limit, width), "ip_address string, us long, admitted long")
    number = F.row_number().over(Window.partitionBy("ip_address", "us").orderBy("doc_id"))
    judged = rows.withColumn("number", number).join(passed, ["ip_address", "us"], "left").withColumn("out", F.coalesce(F.col("number") > F.col("admitted"), F.lit(False)))
    return judged.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("out").alias("refused"), F.timestamp_micros(F.min(F.when(F.col("out"), F.col("us")))).alias("first_refused"),
        F.coalesce(F.sum(F.when(F.col("out"), F.col("response_ms"))), F.lit(0)).alias("spared_ms"),
    )


SIGNATURE_FIELDS = ["http_method", "endpoint", "protocol", "referer", "user_agent"]


def attack_signatures(docs: DataFrame, min_percent: int = 1, pure_percent: int = 90, threshold: int = THRESHOLD, window: str = WINDOW) -> DataFrame:
    """The shortest patterns of request fields that floods have and bystanders don't.

    Attack requests are those of a client in a window in which it sent more than
    ``threshold``; bystanders are clients without any.  A pattern fixes the value of
    some fields.  It is useful if it matches ``min_percent`` of the attack requests
    or more, and ``pure_percent`` of what it matches are attack requests.  Patterns of
    which a part is useful by itself are left out.
    """
    slot = TB.bucket_index(F.col("timestamp"), TB.parse_interval(window))
    # One row for each client, window and content: floods repeat theirs.
    contents = docs.where(F.col("timestamp").isNotNull()).groupBy("ip_address", slot.alias("slot"), *SIGNATURE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    windows = contents.groupBy("ip_address", "slot").agg((F.sum("n") > threshold).alias("attack"))
    attackers = windows.where("attack").select("ip_address").distinct().withColumn("attacker", F.lit(True))
    marked = contents.join(windows, ["ip_address", "slot"]).join(attackers, "ip_address", "left").where("attack or attacker is null")
    counts = marked.groupBy(*SIGNATURE_FIELDS).agg(F.sum(F.when(F.col("attack"), F.col("n")).otherwise(0)).alias("attacks"), F.sum(F.when(F.col("attack"), 0).otherwise(F.col("n"))).alias("others"))
    folder = run_folder(docs.sparkSession, "attack_contents")
    counts.write.parquet(folder)
    stored = counts = docs.sparkSession.read.schema(counts.schema).parquet(folder)
    total = stored.agg(F.sum("attacks").alias("total"))
    often = F.col("attacks") * 100 >= F.col("total") * min_percent
    # No field has more than 100 / min_percent values that are frequent enough; all others can be in no pattern.
    for field in SIGNATURE_FIELDS:
        frequent = stored.groupBy(field).agg(F.sum("attacks").alias("attacks")).join(F.broadcast(total)).where(often).select(field, F.col(field).alias("_value"))
        counts = counts.join(F.broadcast(frequent), field, "left").withColumn(field, F.col("_value")).drop("_value")
    counts = counts.groupBy(*SIGNATURE_FIELDS).agg(F.sum("attacks").alias("attacks"), F.sum("others").alias("others"))
    patterns = counts.cube(*SIGNATURE_FIELDS).agg(F.sum("attacks").alias("attacks"), F.sum("others").alias("others"), F.grouping_id().alias("left_out"))
    fixed = [(F.col("left_out").bitwiseAND(F.lit(1 << i)) == 0) == F.col(f).isNotNull() for i, f in enumerate(reversed(SIGNATURE_FIELDS))]
    pure = F.col("attacks") * 100 >= (F.col("attacks") + F.col("others")) * pure_percent
    useful = patterns.where(reduce(and_, fixed)).where(F.coalesce(*SIGNATURE_FIELDS).isNotNull()).join(F.broadcast(total)).where(often & pure & (F.col("attacks") > 0))
    # At most 100 / min_percent patterns for each choice of fields.
    part, whole = useful.alias("part"), useful.alias("whole")
    within = [F.col(f"part.{f}").isNull() | (F.col(f"part.{f}") == F.col(f"whole.{f}")) for f in SIGNATURE_FIELDS]
    shorter = F.bit_count("part.left_out") > F.bit_count("whole.left_out")
    return whole.join(F.broadcast(part), reduce(and_, within, shorter), "left_anti").select(
        *SIGNATURE_FIELDS, F.col("attacks").alias("attack_requests"), F.col("others").alias("bystander_requests")
    )
