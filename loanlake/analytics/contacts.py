"""Borrower contact analytics: timing, frequency and outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.lending import (
    FIRST_CONTACT_HOUR,
    LAST_CONTACT_HOUR,
    is_contact_hour,
)
from loanlake.functions.measures import or_else, percent, sum_or_zero
from loanlake.operators.joins import join_lookup
from loanlake.operators.ordered import (
    SegmentedWindow,
    join_as_of,
    compute_exact_medians,
)
from loanlake.operators.silver import attempt_order
from loanlake.operators.versions import LOADED_AT
from loanlake.session import get_parallelism, union_all

MICROS_PER_SECOND = 1_000_000
REDIAL_GAP = timedelta(minutes=30)
_PLACEHOLDER = r"\{[A-Za-z0-9_]+\}"
_CHUNK_ROWS = 100_000


def union_contacts(
    calls: DataFrame, messages: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Union calls, messages and reminders as (``channel``, ``customer_id``, ``contacted_at``)."""
    channels = {
        "call": (calls, "call_start_time"),
        "message": (messages, "sent_time"),
        "tts": (reminders, "delivery_time"),
    }
    return union_all(
        df.select(
            F.lit(channel).alias("channel"),
            "customer_id",
            F.col(time_col).alias("contacted_at"),
        )
        for channel, (df, time_col) in channels.items()
    )


def audit_contact_hours(contacts: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count contacts outside the permitted hours by time zone, channel and local date."""
    local_time = F.from_utc_timestamp("contacted_at", F.col("time_zone"))
    hour = F.hour(local_time)
    affected_customer_id = F.when(~is_contact_hour(hour), F.col("customer_id"))
    return (
        contacts.withColumn("time_zone", F.explode(F.lit(list(time_zones))))
        .groupBy("time_zone", "channel", F.to_date(local_time).alias("contact_date"))
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(hour < FIRST_CONTACT_HOUR).alias("too_early"),
            F.count_if(hour > LAST_CONTACT_HOUR).alias("too_late"),
            F.count_distinct(affected_customer_id).alias("customers_affected"),
        )
    )


def _filter_timestamped_loan_calls(calls: DataFrame) -> DataFrame:
    return calls.filter("loan_id IS NOT NULL AND call_start_time IS NOT NULL")


def compute_peak_call_counts(calls: DataFrame) -> DataFrame:
    """Compute each loan's peak call count over a sliding 168-hour window and per calendar day.

    Each call emits +1 when it starts and -1 a week later, so the window count is a running sum.
    On equal timestamps the -1 events sort first, making the window's lower bound exclusive.
    """
    events = _filter_timestamped_loan_calls(calls).selectExpr(
        "loan_id",
        "call_id",
        "stack(2, call_start_time, 1, call_start_time + interval 168 hours, -1) AS (at, step)",
    )
    running_counts = SegmentedWindow(["loan_id"], ["at", "step", "call_id"]).scan(
        events, sums={"others": "step"}
    )
    peak_sort_key = F.struct((-F.col("others") - 1).alias("negated_load"), "at")
    return (
        running_counts.filter("step = 1")
        .groupBy("loan_id", F.to_date("at"))
        .agg(F.count("*").alias("calls"), F.min(peak_sort_key).alias("peak"))
        .groupBy("loan_id")
        .agg(
            F.sum("calls").alias("total_calls"),
            (-F.min("peak")["negated_load"]).alias("peak_calls_7d"),
            F.min("peak")["at"].alias("peak_at"),
            F.max("calls").alias("peak_calls_day"),
        )
    )


def _count_attempts_until_contact(calls: DataFrame) -> DataFrame:
    """Count each loan's calls through its first success, or all calls if it was never ``reached``.

    Counting the calls up to the first success gives its attempt number without a sort.
    """
    attempts = calls.select(
        "loan_id", "call_success_flag", attempt_order().alias("place")
    )
    first_successes = (
        attempts.filter("call_success_flag")
        .groupBy("loan_id")
        .agg(F.min("place").alias("success"))
    )
    return (
        join_lookup(attempts, first_successes, "loan_id")
        .filter("success IS NULL OR place <= success")
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("length"),
            F.bool_or("call_success_flag").alias("reached"),
        )
    )


def compute_contact_rates_by_attempt(calls: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute loans attempted, loans reached and contact rates by ageing bucket and attempt."""
    # Distinct attempt counts sum to at most the number of calls, so window partitions stay small.
    bucket_window = Window.partitionBy("loan_aging_bucket")
    running_window = bucket_window.orderBy("length")
    attempt_ranges = (
        _count_attempts_until_contact(calls)
        .join(loans, "loan_id")
        .groupBy("loan_aging_bucket", "length")
        .agg(F.count("*").alias("ended"), F.count_if("reached").alias("reached"))
        .withColumns(
            {
                "shorter": F.lag("length", 1, 0).over(running_window),
                "loans": F.sum("ended").over(bucket_window),
                "loans_tried": F.sum("ended").over(
                    bucket_window.orderBy(F.desc("length"))
                ),
                "reached_earlier": F.sum("reached").over(running_window)
                - F.col("reached"),
            }
        )
    )
    # A loan that is never reached can have a very long attempt range, so explode ranges in chunks.
    chunks_expr = f"explode(sequence(shorter, length - 1, {_CHUNK_ROWS})) AS chunk"
    attempts_expr = (
        f"explode(sequence(chunk + 1, least(chunk + {_CHUNK_ROWS}, length))) AS attempt"
    )
    loans_reached = F.expr("if(attempt = length, reached, 0)")
    return (
        attempt_ranges.selectExpr("*", chunks_expr)
        .repartition(get_parallelism(calls.sparkSession), "chunk")
        .selectExpr("*", attempts_expr)
        .select(
            "loan_aging_bucket",
            F.col("attempt").cast("int").alias("attempt_no"),
            "loans_tried",
            loans_reached.alias("loans_reached"),
            percent(loans_reached, "loans_tried").alias("reach_pct"),
            percent(F.col("reached_earlier") + loans_reached, "loans").alias(
                "cumulative_pct"
            ),
        )
    )


def aggregate_call_outcomes_by_risk(
    calls: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Aggregate call success by hour, direction and customer risk category as of the call start."""
    timestamped_calls = calls.filter("call_start_time IS NOT NULL").selectExpr(
        "customer_id",
        "call_start_time AS at",
        "call_id",
        "call_direction",
        "call_success_flag",
    )
    risk_history = customer_versions.select(
        "customer_id", F.col(LOADED_AT).alias("at"), "risk_category"
    )
    return (
        join_as_of(timestamped_calls, risk_history, "customer_id", "at", "call_id")
        .groupBy(
            or_else("state.risk_category", "UNKNOWN").alias("risk_category"),
            or_else("call_direction", "UNKNOWN").alias("call_direction"),
            F.hour("at").alias("call_hour"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("call_success_flag").alias("calls_successful"),
        )
        .withColumn("success_pct", percent("calls_successful", "calls"))
    )


def find_overlapping_calls(calls: DataFrame) -> DataFrame:
    """Find days on which an agent's calls overlap, with reported and actual time on calls."""
    start_micros = F.unix_micros("call_start_time")
    intervals = calls.filter(
        "agent_id IS NOT NULL AND call_start_time IS NOT NULL AND call_duration_sec > 0"
    ).select(
        "agent_id",
        F.col("call_date").alias("report_date"),
        "call_id",
        "call_duration_sec",
        start_micros.alias("starts"),
        (start_micros + F.col("call_duration_sec") * MICROS_PER_SECOND).alias("ends"),
    )
    with_busy_until = SegmentedWindow(
        ["agent_id", "report_date"], ["starts", "call_id"]
    ).scan(intervals, maxima={"busy_until": "ends"})
    non_overlapping_micros = F.expr("greatest(ends - greatest(starts, busy_until), 0)")
    return (
        with_busy_until.groupBy("agent_id", "report_date")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("starts") < F.col("busy_until")).alias(
                "overlapping_calls"
            ),
            F.sum("call_duration_sec").alias("reported_seconds"),
            (F.sum(non_overlapping_micros) / MICROS_PER_SECOND).alias("busy_seconds"),
        )
        .filter("overlapping_calls > 0")
    )


def sessionize_redials(calls: DataFrame) -> DataFrame:
    """Group each loan's calls into sessions separated by gaps of at least :data:`REDIAL_GAP`.

    Calls in the same gap-sized time bucket always share a session, so the window runs over buckets
    instead of calls. This bounds the rows per loan and day regardless of call volume.
    """
    gap_micros = int(REDIAL_GAP.total_seconds()) * MICROS_PER_SECOND
    micros = F.unix_micros("call_start_time")
    bucketed_calls = _filter_timestamped_loan_calls(calls).withColumn(
        "cell", micros - F.pmod(micros, F.lit(gap_micros))
    )
    running_window = Window.partitionBy("loan_id").orderBy("cell")
    is_new_session = or_else(
        F.col("first") >= F.lag("last").over(running_window) + REDIAL_GAP, True
    )
    bucket_sessions = (
        bucketed_calls.groupBy("loan_id", "cell")
        .agg(
            F.min("call_start_time").alias("first"),
            F.max("call_start_time").alias("last"),
        )
        .withColumn("opening", F.when(is_new_session, F.col("first")))
        .select(
            "loan_id",
            "cell",
            F.max("opening").over(running_window).alias("session_start"),
        )
    )
    return (
        join_lookup(bucketed_calls, bucket_sessions, ["loan_id", "cell"], "inner")
        .groupBy("loan_id", "session_start")
        .agg(
            F.max("call_start_time").alias("last_call_at"),
            F.count("*").alias("calls"),
            F.count_distinct("agent_id").alias("agents"),
            F.bool_or("call_success_flag").alias("reached"),
        )
    )


def build_message_funnel(messages: DataFrame) -> DataFrame:
    """Compute sent, delivered, opened and failed counts and median delay by channel and day."""
    group_cols = ["channel", "sent_date"]
    delay_micros = F.unix_micros("delivered_time") - F.unix_micros("sent_time")
    sent_messages = messages.select(
        or_else("channel", "UNKNOWN").alias("channel"),
        F.to_date("sent_time").alias("sent_date"),
        "delivery_status",
        F.when(delay_micros >= 0, delay_micros).alias("delay"),
    )
    status = F.col("delivery_status")
    funnel = sent_messages.groupBy(*group_cols).agg(
        F.count("*").alias("sent"),
        F.count_if(status.isin("DELIVERED", "READ")).alias("delivered"),
        F.count_if(status == "READ").alias("opened"),
        F.count_if(status == "FAILED").alias("failed"),
    )
    return join_lookup(
        funnel,
        compute_exact_medians(sent_messages, group_cols, "delay"),
        group_cols,
        match_nulls=True,
    ).select(
        *funnel.columns,
        percent("delivered", "sent").alias("delivery_pct"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_delay_sec"),
    )


def find_unfilled_placeholders(texts_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Find unrendered template placeholders in sent texts. Each input is (id, customer, text)."""
    placeholders = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_PLACEHOLDER), 0)
    )
    return (
        union_all(
            df.toDF("id", "customer_id", "text").withColumn("source", F.lit(source))
            for source, df in texts_by_source.items()
        )
        .withColumn("placeholder", F.explode(placeholders))
        .groupBy("source", "placeholder")
        .agg(
            F.count("*").alias("texts"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("id").alias("first_id"),
        )
    )


def aggregate_monthly_calls(calls: DataFrame) -> DataFrame:
    """Aggregate additive call metrics by agent and month."""
    return (
        calls.filter("agent_id IS NOT NULL AND call_date IS NOT NULL")
        .groupBy("agent_id", F.trunc("call_date", "month").alias("report_month"))
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(F.col("call_status") == "COMPLETED").alias("calls_completed"),
            sum_or_zero("call_duration_sec").alias("talk_seconds"),
        )
    )
