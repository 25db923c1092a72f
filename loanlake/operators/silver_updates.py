"""Compute the rows to upsert into a silver table for a batch of new versions.

``existing`` holds the stored rows whose ids appear in the batch. It is looked up once and reused
instead of the full table wherever possible.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.clock import Clock
from loanlake.operators import silver
from loanlake.operators.joins import join_lookup
from loanlake.operators.versions import get_latest_versions, get_newer_versions
from loanlake.scratch import materialize
from loanlake.session import union_all


def with_refreshed_at(df: DataFrame, clock: Clock) -> DataFrame:
    return df.withColumn("refreshed_at", F.lit(clock.now))


def get_changed_loans(
    existing: DataFrame, incoming: DataFrame, today: date, stale_loans: DataFrame | None
) -> DataFrame:
    """Return loans with a newer version, plus any ``stale_loans`` whose days past due changed."""
    updates = silver.with_aging_columns(
        get_newer_versions(existing, incoming, "loan_id"), today
    )
    if stale_loans is None:
        return updates
    refreshed = silver.with_aging_columns(
        stale_loans.withColumn("stored_days", F.col("dpd_days")), today
    )
    changed = union_all(
        [updates, refreshed.filter("dpd_days != stored_days").drop("stored_days")]
    )
    return get_latest_versions(changed, "loan_id")


def get_changed_instalments(previous_loans: DataFrame, loans: DataFrame) -> DataFrame:
    """Return loans whose ``emi_amount`` differs from ``previous_loans``, using 0 if missing."""
    return (
        previous_loans.selectExpr("loan_id", "emi_amount AS priced_at")
        .join(loans.select("loan_id", "emi_amount"), "loan_id", "full")
        .fillna(0)
        .filter("priced_at != emi_amount")
        .select("loan_id", "emi_amount")
    )


def get_changed_payments(
    existing: DataFrame,
    incoming: DataFrame,
    stale_payments: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Recompute newer payment versions and ``stale_payments`` against current instalments."""
    updates = get_newer_versions(existing, incoming, "payment_id")
    changed = get_latest_versions(union_all([updates, stale_payments]), "payment_id")
    return silver.with_instalments(changed.drop("emi_amount"), loans)


def get_changed_calls(
    existing: DataFrame, incoming: DataFrame, stored_calls: DataFrame
) -> DataFrame:
    """Return new, updated and renumbered calls, each with its ``previous_seq``.

    A loan's calls are renumbered only from the earliest position where a call is added or removed.
    A single scan of ``stored_calls`` fetches the later calls and only counts the earlier ones, so
    new calls on a hot key such as the house account don't shuffle its entire history.
    """
    updates = materialize(
        get_newer_versions(existing, incoming, "call_id"), "newer-calls"
    )
    superseded = existing.join(updates, "call_id", "left_semi")
    sort_key = silver.attempt_order()
    first_changes = (
        union_all([updates, superseded])
        .groupBy("loan_id")
        .agg(F.min(sort_key).alias("since"))
    )
    first_changes = materialize(first_changes, "first-changes")

    later_call = F.when(
        sort_key >= F.col("since"), F.struct(*stored_calls.columns)
    ).alias("later")
    loan_calls = join_lookup(
        stored_calls, first_changes, "loan_id", "inner", match_nulls=True
    )
    affected = materialize(
        loan_calls.groupBy("loan_id", later_call).count(), "affected-calls"
    )
    offsets = affected.filter("later IS NULL").drop("later")
    later_calls = affected.filter("later IS NOT NULL").select("later.*")

    to_renumber = union_all(
        [
            updates.join(
                existing.select("call_id", "contact_attempt_seq"), "call_id", "left"
            ),
            later_calls.join(updates, "call_id", "left_anti"),
        ]
    ).withColumnRenamed("contact_attempt_seq", "previous_seq")
    return (
        join_lookup(
            silver.with_attempt_numbers(to_renumber),
            offsets,
            "loan_id",
            match_nulls=True,
        )
        .withColumn(
            "contact_attempt_seq",
            F.expr("int(contact_attempt_seq + coalesce(count, 0))"),
        )
        .filter("refreshed_at IS NULL OR contact_attempt_seq != previous_seq")
        .drop("count")
    )
