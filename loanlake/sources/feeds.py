"""CSV feed definitions: columns, header aliases and validation rules."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from loanlake.functions.lending import EARLIEST_DISBURSEMENT, LOAN_STATUSES
from loanlake.quality import rules
from loanlake.quality.rules import ForeignKeyRule, Rule
from loanlake.sources import schemas

MAX_CALL_SECONDS = 7200


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of CSV files, defined by its name, key column, rules and header aliases.

    The key is always required. ``table`` names the input table of previously loaded rows, if any.
    The feed keeps that table's columns, those referenced by its rules and aliases, and any
    ``extra_columns``. Duplicate keys within a file resolve to the last line, unless ``edited_at``
    names a timestamp column to order by.
    """

    source: str
    key: str
    rules: Sequence[Rule] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    table: str | None = None
    extra_columns: Sequence[str] = ()
    edited_at: str | None = None

    def __post_init__(self) -> None:
        rules_by_label = {
            rule.label: rule for rule in (*self.rules, *rules.required(self.key))
        }
        object.__setattr__(
            self,
            "rules",
            tuple(rules_by_label[label] for label in sorted(rules_by_label)),
        )

    @classmethod
    def from_header(cls, source: str, header: Sequence[str]) -> Feed:
        """Infer a feed with no custom rules from a header.

        The key is ``id`` if present, then ``<singular source>_id``, then the first column.
        """
        candidate_keys = [
            name for name in ("id", f"{source.removesuffix('s')}_id") if name in header
        ]
        return cls(source, [*candidate_keys, *header][0], extra_columns=header)

    @property
    def columns(self) -> tuple[str, ...]:
        column_names = (
            self.key,
            *schemas.SOURCE_COLUMNS.get(self.table, ()),
            *(rule.column for rule in self.rules),
            *self.aliases.values(),
            *self.extra_columns,
            *filter(None, [self.edited_at]),
        )
        return tuple(dict.fromkeys(column_names))

    @property
    def parents(self) -> set[str]:
        """The sources that must be loaded before this one."""
        return {rule.parent for rule in self.rules if isinstance(rule, ForeignKeyRule)}

    def positions(self, header: Sequence[str]) -> dict[str, list[int]]:
        """Map each column to its header positions; aliases can give a column more than one."""
        positions_by_column: dict[str, list[int]] = {}
        for position, name in enumerate(header):
            if name:
                positions_by_column.setdefault(self.aliases.get(name, name), []).append(
                    position
                )
        return positions_by_column

    def missing_columns(self, header: Sequence[str]) -> list[str]:
        present_columns = self.positions(header)
        return [
            r.column
            for r in self.rules
            if r.requires_column and r.column not in present_columns
        ]


def group_by_dependency_level(feeds: Sequence[Feed]) -> Iterator[list[Feed]]:
    """Yield groups of feeds in topological order. Feeds within a group can run concurrently."""
    feeds_by_source = {feed.source: feed for feed in feeds}
    if missing_parents := {parent for feed in feeds for parent in feed.parents} - set(
        feeds_by_source
    ):
        raise ValueError(
            f"these feeds are referred to but not given: {sorted(missing_parents)}"
        )
    sorter = TopologicalSorter({feed.source: feed.parents for feed in feeds})
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [feeds_by_source[source] for source in ready]
        sorter.done(*ready)


LOANS = Feed(
    "loans",
    "loan_id",
    rules=[
        *rules.required("borrower_id", "principal_amount", "disbursement_date"),
        rules.unique("loan_id"),
        rules.positive("principal_amount"),
        rules.in_range("interest_rate", 0, 100, optional=True),
        *rules.past_date("disbursement_date", EARLIEST_DISBURSEMENT),
        rules.one_of("loan_status", LOAN_STATUSES),
        rules.recommended("phone_number"),
    ],
    # Header variants used by lenders.
    aliases={
        "LoanID": "loan_id",
        "loanid": "loan_id",
        "BorrowerID": "borrower_id",
        "CustomerID": "borrower_id",
        "customer_id": "borrower_id",
        "Amt": "principal_amount",
        "Principal": "principal_amount",
        "loan_amount": "principal_amount",
        "DisbursementDate": "disbursement_date",
        "LoanStatus": "loan_status",
    },
    table="loans_raw",
)

PAYMENTS = Feed(
    "payments",
    "payment_id",
    rules=[
        *rules.required("loan_id", "amount", "payment_date", "status"),
        rules.positive("amount"),
    ],
    table="payments_raw",
)

CALLS = Feed(
    "calls",
    "call_id",
    rules=[
        *rules.required("loan_id", "agent_id", "call_start_time"),
        rules.in_range("call_duration_sec", 0, MAX_CALL_SECONDS),
        rules.required_when("no_transcript", "transcript", "call_status", "COMPLETED"),
        rules.foreign_key("unknown_loan", "loan_id", parent="loans"),
    ],
    # Header variants used by call systems.
    aliases={
        "CallID": "call_id",
        "LoanID": "loan_id",
        "AgentID": "agent_id",
        "duration_seconds": "call_duration_sec",
    },
    table="calls_raw",
)

MESSAGES = Feed(
    "messages",
    "message_id",
    rules=rules.required("customer_id", "channel", "sent_time", "status"),
    # Header variants used by messaging gateways.
    aliases={"sent_at": "sent_time", "message_type": "channel"},
    table="messages_raw",
)

CRM = Feed(
    "crm",
    "customer_id",
    rules=rules.required("name", "phone_number"),
    table="crm_raw",
    edited_at="last_updated",
)

TTS = Feed(
    "tts",
    "tts_id",
    rules=rules.required("customer_id", "delivery_time", "status"),
    table="tts_reminders",
)

FEEDS = (LOANS, PAYMENTS, CALLS, MESSAGES, CRM, TTS)
