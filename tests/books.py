"""Small loan book datasets for tests. All names, numbers, addresses and transcripts are fake."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanlake import PERIOD_END
from loanlake.sources.schemas import SOURCE_COLUMNS, INPUT_SCHEMAS

TODAY = PERIOD_END.today
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def days_ago(days: int) -> str:
    return (TODAY - timedelta(days)).isoformat()


def write_table(
    path: Path, table: str, rows: Sequence[Mapping], drop: Sequence[str] = ()
) -> None:
    """Write rows using the table's schema. Missing lineage columns get defaults, others null."""
    columns = (
        column.replace("`", "").split() for column in INPUT_SCHEMAS[table].split(",")
    )
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns if name not in drop]
    )
    records = []
    for row in rows:
        loaded_at = (
            row.get("etl_loaded_at") or row.get("updated_at") or parse_utc("2025-01-01")
        )
        lineage = {
            "source_file": "f.csv",
            "updated_at": loaded_at,
            "etl_loaded_at": loaded_at,
        }
        records.append(lineage | dict(row))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_book(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def build_spool_tables(*files: tuple[str, str, Sequence[str]]) -> dict[str, list[dict]]:
    """Build the spool tables from (source, header, lines) tuples.

    File IDs start at 1 and arrival times are one minute apart.
    """
    return {
        "feed_files": [
            {
                "file_id": file_id,
                "source": source,
                "file_name": f"{source}_{file_id}.csv",
                "arrived_at": parse_utc("2025-06-30 21:00")
                + timedelta(minutes=file_id),
                "header_line": header,
            }
            for file_id, (source, header, _) in enumerate(files, 1)
        ],
        "feed_lines": [
            {"file_id": file_id, "row_no": row_no, "csv_line": line}
            for file_id, (_, _, lines) in enumerate(files, 1)
            for row_no, line in enumerate(lines)
        ],
    }


class EdgeCaseBook:
    """Generates a random loan book with many boundary values, ties, hot keys and corrupted text."""

    BLANKS = (None, "", " ", "\t\r\n")
    UNREADABLE = (
        "NaN",
        "1e3",
        "12,500.00",
        "2025",
        "2025-02-30",
        ".5",
        "5.",
        "٣",
        "7\u00a0",
    )
    FAR_DAYS = ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-30")
    TEXTS = (
        "Pay {amount} by {date}, {amount}!",
        'Agent: Hello. Customer: I said "no",\nthe fee is wrong',
        "Agent: Hello. Customer: wages come Friday, I will pay then",
        "किस्त {Name_1} {} {a b} {{x}}",
        "NA",
        "back\\slash\r\nand more",
    )

    def __init__(self, seed: int, size: int = 40):
        self.random = random.Random(seed)
        self.size = size
        self.loans = [f"L{n}" for n in range(size)] + ["l1", "L1 ", "Ĺ😀"]
        self.customers = [f"C{n}" for n in range(size // 2)] + ["c1", "Ａ", "😀"]
        self.agents = [
            "A1",
            "A2",
            "A3",
            "A4",
            "A5",
            "A6",
            "A7",
            "A8",
            "A9",
            "unassigned",
            " ",
        ]

    def tables(self) -> dict[str, list[dict]]:
        def make_ids(prefix: str, factor: int) -> list[str]:
            return [f"{prefix}{n}" for n in range(self.size * factor)]

        branches = ["B1"] * 6 + [None, " ", "unknown", ' "Zweig" ü', "B2"]
        return {
            "loans_raw": self._versions("loan_id", self.loans, self._loan, 7),
            "payments_raw": self._versions(
                "payment_id", make_ids("P", 10), self._payment, 4
            ),
            "calls_raw": self._versions("call_id", make_ids("K", 16), self._call, 3),
            "messages_raw": self._versions(
                "message_id", ["", *make_ids("M", 4)], self._message, 2
            ),
            "crm_raw": self._versions(
                "customer_id", self.customers[2:], self._customer, 3
            ),
            "tts_reminders": [
                {"tts_id": key, **self._reminder()} for key in make_ids("T", 3)
            ],
            "crm_interactions": [
                {"crm_id": key, **self._interaction()} for key in make_ids("I", 3)
            ],
            "agents": [
                {"agent_id": a, "branch_id": b} for a, b in zip(self.agents, branches)
            ],
            "ingestion_log": [
                {"log_id": n * 7 % 121, **self._load()} for n in range(120)
            ],
            "etl_cursors": [
                {"source": "loans", "cursor_text": "2025-06-01T05:30:00+05:30"},
                {"source": "payments", "cursor_text": " 15/06/2025 00:00:00"},
                {"source": "calls", "cursor_text": "2025-06-15T00:00:00.000000Z"},
                {"source": "messages", "cursor_text": "soon"},
                {"source": "CRM", "cursor_text": "2025-06-01 00:00:00"},
            ],
            **self._files(),
        }

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _or_blank(self, value):
        return self._pick(*self.BLANKS) if self.random.random() < 0.08 else value

    def _dirty(self, value: object):
        text = str(value)
        return self._or_blank(
            self._pick(*[text] * 10, f" {text}\t", self._pick(*self.UNREADABLE))
        )

    def _code(self, *codes: str):
        code = self._pick(*codes)
        return self._or_blank(self._pick(code, code.upper(), f"\n{code.title()} "))

    def _key(self, keys: Sequence[str]):
        """Sample a key with skew: the first key is drawn about a third of the time."""
        return self._or_blank(
            self._pick(*[keys[0]] * 4, *self.random.sample(keys, 7), "nobody")
        )

    def _day(self) -> date:
        boundary = self._pick(
            -1, 0, 0, 0, 1, 2, 3, 4, 7, 8, 29, 30, 31, 60, 61, 90, 91, 180, 181
        )
        return TODAY - timedelta(
            self._pick(boundary, boundary, self.random.randrange(220))
        )

    def _moment(self) -> datetime:
        time = self._pick(
            "00:00:00",
            "02:30:00",
            "07:59:59",
            "08:00:00",
            "08:00:00",
            "08:00:30",
            "08:00:30.5",
            "08:14:59.999999",
            "08:30:00",
            "08:59:59",
            "09:29:58",
            "14:30:00",
            "19:59:59",
            "20:00:00",
            "23:59:59",
        )
        return parse_utc(f"{self._day()} {time}")

    def _date_text(self):
        return self._dirty(self._pick(*[self._day()] * 30, self._pick(*self.FAR_DAYS)))

    def _time_text(self):
        timestamp = self._moment()
        if self.random.random() < 0.03:
            return f"{self._pick(*self.FAR_DAYS)} {timestamp.time()}"
        naive = timestamp.replace(tzinfo=None)
        return self._dirty(
            self._pick(
                naive.isoformat(" "),
                naive.isoformat(" "),
                f"{naive.isoformat()}Z",
                f"{(naive + timedelta(minutes=330)).isoformat()}+05:30",
                f"{(naive - timedelta(hours=8)).isoformat(' ')}-08:00",
                naive.strftime("%d/%m/%Y %H:%M:%S"),
            )
        )

    def _amount(self):
        typical = self._pick("100", "100.00", "50", "250.5", "1000", "99.995", "1200")
        edge_case = self._pick("0", "-20.005", "0.004", "+7", "999999999999.995")
        return self._dirty(self._pick(typical, typical, typical, typical, edge_case))

    def _versions(
        self, key: str, ids: Sequence[str], make_row, num_timestamps: int
    ) -> list[dict]:
        boundaries = (
            "2025-05-31 23:59:59.999999",
            "2025-06-01",
            "2025-06-15",
            "2025-06-30 23:59:59.5",
        )
        rows = []
        for record_id in ids:
            times = sorted(
                {
                    parse_utc(self._pick(*boundaries)),
                    *(self._moment() for _ in range(num_timestamps)),
                }
            )
            row = make_row()
            for loaded_at in sorted(
                self.random.sample(times, self.random.randint(1, len(times)))
            ):
                row = row | dict(self.random.sample(sorted(make_row().items()), 4))
                lag = timedelta(
                    seconds=self._pick(-0.5, 0, 0, 900, 900.5, 901, 3e5, 4e6)
                )
                lineage = {
                    "source_file": self._pick("a.csv", "b.csv", "B.csv", "c.csv"),
                    "updated_at": self._pick(
                        loaded_at - lag, loaded_at - lag, parse_utc("2025-06-15")
                    ),
                    "etl_loaded_at": loaded_at,
                }
                rows += [{key: record_id, **row, **lineage}] * self._pick(1, 1, 1, 2)
        self.random.shuffle(rows)
        return rows

    def _loan(self) -> dict:
        disbursed_on = self._pick(
            "2009-12-31", "2010-01-01", "2024-01-31", "2024-08-30", self._day()
        )
        return {
            "borrower_id": self._key(self.customers),
            "lender_id": self._or_blank(self._pick("N1", "N1", "N2", "n2", "unknown")),
            "principal_amount": self._amount(),
            "emi_amount": self._amount(),
            "total_paid": self._amount(),
            "tenure_months": self._dirty(
                self._pick(0, 6, "12.0", 36, "1.5", -3, 999999999, 10**9)
            ),
            "due_date": self._pick(None, self._date_text(), self._date_text()),
            "next_due_date": self._date_text(),
            "loan_status": self._code(
                "active", "active", "active", "closed", "npa", "written_off"
            ),
            "disbursement_date": self._dirty(disbursed_on),
        }

    def _payment(self) -> dict:
        statuses = (
            "success",
            "paid",
            "ok",
            "succeeded",
            "fail",
            "error",
            "nsf",
            "return",
            "held",
        )
        return {
            "customer_id": self._key(self.customers),
            "loan_id": self._key(self.loans),
            "amount": self._amount(),
            "payment_date": self._date_text(),
            "payment_method": self._code("upi", "cash", "unknown"),
            "transaction_id": self._key([f"X{n}" for n in range(self.size * 3)]),
            "status": self._code(*statuses),
            "gateway_status": self._pick(None, self._code(*statuses)),
        }

    def _call(self) -> dict:
        durations = (0, 1, 30, 31, "31.0", 45, 45, 900, 7200, -5, "30.5")
        return {
            "loan_id": self._key(self.loans[:-6]),
            "customer_id": self._key(self.customers),
            "agent_id": self._key(self.agents),
            "call_start_time": self._time_text(),
            "call_duration_sec": self._dirty(self._pick(*durations)),
            "duration_seconds": self._pick(None, self._dirty(self._pick(*durations))),
            "transcript": self._or_blank(self._pick(*self.TEXTS)),
            "call_direction": self._code("outbound", "outbound", "inbound"),
            "call_status": self._code("completed", "completed", "no_answer", "busy"),
        }

    def _message(self) -> dict:
        return {
            "customer_id": self._key(self.customers),
            "channel": self._code("sms", "whatsapp"),
            "message_text": self._or_blank(self._pick(*self.TEXTS)),
            "sent_time": self._time_text(),
            "delivered_time": self._time_text(),
            "status": self._code("pending", "delivered", "read", "failed"),
            "delivery_status": self._pick(
                None, self._code("delivered", "read", "failed")
            ),
        }

    def _customer(self) -> dict:
        suffix = self.random.randrange(self.size)
        phones = (
            f"+1 555 555 01{suffix:02d}",
            f"155555501{suffix:02d}",
            "+10000000000",
            "555501",
        )
        return {
            "name": self._or_blank(self._pick("Ann Example", " Bo Sample ")),
            "phone_number": self._or_blank(self._pick(*phones)),
            "email": self._code(
                f"u{self.random.randrange(self.size // 2)}@example.org"
            ),
            "risk_category": self._code("low", "high"),
        }

    def _reminder(self) -> dict:
        return {
            "customer_id": self._key(self.customers),
            "message_text": self._or_blank(self._pick(*self.TEXTS)),
            "language": self._code("hindi", "tamil"),
            "delivery_time": self._time_text(),
            "status": self._code("delivered", "failed"),
            "updated_at": self._pick(None, self._moment()),
        }

    def _interaction(self) -> dict:
        return {
            "loan_id": self._key(self.loans) or "",
            "customer_id": self._key(self.customers),
            "interaction_type": self._code(
                "promise_to_pay", "promise_to_pay", "dispute"
            ),
            "interaction_date": self._pick(
                None, self._moment(), self._moment(), self._moment()
            ),
            "updated_at": self._pick(
                None, parse_utc("1970-01-01"), self._moment(), self._moment()
            ),
        }

    def _load(self) -> dict:
        return {
            "source": self._pick("loans", "loans", "calls", "tts", "crm", "Loans"),
            "file_name": self._pick("a.csv", "b.csv", "f.csv", "lost.csv"),
            "row_count": self._pick(0, 0, 50, 100, 100, 150, 3 * self.size, 2**62),
            "logged_at": self._moment(),
            "status": self._code("success", "success", "partial", "failed") or "",
        }

    def _valid_field(self, source: str, column: str, row_no: int) -> str | None:
        if column == SOURCE_COLUMNS[_TABLE_BY_SOURCE[source]][0]:
            base_id = self.random.randrange(8) if source != "loans" else row_no
            return f"{_ID_PREFIXES[source]}{base_id + self._pick(0, 1000)}"
        if column in ("call_start_time", "sent_time", "delivery_time"):
            return "2025-06-30 08:00:00"
        if column in ("transcript", "name", "customer_id", "channel"):
            return self._pick(*self.TEXTS)
        return {
            "loan_id": self._pick("L0", "L2", "L3"),
            "borrower_id": self._pick(*self.customers),
            "principal_amount": self._pick("0.005", " 1000 ", "250.50"),
            "amount": self._pick("0.005", " 1000 ", "250.50"),
            "interest_rate": self._pick("0", "100", "12.5", "n/a", None),
            "disbursement_date": self._pick("2010-01-01", "2025-06-30", " 2024-02-29"),
            "payment_date": self._pick("2025-06-30", "2025-06-29", "someday"),
            "loan_status": self._pick("active", " Closed", "NPA", "written_off"),
            "status": self._pick("ok", "NSF", "delivered"),
            "agent_id": self._pick("A1", "A9", "nobody"),
            "call_duration_sec": self._pick("0", "7200", "31.5"),
            "call_status": self._pick("completed", "busy"),
            "last_updated": self._time_text(),
            "phone_number": "+0155" if source == "crm" else self._or_blank("+0155"),
        }.get(column, self._dirty(self._pick("12", "failed", *self.TEXTS)))

    def _file(self, source: str, defect: str | None) -> tuple[str, list[str]]:
        optional = [
            c
            for c in SOURCE_COLUMNS[_TABLE_BY_SOURCE[source]]
            if c not in _REQUIRED_COLUMNS[source]
        ]
        optional = [
            c
            for c in optional
            if c != "duration_seconds" and self.random.random() < 0.7
        ]
        columns = [*_REQUIRED_COLUMNS[source], *optional, "export_tag", "Export_Tag"]
        if defect == "column":
            columns.remove(self._pick(*_REQUIRED_COLUMNS[source]))
        columns.append(self._pick(*columns))
        self.random.shuffle(columns)

        lines = []
        for row_no in range(0 if defect == "empty" else self._pick(5, 12, 30)):
            fields = [self._valid_field(source, column, row_no) for column in columns]
            if defect == "values":
                bad_values = (
                    "L1",
                    "-1",
                    "7200.5",
                    "2009-12-31",
                    "2025-07-01",
                    "COMPLETED",
                    *self.BLANKS,
                )
                fields = [
                    self._pick(field, self._pick(*bad_values)) for field in fields
                ]
                fields = fields[: self._pick(0, 1, 3, *[len(fields)] * 9)]
            buffer = io.StringIO()
            quoting = self._pick(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
            csv.writer(buffer, quoting=quoting).writerow(
                fields + self._pick([], [], [], ["surplus"])
            )
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        headers = [
            self._pick(c, *_HEADER_ALIASES.get(source, {}).get(c, ())) for c in columns
        ]
        return ",".join(headers), lines

    def _files(self) -> dict[str, list[dict]]:
        defects = (None, None, None, None, "empty", "column", "values", "values")
        files = [
            (source, *self._file(source, defect))
            for source in _TABLE_BY_SOURCE
            for defect in defects
        ]
        tables = build_spool_tables(*files, ("Loans", "loan_id", ["L1"]))
        for file in tables["feed_files"]:
            file["arrived_at"] = parse_utc(
                self._pick("2025-03-01", "2025-06-30 21:00", "2025-07-01")
            )
            file["file_name"] = self._pick(
                "eod.csv", "_eod [1]*.csv", "a/ü=%41:.csv", ""
            )
        tables["feed_lines"].append(
            {"file_id": 999, "row_no": 0, "csv_line": "L1,C1,5,2020-01-01"}
        )
        self.random.shuffle(tables["feed_lines"])
        return tables


_TABLE_BY_SOURCE = dict(
    zip(("loans", "payments", "calls", "messages", "crm", "tts"), SOURCE_COLUMNS)
)
_ID_PREFIXES = dict(zip(_TABLE_BY_SOURCE, "LPKMCT"))
_REQUIRED_COLUMNS = {
    "loans": ("loan_id", "borrower_id", "principal_amount", "disbursement_date"),
    "payments": ("payment_id", "loan_id", "amount", "payment_date", "status"),
    "calls": ("call_id", "loan_id", "agent_id", "call_start_time"),
    "messages": ("message_id", "customer_id", "channel", "sent_time", "status"),
    "crm": ("customer_id", "name", "phone_number"),
    "tts": ("tts_id", "customer_id", "delivery_time", "status"),
}
_HEADER_ALIASES = {
    "loans": {
        "loan_id": ("LoanID", "loanid"),
        "borrower_id": ("BorrowerID", "customer_id"),
        "principal_amount": ("Amt", "Principal"),
    },
    "calls": {"call_id": ("CallID",), "call_duration_sec": ("duration_seconds",)},
    "messages": {"sent_time": ("sent_at",), "channel": ("message_type",)},
}
