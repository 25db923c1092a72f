"""Sample tables and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.session import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ß ñ".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate eight-word sentences with one comma each, at forty words per line."""
    punctuation = {3: ", ", 7: ". "}
    parts = (
        (word.capitalize() if i % 8 == 0 else word)
        + (".\n" if i % 40 == 39 else punctuation.get(i % 8, " "))
        for i, word in enumerate(words(seed, num_words))
    )
    return "".join(parts).rstrip("., \n") + "."


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long text, unusual Unicode and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, ""),
        (9005, "one"),
        (9006, "\ufeffÉCOLE\u00a0école İ ſ 😀\x00\x1f\x85\u2028 end "),
        (9007, generate_prose("long", 60_000)),
        (9008, generate_prose("repeated row", 30)),
        (9008, generate_prose("repeated row", 30)),
        (9009, generate_prose("one id", 30)),
        (9009, generate_prose("two texts", 30)),
        (None, generate_prose("no id", 30)),
        (None, None),
        (-(2**63), generate_prose("least id", 30)),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, list(rows), SCHEMAS[name]).coalesce(3)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    arrow_table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=columns)
    return list(zip(*arrow_table.to_pydict().values()))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine" whose names may collide with those an operator uses."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "_record", "a.b"))
    )


def collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
