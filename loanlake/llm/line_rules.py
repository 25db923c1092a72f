"""Line-level quality filtering: remove failing lines, then accept or reject each document."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.columns import let, sanitized_text, with_struct_fields

LineRule = Callable[[Column], Column]

# Characters that separate the entries of menus and breadcrumbs.
MENU_SEPARATORS = "|>»›•·"
# Link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log (?:in|out)",
    "menu",
    "(?:next|previous)(?: page| post| article)?",
    r"page \d+ of \d+",
    "read more",
    "share(?: this)?",
    "sign (?:in|up|out)",
    "skip to (?:main )?content",
)
# Phrases from legal, cookie and browser notices, matched only in short lines.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie (?:policy|settings)",
    r"copyright (?:© ?|\(c\) ?)?\d{4}",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "licen[sc]ed under",
    "lorem ipsum",
    "privacy policy",
    "released under the .{1,40} licen[sc]e",
    "subscribe to our",
    "terms of (?:use|service)",
    "uses? cookies",
)
MAX_MENU_ENTRY_LENGTH = 40
MAX_NOTICE_LENGTH = 200


def is_navigation(line: Column) -> Column:
    """Match lines consisting of three or more short delimited entries, or only a link label."""
    entry_pattern = f"[^{MENU_SEPARATORS}]{{0,{MAX_MENU_ENTRY_LENGTH}}}+"
    menu_pattern = rf"\A{entry_pattern}(?:[{MENU_SEPARATORS}]{entry_pattern}){{2,}}+\z"
    label_pattern = rf"(?i)\A\P{{L}}*+(?:{'|'.join(NAVIGATION_LABELS)})\P{{L}}*+\z"
    return line.rlike(menu_pattern) | line.rlike(label_pattern)


def is_boilerplate(line: Column) -> Column:
    """Match short lines with a notice phrase. Longer lines may be real content on the topic."""
    return (F.length(line) <= MAX_NOTICE_LENGTH) & F.lower(line).rlike(
        "|".join(NOTICE_PHRASES)
    )


def is_overpunctuated(line: Column) -> Column:
    """Match if symbols and repeated ``!`` or ``?`` exceed two characters and 10% of the line."""
    n_symbols = F.length(line) - F.length(
        F.regexp_replace(line, r"[#*$%&|<>~^=_]+|[!?]{2,}", "")
    )
    return n_symbols > F.greatest(F.length(line) / 10, F.lit(2))


def is_unpunctuated(line: Column) -> Column:
    """No sentence ends in the line. A paragraph whose last sentence breaks off is still prose."""
    return ~line.rlike(r"""[.!?…]["'”’»)\]]*+(?:\s|\z)|[。！？।؟]|:\s*+\z""")


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "unpunctuated": is_unpunctuated,
}


def clean_lines(
    docs: DataFrame,
    *,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_ratio: float = 0.5,
) -> DataFrame:
    """Remove the lines of ``text`` that violate a rule, and flag documents with too much removed.

    Adds or replaces these columns:

    * ``clean_text``: the remaining lines. Blank lines are kept but count as zero characters.
    * ``removed_lines``: the zero-based index of each removed line and the first rule it violated.
    * ``lost_share``: the fraction of the lines' characters that was removed.
    * ``accepted``: whether any text remains and ``lost_share`` is at most ``max_removed_ratio``.

    Each row is processed independently and in full, without a shuffle, so duplicate rows, null ids
    and empty tables need no special handling. Null text is treated as empty: nothing is removed
    and the document is not accepted.
    """

    def evaluate_line(line: Column, index: Column) -> Column:
        is_blank = ~line.rlike(r"\S")
        failed_rule = F.when(is_blank, F.lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        n_chars = F.when(is_blank, 0).otherwise(F.length(line))
        return F.struct(
            line.alias("text"),
            index.alias("line"),
            failed_rule.alias("rule"),
            n_chars.alias("weight"),
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines["weight"], F.lit(0), lambda total, n_chars: total + n_chars
        )

    def summarize_lines(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed = F.transform(failed, lambda line: line.dropFields("text", "weight"))
        removed_ratio = count_chars(failed) / F.greatest(count_chars(lines), F.lit(1))
        return F.struct(
            F.array_join(passed["text"], "\n").alias("clean_text"),
            removed.alias("removed_lines"),
            removed_ratio.alias("lost_share"),
            ((count_chars(passed) > 0) & (removed_ratio <= max_removed_ratio)).alias(
                "accepted"
            ),
        )

    return with_struct_fields(
        docs,
        let(
            F.transform(F.split(sanitized_text(), "\n"), evaluate_line), summarize_lines
        ),
    )
