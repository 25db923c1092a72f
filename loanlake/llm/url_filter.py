"""Allow or block URLs using glob rules, all matched in a single pass.

Each glob compiles to a chain of states, one bit per state, and all chains are packed into one
vector of 64-bit words. Each URL byte advances every chain with a shift and two masks (the Shift-And
algorithm; Baeza-Yates and Gonnet, 1992). Matching never backtracks, regardless of the rules or URL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.batches import to_bytes_and_offsets, records, make_text_udf
from loanlake.llm.columns import sanitized_text, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_GLOB_TOKEN = re.compile(r"\*\*|\[!?[^\]]+\]|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10
_WITHIN_SEGMENT = _BYTES != ord("/")
_STATE_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks canonical URLs fully matching any of ``globs``.

    ``**`` matches any sequence of characters and ``*`` any sequence without a slash. ``?`` matches
    one character other than a slash, ``[a-f]`` and ``[!a-f]`` are ASCII character classes, and a
    backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"rule {self.name} must {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix) tuples, longest first. Subdomains also match."""
    rules = []
    for verdict, host, path in sites:
        escaped_site = re.sub(
            r"[*?\[\\]", r"\\\g<0>", host.encode().lower().decode() + path
        )
        globs = (f"{escaped_site}**",) if path else (escaped_site, f"{escaped_site}/**")
        rules.append(
            UrlRule(host + path, verdict, globs + tuple(f"*.{glob}" for glob in globs))
        )
    return sorted(rules, key=lambda rule: -len(rule.name))


def block_host_words(name: str, *words: str) -> UrlRule:
    """Build a rule that blocks hosts containing any of ``words``, delimited by dots or hyphens."""
    globs = (f"{prefix}{word}[.-]**" for word in words for prefix in ("", "*[.-]"))
    return UrlRule(name, BLOCK, tuple(globs))


# Site categories and file types that rarely contain useful training text.
URL_BLOCKLIST = (
    block_host_words("adult", "adult", "porn", "xxx"),
    block_host_words("advertising", "ads", "adserver", "tracker"),
    block_host_words("gambling", "bets", "betting", "casino", "poker"),
    block_host_words("spam", "pills", "spam", "viagra"),
    UrlRule(
        "download", BLOCK, ("*/**.apk", "*/**.dmg", "*/**.exe", "*/**.iso", "*/**.zip")
    ),
    UrlRule(
        "account page", BLOCK, ("**/cart", "**/checkout", "**/login", "**/wp-admin/**")
    ),
)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], *, default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` using the first rule that matches its canonical form.

    The canonical URL is the ASCII-lowercased ``host`` followed by the ``path``; scheme, query and
    fragment are dropped. Adds ``host``, ``path``, ``rule`` and ``verdict``, replacing existing
    columns with the same names. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated, and
    rows are processed independently, including duplicates, without a shuffle. The automaton sent
    to the executors uses 64 bytes per character of the rules.
    """
    glob_rules = [rule for rule in rules for _ in rule.globs]
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = records(
        rule=pa.array([rule.name for rule in glob_rules] + [None], pa.string()),
        verdict=pa.array([rule.verdict for rule in glob_rules] + [default]),
    )
    classify_udf = make_text_udf(
        lambda chunks: (
            outcomes.take(automaton.first_matches(urls)) for urls in chunks
        ),
        "rule string, verdict string",
    )
    parsed_df = with_struct_fields(pages, _parse_host_and_path(sanitized_text("url")))
    return with_struct_fields(parsed_df, classify_udf(F.concat("host", "path")))


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(lowercase_host.alias("host"), path.alias("path"))


class GlobAutomaton:
    """A Shift-And automaton that packs globs into multiword bitmasks, earlier globs in lower bits.

    On each byte, an active state activates the next state if that state is set in ``enters[byte]``,
    and remains active itself if set in ``stays[byte]``. These self-loops implement ``*`` and ``**``.
    A glob's initial state has no incoming transition, so nothing carries over from the previous glob.
    """

    def __init__(self, globs: Sequence[str]):
        self.ends = np.cumsum(
            [len(_compile_glob_states(glob)) for glob in globs], dtype=np.int64
        )
        self.words = int(self.ends.max(initial=0)) // 64 + 1
        self.enters, self.stays = np.zeros((2, 256, self.words), np.uint64)
        self.initial, self.accepting = np.zeros((2, self.words), np.uint64)
        for glob, end in zip(globs, self.ends.tolist()):
            states = _compile_glob_states(glob)
            start = end - len(states)
            self.initial[start // 64] |= _state_bitmask(start)
            self.accepting[(end - 1) // 64] |= _state_bitmask(end - 1)
            for state, (entry_mask, loop_mask) in enumerate(states, start):
                self.enters[entry_mask, state // 64] |= _state_bitmask(state)
                self.stays[loop_mask, state // 64] |= _state_bitmask(state)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none matches."""
        data, offsets = to_bytes_and_offsets(texts)
        sizes = np.diff(offsets)
        size_order = np.argsort(sizes)
        glob_indices = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // self.words, 1)
        for start in range(0, len(texts), batch_size):
            batch = size_order[start : start + batch_size]
            active = self._run(
                np.frombuffer(data, np.uint8), offsets[batch], sizes[batch]
            )
            glob_indices[batch] = self._lowest_glob(active & self.accepting)
        return glob_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Scan the texts in lockstep and return their final states. ``sizes`` must be ascending."""
        active = np.tile(self.initial, (len(starts), 1))
        for position in range(sizes[-1]):
            n_finished = sizes.searchsorted(position, "right")
            states = active[n_finished:]
            input_bytes = data[starts[n_finished:] + position]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            active[n_finished:] = (
                shifted & self.enters[input_bytes] | states & self.stays[input_bytes]
            )
        return active

    def _lowest_glob(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        state = word_index * 64 + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, self.ends.searchsorted(state, "right"), len(self.ends)
        )


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)


def _compile_glob_states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return byte masks for the incoming transition and self-loop of each state in a glob."""
    empty_mask = np.zeros(256, bool)
    states = [(empty_mask, empty_mask)]
    for token in _GLOB_TOKEN.findall(glob):
        if token in ("*", "**"):
            entry_mask, loop_mask = states.pop()
            states.append((entry_mask, loop_mask | _WITHIN_SEGMENT | (token == "**")))
        elif token == "?":
            states.append(
                (_WITHIN_SEGMENT & ~_IS_CONTINUATION_BYTE, _IS_CONTINUATION_BYTE)
            )
        elif token.startswith("[!"):
            negated_mask = ~np.isin(_BYTES, list(_expand_character_class(token[2:-1])))
            states.append(
                (
                    negated_mask & _WITHIN_SEGMENT & ~_IS_CONTINUATION_BYTE,
                    _IS_CONTINUATION_BYTE,
                )
            )
        elif token.startswith("[") and len(token) > 1:
            states.append(
                (
                    np.isin(_BYTES, list(_expand_character_class(token[1:-1]))),
                    empty_mask,
                )
            )
        else:
            states += [(_BYTES == byte, empty_mask) for byte in token[-1].encode()]
    return states


def _expand_character_class(body: str) -> Iterator[int]:
    if not body.isascii():
        raise ValueError(f"a character class may only list ASCII characters: [{body}]")
    for low, high in re.findall(r"(.)(?:-(.))?", body, re.DOTALL):
        yield from range(ord(low), ord(high or low) + 1)
