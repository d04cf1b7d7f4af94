"""Credential detection and redaction, with all rules compiled into one automaton.

A single backward pass over the bytes marks every position where a match of any rule starts; its
cost is independent of the number of rules. A second automaton for the same rules then scans forward
from only those positions to find the end of the longest match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.automata import SEPARATOR, compile_patterns
from syncgauge.llm.corpus import read_documents, to_utf8_bytes
from syncgauge.llm.texts import Texts

# No rule matches this mask, so redaction is idempotent.
DEFAULT_MASK = "[REDACTED]"

_BATCH_BYTES = 2**20
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long>>"
)


class SecretRule(NamedTuple):
    """A rule that matches a `value` pattern after a `context` pattern (see `automata` for syntax).

    Both patterns take their longest match. A match whose value is shorter than `min_bytes` is
    discarded, and the search resumes after it.
    """

    kind: str
    value: str
    min_bytes: int = 1
    context: str = ""


GENERIC_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        min_bytes=6,
        context="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_bytes=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Published formats of common credential types.
FORMAT_RULES = (
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_bytes=24),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", min_bytes=39),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", min_bytes=28),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_bytes=30
    ),
    SecretRule(
        "bearer",
        "[A-Za-z0-9+/_.=~-]+",
        min_bytes=20,
        context="(?i:authorization: *bearer) +",
    ),
    SecretRule(
        "login", "[A-Za-z0-9%_.~-]+:[A-Za-z0-9%_.~!$*+=-]+@", min_bytes=7, context="://"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES) -> None:
        self.rules = tuple(rules)
        full_patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        context_patterns = [rule.context for rule in rules if rule.context]
        self._starts = compile_patterns(full_patterns, search_backwards=True)
        self._context_bits = [
            (
                1 << len(full_patterns) + context_patterns.index(rule.context)
                if rule.context
                else 0
            )
            for rule in rules
        ]
        forward_dfa = compile_patterns(full_patterns + context_patterns)
        self._ends = (
            forward_dfa.columns,
            forward_dfa.transitions.tolist(),
            forward_dfa.accepts.tolist(),
            forward_dfa.dead,
        )

    def scan(self, texts: Texts) -> np.ndarray:
        """Return a five-row array: each secret's text index, rule index, start, value start and end.

        Positions are byte offsets into `texts.data`. Secrets are ordered by start, then by rule.
        """
        separator_positions = texts.offsets[1:] + np.arange(len(texts.offsets) - 1)
        data = np.insert(texts.data, texts.offsets[1:], SEPARATOR).tobytes()
        states = self._starts.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._starts.accepts > 0)[states])
        rule_bitmasks = self._starts.accepts[states[candidate_starts]]
        matches = [
            match
            for rule_idx in range(len(self.rules))
            for match in self._matches(
                data, rule_idx, candidate_starts[rule_bitmasks >> rule_idx & 1 > 0]
            )
        ]
        start, rule_idx, value_start, end = (
            np.array(sorted(matches), np.int64).reshape(-1, 4).T
        )
        text_idx = np.searchsorted(separator_positions, start)
        return np.array(
            [
                text_idx,
                rule_idx,
                start - text_idx,
                value_start - text_idx,
                end - text_idx,
            ]
        )

    def secrets(self, texts: Texts) -> pa.Array:
        """Return a list of (kind, start, end, value_start) per text, with offsets in code points."""
        text_idx, rule_idx, *byte_positions = self.scan(texts)
        continuation_positions = np.flatnonzero(texts.data & 0xC0 == 0x80)
        text_start, start, value_start, end = (
            pos - np.searchsorted(continuation_positions, pos)
            for pos in (texts.offsets[text_idx], *byte_positions)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_idx)
        fields = [kinds, start - text_start, end - text_start, value_start - text_start]
        matches = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "value_start"]
        )
        list_offsets = np.searchsorted(text_idx, np.arange(len(texts.offsets)))
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), matches)

    def redacted(self, texts: Texts, mask: bytes) -> pa.Array:
        """Return each text with its secret values masked, or null if it has no secrets."""
        text_idx, _, _, value_starts, ends = self.scan(texts).tolist()
        fragments = [[] for _ in texts.offsets[1:]]
        cursors = texts.offsets.tolist()
        for row, value_start, end in sorted(zip(text_idx, value_starts, ends)):
            if value_start >= cursors[row]:
                fragments[row] += [texts.data[cursors[row] : value_start], mask]
            cursors[row] = max(cursors[row], end)
        redacted_texts = [
            b"".join([*row_fragments, texts.data[start:end]]) if row_fragments else None
            for row_fragments, start, end in zip(fragments, cursors, texts.offsets[1:])
        ]
        return pa.array(redacted_texts, pa.binary())

    def _matches(
        self, data: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the non-overlapping leftmost-longest matches of one rule."""
        columns, transitions, accepts, dead_state = self._ends
        full_match_bit = 1 << rule_idx
        context_bit = self._context_bits[rule_idx]
        end = 0
        while (start_idx := starts.searchsorted(end)) < len(starts):
            pos = start = value_start = context_end = int(starts[start_idx])
            state = 0
            while state != dead_state:
                state = transitions[state][columns[data[pos]]]
                pos = pos + 1
                if accepts[state] & full_match_bit:
                    value_start, end = context_end, pos
                if accepts[state] & context_bit:
                    context_end = pos
            if end - value_start >= self.rules[rule_idx].min_bytes:
                yield start, rule_idx, value_start, end


def find_secrets(
    text_col: str = "text", rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return a text's secrets as an array of (kind, start, end, value_start), in code points.

    Secrets are ordered by start, with ties broken by rule order. Secrets of the same kind never
    overlap, but those of different kinds may. Null or empty text yields an empty array. Each row is
    scanned independently and in full, so ids, duplicate rows, other columns and table size do not
    affect the result.
    """
    scanner = SecretScanner(rules)

    @F.arrow_udf(_SECRETS_SCHEMA)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(scanner.secrets, Texts.of(texts).parts(_BATCH_BYTES)))
        )

    return find_secrets_udf(to_utf8_bytes(text_col))


def redact_secrets(
    text_col: str = "text",
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = DEFAULT_MASK,
) -> Column:
    """Replace each secret value, or each run of overlapping values, with a single mask.

    Contexts such as `password=` are preserved. Nulls and texts without secrets are left unchanged.
    """
    scanner = SecretScanner(rules)

    @F.arrow_udf("binary")
    def redact_secrets_udf(texts: pa.Array) -> pa.Array:
        chunks = Texts.of(texts).parts(_BATCH_BYTES)
        return pa.concat_arrays(
            [scanner.redacted(chunk, mask.encode()) for chunk in chunks]
        )

    return F.coalesce(
        redact_secrets_udf(to_utf8_bytes(text_col)).cast("string"), F.col(text_col)
    )


def _format_secrets(secrets: Column) -> Column:
    spans = F.transform(
        secrets,
        lambda secret: F.concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return F.array_join(spans, ",")


def _filter_by_kind(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a hash of generic ones."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    secrets = F.col("secrets")
    count_cols = [
        F.size(_filter_by_kind(secrets, kind)).cast("long").alias(f"n_{kind}")
        for kind in generic_kinds
    ]
    return (
        read_documents(spark, folder)
        .select("doc_id", find_secrets().alias("secrets"))
        .select(
            "doc_id",
            *count_cols,
            F.sha2(
                _format_secrets(_filter_by_kind(secrets, *generic_kinds)), 256
            ).alias("base_sha256"),
            _format_secrets(secrets).alias("spans"),
        )
    )
