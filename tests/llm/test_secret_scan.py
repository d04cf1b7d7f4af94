"""Test the secret scanner's automaton against Python regexes. All credentials here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncgauge.llm.automata import compile_patterns
from syncgauge.llm.secret_scan import (
    FORMAT_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
    run_secret_scan,
)
from syncgauge.llm.texts import Texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_texts,
    with_conflicting_columns,
    write_documents,
)

ASSIGNMENT_REGEX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
SECRET_PATTERNS = [
    ("assign", f"{ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
    *(
        (rule.kind, f"{rule.context}({rule.value})", rule.min_bytes)
        for rule in FORMAT_RULES
    ),
]

# Fake credentials, one for each supported format.
EXAMPLE_SECRETS = {
    "assign": 'API_Key" : "made.up"',
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJxxxxxxxxx.eyJxxxxxxxxx.xxxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "login": "postgres://someone:madeup@db.example.com",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
}
FRAGMENTS = [
    *EXAMPLE_SECRETS.values(),
    *"token PassWd = : ' \" AKIA abcdef012345 AB1 é 🙂".split(),
    " ",
]


def brute_force(text: str | None) -> list[tuple[str, int, int, int]]:
    matches = [
        (kind, *match.span(), match.start(1))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def scan_texts(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    secrets_per_text = scanner.secrets(
        Texts.of(pa.array(texts, pa.string()))
    ).to_pylist()
    return [
        [tuple(secret.values()) for secret in secrets] for secrets in secrets_per_text
    ]


@pytest.mark.parametrize("kind", EXAMPLE_SECRETS)
def test_detects_each_secret_format(scanner, kind):
    assert [
        secret[0] for secret in scan_texts(scanner, [f"é {EXAMPLE_SECRETS[kind]} é"])[0]
    ] == [kind]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_single_pass_scan_matches_regex_results(scanner, texts):
    assert scan_texts(scanner, texts) == list(map(brute_force, texts))


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", plus one dead state.
    assert len(compile_patterns(["(a|b)*abb|[ab]*abb"]).transitions) == 5


def test_vectorized_states_match_sequential_scan():
    automaton = compile_patterns(["x *y", "a{2,3}[^b]"], search_backwards=True)
    data = (b"y" + b" " * 1500 + b"xaab aaa") * 3
    state = 0
    expected = []
    for byte in data:
        expected.append(state := automaton.transitions[state, automaton.columns[byte]])
    assert np.array_equal(automaton.states(data), expected)


@pytest.mark.parametrize("pattern", ["a*", "^a", "a(?=b)", r"(a)\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_report_matches_regex_results(spark, tmp_path):
    # A too-short match suppresses any match that starts inside it, and matches never span texts.
    tricky_texts = [
        "token=token: abcdefgh",
        "password=",
        "abcdefgh",
        "toKen=abcdefgh",
        "f" * 23,
    ]
    long_text = "é" * 300_000 + "secret" + " " * 2000 + "=" + "a1" * 100_000
    texts = [
        *read_sample_texts("sf0.01").values(),
        *EDGE_CASE_TEXTS,
        *tricky_texts,
        " ".join(FRAGMENTS),
        long_text,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in brute_force(text)]
        base_prefixes = ("assign:", "access:", "hex:")
        counts = [
            sum(span.startswith(prefix) for span in spans) for prefix in base_prefixes
        ]
        base_spans = ",".join(
            span for span in spans if span.startswith(base_prefixes)
        ).encode()
        expected.append(
            (doc_id, *counts, hashlib.sha256(base_spans).hexdigest(), ",".join(spans))
        )
    assert_same_rows(run_secret_scan(spark, write_documents(tmp_path, texts)), expected)


def test_redaction_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    text = f'né token = "{EXAMPLE_SECRETS["hex"]}" and {EXAMPLE_SECRETS["access"]} fin'
    redacted = 'né token = "[REDACTED]" and [REDACTED] fin'
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, "clean"),
        (5, redacted),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, redacted if original == text else original)
        for doc_id, original in rows
    ]
    assert_same_rows(df.select("doc_id", redact_secrets()), expected)


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(find_secrets(), redact_secrets()).collect() == []
