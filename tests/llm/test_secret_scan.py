"""Test secret spans against Python regexes, and classification using synthetic owners. All credentials are fake."""

import hashlib
import random
import re

from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS
from tripmill.llm import queries
from tripmill.llm.secret_scan import SecretScanner

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

# Fake test credentials; none of them grants access to anything.
ACCESS = "AKIA" + "MADEUP123456"
HEX = "0123456789abcdef" * 2
OPAQUE = "madeUp0Value1For2Tests3"
TEXT_FRAGMENTS = [
    "token=",
    "Secret: ",
    "API_KEY' = \"",
    "passwd",
    "short",
    "abcdefgh",
    "\U0001f600",
    "é",
    " ",
    "\n",
    "AKIA",
]
TEXT_FRAGMENTS += [ACCESS, ACCESS[:-1], HEX, HEX[:-1], "toKen="]


def find_base_spans(content):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_python_regexes(spark, documents, tmp_path, sample_dir):
    rng = random.Random(0)
    rows = [(100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(300)]
    rows += [
        *EDGE_CASE_TEXTS,
        rows[0],
        (rows[1][0], HEX),
        (None, HEX),
        (99, f"é {HEX} " * 5_000),
    ]
    rows += (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, content in rows:
        spans = find_base_spans(content)
        counts = [sum(span.startswith(kind) for span in spans) for kind in SECRET_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    actual = queries.document_secrets(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [
            (*row[:5], re.findall(r"(?:assign|access|hex)[:\d]+", row.spans))
            for row in actual
        ],
        expected,
    )


def test_owner_count_distinguishes_examples_from_live_credentials(documents):
    rows = [
        (n, f"{ACCESS} {OPAQUE}", None, owner)
        for n, owner in enumerate(["a", "b", None])
    ]
    rows += [(n, f"{HEX} {HEX} {OPAQUE}x", None, "a") for n in (3, 4, 5, 5)]
    rows += [(6, "password=changeme123", None, "a")]
    verdicts_expr = "transform(findings, one -> (one.kind, one.repositories, one.owners, one.verdict))"
    expected = [(n, [("access", 3, 3, "example")]) for n in range(3)]
    expected += [
        (n, [("hex", 3, 1, "live")] * 2 + [("opaque", 3, 1, "live")])
        for n in (3, 4, 5, 5)
    ]
    expected += [(6, [("assign", 1, 1, "placeholder")])]
    assert_rows_equal(
        SecretScanner().scan(documents(rows)).selectExpr("doc_id", verdicts_expr),
        expected,
    )


def test_redaction_replaces_only_secret_values(documents):
    secret_rows = [
        (20, f"\U0001f600 token = '{HEX}' é {ACCESS}{HEX} secret=your_key_here"),
        (None, HEX),
        (None, HEX),
    ]
    redacted_rows = [
        (20, "\U0001f600 token = '<SECRET>' é <SECRET> secret=<EXAMPLE>"),
        *[(None, "<SECRET>")] * 2,
    ]
    docs = documents(EDGE_CASE_TEXTS + secret_rows)
    actual = SecretScanner().redact(docs)
    assert actual.columns == docs.columns
    assert_rows_equal(actual.select("doc_id", "text"), EDGE_CASE_TEXTS + redacted_rows)


def test_empty_input_returns_no_rows(documents):
    assert SecretScanner().scan(documents([])).collect() == []
