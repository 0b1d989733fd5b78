"""Secret findings match a Python regex reference, and no text is scanned twice. All credentials are fake."""

import hashlib
import random
import re

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows_of
from tickflow.llm.queries import secret_findings
from tickflow.llm.secret_scans import BlobLedger, SecretRule

FILE_VERSION_SCHEMA = "path STRING, revision INT, text STRING"
KEY_COLUMNS = ("path", "revision")
REFERENCE_BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"Token secret API_KEY toKen AKIA TEST000 0123abcd \U0001f642".split(),
    "=",
    ": ",
    '"',
    " ",
    "\n",
]


def expected_row(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = [
        sum(finding[2] == kind for finding in findings) for kind in REFERENCE_BASE_RULES
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def assert_findings(spark, corpus: str) -> None:
    def filter_base_rule_spans(spans: str) -> str:
        return ",".join(
            span
            for span in spans.split(",")
            if span.partition(":")[0] in REFERENCE_BASE_RULES
        )

    rows = sorted(
        (*row[:5], filter_base_rule_spans(row[5]))
        for row in rows_of(secret_findings(spark, corpus))
    )
    assert rows == sorted(
        expected_row(*row) for row in read_rows(corpus, "documents", "doc_id", "text")
    )


def test_corpus_findings_match_reference(spark, corpus):
    assert_findings(spark, corpus)


def test_adjacent_overlapping_and_rejected_matches(spark, write_corpus):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(600)]
    texts += [
        "token=secret: madeupmadeupmadeup",
        "\U0001f642 0123456789abcdef" * 20_000,
    ]
    assert_findings(
        spark,
        write_corpus(
            documents=[(doc_id, text, None) for doc_id, text in enumerate(texts)]
        ),
    )


def test_assignment_rule_reports_full_match_and_checks_value_length(
    spark, write_corpus
):
    # Fake credentials. The second match meets the minimum length, but its value does not.
    text = 'é Token = "0123456789abcdef" password = madeupshort'
    spans = "assign:2:27,hex:11:27"
    expected = [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert_rows(
        secret_findings(spark, write_corpus(documents=[(1, text, None)])), expected
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, frame, tmp_path):
    digits_rule = SecretRule("digits", r"\d{3}")
    letters_rule = SecretRule("letters", "[x-z]+", min_length=2)
    history = [
        ("a", 1, "123 xy"),
        ("b", 1, "123 xy"),
        ("b", 1, "123 xy"),
        (None, None, None),
        (None, None, "x"),
    ]
    ledger = BlobLedger(spark, str(tmp_path), [digits_rule, letters_rule])
    assert [
        ledger.scan(frame(history, FILE_VERSION_SCHEMA), KEY_COLUMNS) for _ in range(2)
    ] == [6, 0]
    history += [("a", 2, "456"), ("a", 3, "123 xy"), ("c", 1, "")]
    assert ledger.scan(frame(history, FILE_VERSION_SCHEMA), KEY_COLUMNS) == 2

    updated_ledger = BlobLedger(
        spark, str(tmp_path), [digits_rule, SecretRule("letters", "x")]
    )
    versions = with_conflicting_columns(
        frame(history, FILE_VERSION_SCHEMA), "findings", "rules"
    )
    assert updated_ledger.scan(versions, KEY_COLUMNS) == 4
    updated_ledger.entries().write.mode("append").parquet(str(tmp_path))
    result = updated_ledger.with_findings(versions, KEY_COLUMNS)
    assert_conflicting_columns_preserved(result)
    spans_by_text = {
        "123 xy": "[{digits, 0, 3}, {letters, 4, 5}]",
        "456": "[{digits, 0, 3}]",
        "x": "[{letters, 0, 1}]",
    }
    expected = [
        (path, revision, spans_by_text.get(text, "[]"))
        for path, revision, text in history
    ]
    assert_rows(
        result.selectExpr("path", "revision", "CAST(findings AS STRING)"), expected
    )


def test_detects_private_keys_web_tokens_and_url_passwords(spark, write_corpus):
    text = "-----BEGIN TEST PRIVATE KEY----- eyJmadeupaa.eyJmadeupbb.madeupcc db://user:madeup@db.example"
    (row,) = secret_findings(spark, write_corpus(documents=[(1, text, None)])).collect()
    assert row.spans == "private_key:0:32,web_token:33:65,url_password:76:82"
