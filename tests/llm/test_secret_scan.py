"""Tests for secret span detection and classification by owner. All credentials are fake."""

import re
from reelrank.llm.secret_scan import scan_secrets
from tests.helpers import assert_rows_equal, create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
REPOSITORY_TEXT_SCHEMA = "doc_id long, text string, owner string, repository string"


def find_reference_spans(text):
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_ownership_separates_examples_from_live_credentials(spark):
    repos_by_text = {
        "token=qz7made9up1k": [("ann", f"repo{n}") for n in range(12)],
        "token=wv4made8up2j": [("ann", "r"), ("bob", "r"), ("cy", "r")],
        "token=hx5made6up3t": [("ann", "r"), (None, None), (None, None)],
        "token=ky2made7up4n": [("ann", "r"), *(("bob", f"fork{n}") for n in range(9))],
        "token=your_token_1": [("ann", "r")],
        "db://app:zr8made3up5b@host": [("ann", "r")],
        "db://app:fc1made5up6g@host": [("ann", "r"), ("bob", "r"), ("cy", "r")],
        "Bearer 0made1up2for3the4test5only": [("ann", "r")],
    }
    rows = [
        (doc_id, text, *repo)
        for doc_id, text in enumerate(repos_by_text)
        for repo in repos_by_text[text]
    ]
    docs = create_df(spark, rows, REPOSITORY_TEXT_SCHEMA)
    expected = [
        (0, "assign", 6, 18, 1, 12, "live"),
        (1, "assign", 6, 18, 3, 3, "example"),
        (2, "assign", 6, 18, 2, 2, "shared"),
        (3, "assign", 6, 18, 2, 10, "example"),
        (4, "assign", 6, 18, 1, 1, "placeholder"),
        (5, "url", 9, 21, 1, 1, "live"),
        (7, "bearer", 7, 33, 1, 1, "live"),
    ]
    assert_rows_equal(scan_secrets(docs).drop("digest").distinct(), expected)


def test_trailing_period_is_ignored_when_grouping_example_secrets(spark):
    suffixes = {"ann": "", "bob": " and", "cy": "."}
    rows = [
        (0, f"token=wv4made8up2j{suffix}", owner, "r")
        for owner, suffix in suffixes.items()
    ]
    findings = scan_secrets(create_df(spark, rows, REPOSITORY_TEXT_SCHEMA)).select(
        "end", "n_owners", "verdict"
    )
    assert_rows_equal(findings.distinct(), [(18, 3, "example"), (19, 3, "example")])


def test_multipart_secret_is_reported_as_one_complete_span(spark):
    first, second, third = (f"Made0Up1For2The3Test4Only{n}" for n in range(3))
    secrets = {
        "pem": f"{first}+{second}\n{third}==",
        "jwt": f"eyJ{first}.eyJ{second}.{third}",
        "vendor": f"ghp_{first}",
    }
    pem_template = (
        "-----BEGIN RSA PRIVATE KEY-----\n{pem}\n-----END RSA PRIVATE KEY-----"
    )
    text = (pem_template + " Bearer {jwt} {vendor} ").format(**secrets)
    docs = create_df(
        spark, [(0, text + "eyJ" * 100_000, "ann", "r")], REPOSITORY_TEXT_SCHEMA
    )
    findings = [
        (row.kind, text[row.start : row.end]) for row in scan_secrets(docs).collect()
    ]
    assert sorted(findings) == sorted(secrets.items())
