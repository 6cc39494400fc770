"""All credentials in these tests are synthetic."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pricelens.llm.queries import document_secrets
from pricelens.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def known_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def all_spans(text):
    spans, reported = known_spans(text), set()
    for chars in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(chars.alphabet)}]{{{chars.window},}}", text or ""
        ):
            windows = (
                match[0][i : i + chars.window]
                for i in range(len(match[0]) - chars.window + 1)
            )
            is_allowed = any(re.fullmatch(pattern, match[0]) for pattern in ALLOW_LIST)
            if not is_allowed and (chars.alphabet, match.start()) not in reported:
                if any(entropy(window) >= chars.min_bits for window in windows):
                    reported.add((chars.alphabet, match.start()))
                    spans.append((chars.kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def scan(table):
    def scan_texts(texts, **options):
        rows = (
            scan_secrets(table(list(enumerate(texts))), **options)
            .select("doc_id", "secrets")
            .collect()
        )
        return [[span[:3] for span in secrets] for _, secrets in sorted(rows)]

    return scan_texts


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_peak_entropy_matches_max_over_sliding_windows(evaluate, chars):
    rng = random.Random(1)
    values = [
        "".join(rng.choices(chars.alphabet[-1 - n :], k=chars.window + n % 30))
        for n in range(80)
    ]
    expected = [
        max(entropy(v[i : i + chars.window]) for i in range(len(v) - chars.window + 1))
        for v in values
    ]
    assert evaluate(peak_entropy(col("value"), chars), values) == pytest.approx(
        expected, abs=1e-9
    )


def test_known_pattern_spans_match_reference_regex(scan):
    rng = random.Random(2)
    parts = [
        "Token",
        "API_KEY",
        "secret",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7W9E4R1",
        "0123abcd" * 2,
        " ",
        "😀",
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + [
        "token=secret: abcdefghij",
        None,
        "",
    ]
    assert scan(texts, classes=()) == list(map(known_spans, texts))


def test_detects_random_keys_and_ignores_non_secrets(scan):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    assert all(
        ("entropy_base64", 2, 42) in spans
        for spans in scan([f"é {key}." for key in keys])
    )
    assert ("entropy_base64", 0, 440) in scan(["z" * 200 + keys[0] + "z" * 200])[0]
    allowed = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "usr/share/doc/python-quickly/README".lower(),
        f"EXAMPLE{keys[0]}",
    ]
    allowed += ["3f2504e0-4f89-11d3-9a6c-7b05e82c3301"]
    assert not any(scan([*allowed, "A1" * 30]))
    assert all(scan(allowed, allow_list=()))


def test_detects_16_to_23_char_keys_and_reports_longer_keys_once(scan):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=n))
        for n in [16, 20, 23] * 100
    ]
    keys += [base64.b64encode(rng.randbytes(16)).decode() for _ in range(100)]
    non_secrets = [
        "internationalization",
        "getElementsByTagName",
        "usr/local/share/fonts",
        "A1" * 10,
    ]
    long_keys = ["".join(rng.sample(string.ascii_letters + string.digits, 24))]
    actual = scan([f"Bearer {key} é" for key in keys + non_secrets + long_keys])
    is_detected = [
        ("entropy_base64_short", 7, 7 + len(key.rstrip("="))) in spans
        for key, spans in zip(keys, actual)
    ]
    assert sum(is_detected) >= 0.98 * len(keys)
    assert actual[len(keys) :] == [[]] * len(non_secrets) + [
        [("entropy_base64", 7, 31)]
    ]


def test_detects_short_key_in_token_of_any_length(scan):
    key = "q7Zr4KwP9mTb2VcL"
    texts = ["x" * n + key for n in (0, 7, 8, 30, 50_000)]
    actual = scan(texts)
    assert [[span[1:] for span in spans] for spans in actual] == [
        [(0, len(text))] for text in texts
    ]
    assert actual == list(map(all_spans, texts))


def test_single_case_keys_are_not_allowlisted_as_words(scan):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in [string.ascii_lowercase, string.ascii_uppercase] * 100
    ]
    actual = scan(keys)
    assert actual == list(map(all_spans, keys)) and sum(
        map(bool, actual)
    ) >= 0.95 * len(keys)


def test_scans_long_text_with_many_secrets(scan):
    text = " é ".join(
        hashlib.sha1(str(number).encode()).hexdigest() for number in range(10_000)
    )
    (spans,) = scan([text])
    assert [span for span in spans if span[0] == "hex"] == known_spans(text)
    assert sum(kind == "entropy_hex" for kind, _, _ in spans) > 9_990


def test_preserves_input_rows_and_columns(table):
    documents_df = table([(None, "password=hunter2hunter2")] * 2)
    result_df = scan_secrets(documents_df.withColumn("secrets", lit(1)))
    assert result_df.drop("secrets").collect() == documents_df.collect()
    assert [row.secrets for row in result_df.collect()] == [
        [("assign", 0, 23, None)]
    ] * 2
    assert scan_secrets(table([])).count() == 0


def test_document_secrets_matches_reference_on_corpus(spark, corpus_folder, corpus):
    rows_by_id = {
        row.doc_id: row for row in document_secrets(spark, corpus_folder).collect()
    }
    for doc_id, text in corpus:
        spans = [":".join(map(str, span)) for span in known_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in all_spans(text)
        )
        assert bool(spans) == bool(rows_by_id[doc_id].spans)
