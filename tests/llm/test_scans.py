"""Tests for license and secret scans against pure-Python references. All credentials are fake."""

import base64
import hashlib
import random
import re
import string
from collections import Counter
from xml.dom import minidom

import pytest
from pyspark.sql import functions as F

from nichescout.llm.corpus import read_corpus
from nichescout.llm.expressions import find_match_spans
from nichescout.llm.license_texts import TEMPLATES, Template
from nichescout.llm.licenses import find_licenses
from nichescout.llm.queries import license_report, secret_report
from nichescout.llm.secret_scan import (
    find_secrets,
    generate_labelled_tokens,
    train_randomness_model,
)
from nichescout.sources.literals import create_dataframe
from nichescout.sources.scratch import materialize
from tests.event_log import plan_nodes
from tests.llm.corpus_helpers import (
    ascii_lower,
    create_documents_df,
    generate_text,
    read_stored_rows,
    collect_row_counts,
)

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SECRET_ASSIGNMENT_REGEX = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", SECRET_ASSIGNMENT_REGEX, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "cc",
    "by cc CC_BY cc-by.MIT\nLICENSE mit licensed émit license mİt license Apache, License",
    "General Public License, version 3; GNU General Public",
    "The GNU Lesser General Public License, or the gnu general public license",
    "token=token:abcdefg PASSWORD = 'abcdef' passwd:abcde apikey\":\"a.b-c/d toKen=abcdefg",
    f"😀é {'a' * 24} {'b' * 23} AKIA{'7' * 16} AKIA{'7' * 15} xAKIAAKIA{'Q' * 12}"
    f" secret={'0' * 30}",
    f"mit license, token={'c' * 24} é " * 20_000,
    "Z" * 300_000,
]


def reference_license_scan(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in zip(
            map(str.split, LICENSE_FAMILIES), LICENSE_FAMILIES.values()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in spans]


def assert_no_python_operators(event_log):
    node_names = {node["nodeName"] for node in plan_nodes(event_log.plans())}
    assert not [name for name in node_names if re.search("Python|Pandas|Arrow", name)]


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("sample")
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[6]),
    ]
    rows = edge_case_rows if request.param == "odd" else []
    documents_df = create_documents_df(spark, rows, "words", "matches", "spans", "draw")
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_detects_license_names_at_any_position(spark, corpus, event_log):
    report = license_report(spark, corpus).collect()
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    assert Counter(row[:6] for row in report) == Counter(
        reference_license_scan(*row) for row in rows
    )
    for row in report:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert_no_python_operators(event_log)


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(0, 7)} {template.text.upper()}. {generate_text(1, 9)}"
        for template in TEMPLATES
    ]
    for index, row in enumerate(
        find_licenses(create_documents_df(spark, texts)).collect()
    ):
        template = TEMPLATES[index]
        assert (index, template.label, 7, template.strength) in map(
            tuple, row["matches"]
        )


def test_fuzzy_license_match_requires_exact_key_phrases(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction"
    )
    texts = [
        notice.replace("any person obtaining", "any person or company that gets"),
        notice.removeprefix("Permission is "),
        notice.replace("without restriction", "with restriction"),
        f"hereby granted, free of charge {generate_text(0, 20)} without restriction",
    ]
    matches_per_doc = [
        row["matches"]
        for row in find_licenses(create_documents_df(spark, texts)).collect()
    ]
    assert [[match["label"] for match in matches] for matches in matches_per_doc] == [
        ["mit"],
        ["mit"],
        [],
        [],
    ]
    assert all(
        0.8 < match["score"] < 1 for matches in matches_per_doc for match in matches
    )


def test_custom_templates_are_validated_and_applied(spark):
    documents_df = create_documents_df(spark, ["strictly Confidential"])
    [row] = find_licenses(documents_df, [Template("closed", "confidential")]).collect()
    assert list(map(tuple, row["matches"])) == [(0, "closed", 1, 1.0)]
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(documents_df, [Template("closed", "confidential", ("secret",))])


def test_pattern_matched_secrets_have_exact_spans(spark, corpus, event_log):
    expected, reference_spans = Counter(), {}
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        spans = reference_spans[doc_id] = reference_secret_scan(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        expected[
            doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] += 1
    report = secret_report(spark, corpus).collect()
    assert Counter(row[:5] for row in report) == expected
    for row in report:
        pattern_spans = re.findall(r"(?:assign|access|hex):[\d:]+", row["spans"])
        assert pattern_spans == reference_spans[row["doc_id"]]
    assert_no_python_operators(event_log)


def test_randomness_model_flags_unseen_keys_but_not_corpus_words(
    spark, sample, large_sample
):
    model = train_randomness_model(
        generate_labelled_tokens(read_corpus(spark, sample, "documents"))
    )
    rng = random.Random(0)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    for letters in (string.ascii_letters, string.ascii_uppercase, "ABCDEF"):
        keys += [
            "".join(rng.choices(letters + string.digits, k=24)) for _ in range(200)
        ]
    texts = (text for text, in read_stored_rows(large_sample, "documents", "text"))
    words = [
        word
        for text in texts
        for word in re.findall(r"\b(?!AKIA)[A-Za-z]{14,}\b", text)
    ]

    def get_detection_rate(tokens):
        spans_df = find_secrets(
            materialize(create_documents_df(spark, tokens)), model, min_length=14
        )
        return spans_df.filter(F.array_contains("spans.kind", "random")).count() / len(
            tokens
        )

    assert get_detection_rate(keys) > 0.99 and get_detection_rate(words) < 0.001
    identifiers = {
        name for module in (F, minidom.Document, pytest) for name in dir(module)
    }
    assert get_detection_rate([name for name in identifiers if len(name) >= 20]) < 0.02


def test_model_trained_on_custom_labels_distinguishes_identifiers_from_keys(spark):
    rng = random.Random(1)
    parts = "get set user name value index buffer reader factory service request handler".split()
    identifiers = ["".join(map(str.title, rng.sample(parts, 5))) for _ in range(300)]
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    rows = [
        *((name, False) for name in identifiers[1:]),
        *((key, True) for key in keys[1:]),
    ]
    rows += [(None, True), ("", False), ("x", None)]
    model = train_randomness_model(
        create_dataframe(spark, rows, "token string, is_random boolean")
    )
    [row] = find_secrets(
        create_documents_df(spark, [f"é {keys[0]} {identifiers[0]}"]), model
    ).collect()
    assert list(map(tuple, row["spans"])) == [("random", 2, 34)]


def test_match_spans_are_correct_across_chunk_boundaries(spark):
    texts = ["é😀 ab" * count for count in (0, 1, 127, 128, 129, 256, 300)]
    spans_col = find_match_spans(F.col("text"), "ab")
    spans_df = create_documents_df(spark, texts).select("doc_id", F.inline(spans_col))
    assert collect_row_counts(spans_df) == Counter(
        (doc_id, *match.span(), "ab")
        for doc_id, text in enumerate(texts)
        for match in re.finditer("ab", text)
    )
