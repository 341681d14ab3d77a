import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from ticscope.llm.secret_scan import find_secrets, peak_entropy, run_secret_scan

# Every credential in this file is fake.
FAKE_ACCESS_KEY = "AKIA" + "Q7" * 8
HEX_TOKEN = "0f" * 12
HIGH_ENTROPY_TOKEN = "q8Zr2LmX9vTb4KcW7nYd1GhP5sJf"

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_rules_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:-1],
        HIGH_ENTROPY_TOKEN,
        "Token",
        "API_key",
        "ſecret",
    ]
    fragments += ["=", ": ", '"', " ", "😀", "\n", "ab"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefg",
        "😀é password = 'hunter2' PASSWD:12345",
        f"{generate_text(0, 20)} secret={HEX_TOKEN}\n" * 3000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(200)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scanned_df = run_secret_scan(spark, str(tmp_path))
    assert not uses_python_workers(scanned_df)
    rows_by_id = collect_by_id(scanned_df)
    for doc_id, text in enumerate(texts):
        expected_spans, row = reference_secret_spans(text), rows_by_id[doc_id]
        assert [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ] == expected_spans
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()


def test_peak_entropy_matches_brute_force_sliding_window(spark):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    cases = [
        (
            "".join(
                rng.choices(
                    string.ascii_letters[: rng.randint(1, 52)], k=rng.randint(1, 90)
                )
            ),
            rng.randint(1, 30),
        )
        for _ in range(150)
    ]
    cases_df = spark.createDataFrame(cases, "text string, size int")
    for text, size, peak in cases_df.select(
        "*", peak_entropy(F.col("text"), F.col("size"))
    ).collect():
        window_entropies = [
            entropy(text[start : start + size]) for start in range(len(text) - size + 1)
        ]
        assert peak == (
            pytest.approx(max(window_entropies), abs=1e-9) if window_entropies else None
        )


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    secrets = [
        HIGH_ENTROPY_TOKEN,
        "A" * 200_000 + HIGH_ENTROPY_TOKEN + "A" * 500,
        "9F3C71E0B85D2A64C1E7",
        "Z7Q2M9XK4TB8WR3NJ6HD",
    ]
    non_secrets = [
        "g1" * 30,
        "Z7Q2M9XK4TZ7Q2M9XK4T",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "usr/lib/python3/site-packages/jumpy_quiz",
        "3f2a9c1e-7b4d-48e6-a05c-d19b83f7e264",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "31415926535897932384626",
    ]
    docs = documents(spark, [f"é {text} ." for text in secrets + non_secrets])
    actual_spans = [
        [tuple(span) for span in row.secrets]
        for _, row in sorted(collect_by_id(find_secrets(docs)).items())
    ]
    assert actual_spans == [[("entropy", 2, 2 + len(text))] for text in secrets] + [
        []
    ] * len(non_secrets)
    assert collect_by_id(find_secrets(docs, allow_list=["^q8Z"]))[0].secrets == []


@pytest.mark.parametrize(
    ("alphabet", "least_recall"),
    [
        (string.digits + "abcdef", 0.9),
        (string.digits + string.ascii_uppercase, 0.94),
        (string.digits + string.ascii_lowercase, 0.94),
        (string.digits + string.ascii_letters, 0.97),
        (string.digits + string.ascii_letters + "+/", 0.97),
        (string.digits + string.ascii_letters + "-_", 0.97),
    ],
    ids=["hex", "capitals", "lower_case", "mixed_case", "base64", "base64_url"],
)
def test_random_key_recall_across_lengths_and_alphabets(spark, alphabet, least_recall):
    # The keys are synthetic test data.
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(20, 41)
        for _ in range(300)
    ]
    rows_by_id = collect_by_id(find_secrets(documents(spark, keys)))
    hits_by_length = Counter(
        len(key)
        for doc_id, key in enumerate(keys)
        if ("entropy", 0, len(key)) in rows_by_id[doc_id].secrets
    )
    assert min(hits_by_length[length] for length in range(20, 28)) / 300 >= least_recall
    assert min(hits_by_length[length] for length in range(28, 41)) / 300 >= 0.98


def test_handles_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark, [HEX_TOKEN, HEX_TOKEN, f" {HEX_TOKEN}", None], ids=[1, 1, 1, None]
    )
    rows = find_secrets(
        with_conflicting_columns(docs, "hex", "kind", "document", "secrets")
    ).collect()
    assert Counter((row.doc_id, *map(tuple, row.secrets)) for row in rows) == Counter(
        [(1, ("hex", 0, 24)), (1, ("hex", 1, 25)), (None,)]
    )
    assert find_secrets(docs.limit(0)).collect() == []
