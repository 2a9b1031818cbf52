"""Tests for secret scanning. All keys and passwords here are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from termcast.llm import jobs
from tests.llm.corpus import read_rows, write_corpus

RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "PassWord",
    "api_key",
    "apikey",
    "token",
    "secret",
    "to\u212aen",
    ":",
    " = ",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
]
TEXT_FRAGMENTS += ["AKIA", "ABCDEFGH23456789", "0123456789ab", "abcde", "v4lue.x", "="]
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "docs/reference/api/v2/index",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1a1A1",
    "the-best-10-recipes-of-the-year-2024",
    "Donaudampfschifffahrtsgesellschaft",
    "314159265358979323846264338327",
    "getElementsByClassName",
]


def key(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_pattern_spans_match_python_regex(spark, odd_corpus, tmp_path):
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=60)))
        for doc_id in range(10_000, 10_400)
    ]
    rows += [
        (1, "secret:token:abcdefgh"),
        (2, "f" * 24),
        (3, "token=abcdef " * 20_000),
        *read_rows(odd_corpus),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in spans)
        counts = Counter(rule_index for _, rule_index, _ in spans)
        expected[
            doc_id,
            counts[0],
            counts[1],
            counts[2],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    actual = jobs.secret_scan(spark, write_corpus(tmp_path, rows)).collect()
    pattern_spans = [
        ",".join(span for span in row.spans.split(",") if not span.startswith("random"))
        for row in actual
    ]
    assert (
        Counter((*row[:5], spans) for row, spans in zip(actual, pattern_spans))
        == expected
    )
    assert all(sum(row[column] for row in actual) > 10 for column in (1, 2, 3))
