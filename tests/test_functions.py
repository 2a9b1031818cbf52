"""Test column expressions against plain Python equivalents."""

import itertools
import random

import pytest

from termcast.domain import FEATURES
from termcast.functions.credits import clip_to_load
from termcast.functions.numbers import clip
from termcast.functions.terms import format_term, parse_term, term_key, term_label
from termcast.operators.features import model_inputs
from termcast.sources.scratch import create_small_df
from tests.samples import INF


def evaluate(spark, dtype, values, expression):
    df = create_small_df(spark, enumerate(values), f"id int, x {dtype}")
    return [value for _, value in sorted(df.select("id", expression).collect())]


def test_term_key_parses_only_supported_formats(spark):
    keys_by_label = {
        "HK2 2023-2024": 20232,
        "  HK3   2022-2023 ": 20223,
        "HK1_2020-2021": 20201,
        "2020-2021-9": 20209,
        "HK1 0000-0001": 1,
        **dict.fromkeys(
            [
                "hk1 2020-2021",
                "HK1 2020-2022",
                "2020-2020-1",
                "HK0 2020-2021",
                "HK10 2020-2021",
            ]
        ),
        **dict.fromkeys(
            [
                "HK1__2020-2021",
                "HK1 2020-2021\n",
                "HK1 ２020-2021",
                "HK1 2020–2021",
                "2023",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, "string", keys_by_label, term_key("x")) == list(
        keys_by_label.values()
    )


def test_term_labels_and_keys_round_trip(spark):
    keys = [1, 9989, 20223, 20231, 99989]
    labels = evaluate(spark, "int", keys, term_label("x"))
    assert labels == [format_term(key) for key in keys]
    assert [parse_term(label) for label in labels] == keys
    with pytest.raises(ValueError, match="not a term label"):
        parse_term("HK1 2020-2022")


def test_clip_preserves_null(spark):
    assert evaluate(spark, "double", [-1.0, 0.25, 7.0, None], clip("x", 0.0, 1.0)) == [
        0,
        0.25,
        1,
        None,
    ]


def test_forecasts_are_clipped_to_credit_load(spark):
    df = create_small_df(
        spark,
        [(20, 25.0), (20, -1.0), (-5, 3.0), (None, 3.0), (20, 7.5)],
        "tc_dangky int, x double",
    )
    assert [row[0] for row in df.select(clip_to_load("x")).collect()] == [
        20,
        0,
        0,
        0,
        7.5,
    ]


def test_model_inputs_are_aligned_and_coerced(spark):
    raw_values = ["abc", "", "NaN", "inf", None, "18.0", " 1.5e1 "]
    df = create_small_df(
        spark,
        [("other", value) for value in raw_values],
        "note string, LAG1_GPA string",
    )
    aligned = df.select(model_inputs(df))
    assert aligned.dtypes == [(name, "double") for name in FEATURES]
    assert [(row.lag1_gpa, sum(row)) for row in aligned.collect()] == [(0, 0)] * 5 + [
        (18, 18),
        (15, 15),
    ]


def reference_parse_csv(text):
    """Parse CSV text character by character. Return the records, or None if the quoting is malformed."""
    records, fields, pos, line_start = [], [], 0, 0

    def is_end_of_field():
        return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)

    while True:
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
            if not is_end_of_field():
                return None
        while not is_end_of_field():
            field, pos = field + text[pos], pos + 1
        fields.append(field)
        if text.startswith(",", pos):
            pos += 1
            continue
        if pos > line_start:
            records.append(fields)
        if pos == len(text):
            return records
        fields, pos = [], text.index("\n", pos) + 1
        line_start = pos
