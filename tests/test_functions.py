"""Test column functions against hand-computed expected values."""

import sys
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, map_keys, parse_json, struct

from tickertone.functions import numbers, scores, text, times

LABELS = ("negative", "neutral", "positive")


def apply(spark, column_fn, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_masking_splits_on_plain_spaces_only(spark):
    unchanged = ["@ alone", "x\n@bob", "a@b.c", "", None]
    assert_cases(
        spark,
        text.mask,
        {
            "@bob hi https://t.example/x": "@user hi http",
            "a  @b,  c": "a  @user  c",
            "@a @b": "@user @user",
            "@bob\nnews up": "@user up",
            "httpd HTTP://x (http://y)": "http HTTP://x (http://y)",
            **{value: value for value in unchanged},
        },
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["@", " ", "http", "a", "\n"])).map("".join),
        min_size=50,
    )
)
def test_masking_is_idempotent(spark, texts):
    assert all(
        apply(
            spark, lambda value: text.mask(text.mask(value)) == text.mask(value), texts
        )
    )


def test_is_blank_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x3100)]
    assert apply(spark, text.is_blank, characters) == [c.isspace() for c in characters]


def test_trims_and_collapses_whitespace(spark):
    values = [
        "",
        " \x1c",
        "\u3000a \n b\xa0c\n",
        "a\tb",
        "\u200b a ",
        "a" + " " * 50_000 + "b ",
    ]
    assert apply(spark, text.trim_space, values) == [value.strip() for value in values]
    assert apply(spark, text.collapse_space, values) == [
        " ".join(v.split()) for v in values
    ]


def test_tokens_exclude_non_ascii_characters(spark):
    non_ascii = "".join(
        chr(c) for c in range(128, sys.maxunicode) if not 0xD800 <= c <= 0xDFFF
    )
    assert apply(spark, text.tokens, [f"Up{non_ascii}DOWN2up"]) == [
        ["up", "down", "up"]
    ]


def test_cashtags(spark):
    assert_cases(
        spark,
        text.cashtags,
        {
            "$abc, $ABC $x": ["ABC", "X"],
            "$100 US$BN $ABCDEFG $A1 $A_": [],
            "é$Q$R": ["Q"],
        },
    )


def test_phrases_are_matched_literally(spark):
    phrase = r"a.b (c) \E ~#é"
    cases = {
        phrase.replace("a", "A"): True,
        phrase.replace(".", "x"): False,
        phrase.upper(): False,
    }
    assert_cases(spark, lambda value: text.contains_phrase(value, phrase), cases)


def test_percent_encoding(spark):
    value = "".join(map(chr, range(128))) + "ö指😀%7E"
    assert_cases(spark, text.percent_encode, {value: quote(value, safe="")})


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(["", " 1", "1\n", "1.0", "1e3", "+1", "١"])
    assert_cases(
        spark,
        numbers.parse_id,
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, **invalid_cases},
    )
    assert_cases(
        spark,
        lambda value: numbers.parse_id(value, signed=True),
        {"-5": -5, **invalid_cases},
    )
    count_cases = {
        "-3": -3,
        **dict.fromkeys([str(2**31), '"12"', "12.0", "1e3", "true", "null", "[1]"]),
    }
    assert_cases(
        spark, lambda value: numbers.parse_count(parse_json(value)), count_cases
    )


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    assert_cases(
        spark,
        lambda value: times.format_timestamp(times.parse_instant(value)),
        {
            "2022-12-15T15:35:34.999Z": "2022-12-15T15:35:34.000Z",
            "2024-03-10T03:30:00+01:00": "2024-03-10T02:30:00.000Z",
            "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.000Z",
            "2024-01-29T08:05Z": "2024-01-29T08:05:00.000Z",
            "2024-01-29T08:05:09,5Z": "2024-01-29T08:05:09.000Z",
            "20240129T080509Z": "2024-01-29T08:05:09.000Z",
            "20240129T08-0130": "2024-01-29T09:30:00.000Z",
            **dict.fromkeys(["2022-12-15T15:35:34", "2022-02-30T00:00:00Z", "now", ""]),
            **dict.fromkeys(
                ["2024-01-29T8:05Z", "2024-01-29T08:61Z", "2024-01-29T08:05:Z"]
            ),
        },
    )


def test_timestamps_support_iso_ordinal_and_week_dates(spark):
    assert_cases(
        spark,
        lambda value: times.format_timestamp(times.parse_instant(value)),
        {
            "2024-029T08:05:09Z": "2024-01-29T08:05:09.000Z",
            "2024366T2330-01": "2025-01-01T00:30:00.000Z",
            "2024-W05-1T08:05Z": "2024-01-29T08:05:00.000Z",
            "2020W537T08Z": "2021-01-03T08:00:00.000Z",
            "2025-W01-1T00:00Z": "2024-12-30T00:00:00.000Z",
            **dict.fromkeys(
                ["2023-366T08Z", "2024-000T08Z", "0000-001T08Z", "2024-029T08:05"]
            ),
            **dict.fromkeys(
                ["2024-W53-1T08Z", "2024-W00-7T08Z", "2024-W05-8T08Z", "2024-W05T08Z"]
            ),
        },
    )


@pytest.mark.parametrize(
    ("logits", "ranked"),
    [
        ([1.0, 2.0, 3.0], {"positive": 0.6652, "neutral": 0.2447, "negative": 0.09}),
        (
            [1000.0, 1001.0, 1002.0],
            {"positive": 0.6652, "neutral": 0.2447, "negative": 0.09},
        ),
        ([0.0, 0.0, 0.0], {"positive": 0.3333, "neutral": 0.3333, "negative": 0.3333}),
        (
            [1.00001, 1.0, -5.0],
            {"negative": 0.4994, "neutral": 0.4994, "positive": 0.0012},
        ),
    ],
)
def test_scores_are_ranked_by_unrounded_logits(spark, logits, ranked):
    def summarize_scores(value):
        scores_by_label = scores.score_map(value, LABELS)
        return struct(
            scores.top_label(value, LABELS), map_keys(scores_by_label), scores_by_label
        )

    result, null_result = apply(
        spark, summarize_scores, [logits, None], "ARRAY<DOUBLE>"
    )
    assert result == (next(iter(ranked)), list(ranked), ranked)
    assert null_result == (None, None, None)
