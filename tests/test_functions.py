"""Tests for column functions, using example-based and generated inputs."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, create_dataframe
from tests.made_up import generate_edge_case_text
from tests.one_by_one import (
    escaped,
    parse_form,
    integer_of,
    reference_render,
    parse_session_token,
    reference_replace_emoji,
)
from threadmill.functions.links import canonical_link, link_host
from threadmill.functions.markup import (
    count_emoji,
    escape_html,
    render_markdown,
    replace_emoji,
)
from threadmill.functions.times import hour_start, whole_seconds
from threadmill.functions.values import name_key, parse_direction, parse_integer
from threadmill.functions.web import (
    parse_form_fields,
    form_fields_to_map,
    session_token,
)
from threadmill.operators.rendering import EmojiDictionary

EMOJI = {"fire": "🔥", "+1": ":fire:$1"}


def apply(spark, column_func, values, data_type="string"):
    df = create_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("position", column_func(df.value)).collect())
    ]


def text_batch_strategy(*fragments: str):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=12).map("".join)
    return st.lists(text_strategy, min_size=50, max_size=50)


hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def test_render_markdown_examples(spark):
    examples = {
        "**hi** *you* ~~no~~": "<p><strong>hi</strong> <em>you</em> <del>no</del></p>\n",
        "`*raw*` *a `b` c*": "<p><code>*raw*</code> *a <code>b</code> c*</p>\n",
        "[*a*](http://x?a&b)": '<p><a href="http://x?a&amp;b"><em>a</em></a></p>\n',
        "[a](javascript:b)": "<p>[a](javascript:b)</p>\n",
        ' <b>"\r\n\r\n \n\nx\ny ': "<p>&lt;b&gt;&quot;</p>\n<p>x\ny</p>\n",
        " \n ": "",
        None: None,
    }
    assert apply(spark, render_markdown, examples) == list(examples.values())


def test_markdown_and_html_escaping_match_reference_on_random_text(spark):
    rng = random.Random(2)
    texts = [
        generate_edge_case_text(rng) + generate_edge_case_text(rng) for _ in range(5000)
    ]
    texts += [f"a{filler * 20_000}b" for filler in (" ", " \n", "*", "[", "`a")]
    assert apply(spark, render_markdown, texts) == [
        reference_render(text) for text in texts
    ]
    assert apply(spark, escape_html, texts) == [escaped(text) for text in texts]


@pytest.mark.parametrize("max_inline_bytes", [0, 1000], ids=["joined", "inlined"])
def test_emoji_replacement_with_joined_or_inlined_dictionary(spark, max_inline_bytes):
    rng = random.Random(3)
    texts = [
        None,
        "",
        ":nope:fire:",
        ":fire::fire:",
        *(generate_edge_case_text(rng) for _ in range(2000)),
    ]
    codes_df = create_dataframe(spark, "code string, emoji string", EMOJI.items())
    df = create_dataframe(spark, "id int, text string", enumerate(texts))
    df = EmojiDictionary(codes_df, max_inline_bytes).attach(df, "text", ["id"])
    text_col, emoji_col = df["text"], df["emoji"]
    result_df = df.select(
        "id", replace_emoji(text_col, emoji_col), count_emoji(text_col, emoji_col)
    )
    assert row_multiset(result_df) == row_multiset(
        (id_, *reference_replace_emoji(text, EMOJI)) for id_, text in enumerate(texts)
    )


@hypothesis_settings
@given(
    text_batch_strategy(
        "a", "%61", "b", "=", "&", "+", "%2B", "%26", "%C3%A9", "%ff", "é", "%", "%-1"
    )
)
def test_form_parsing_matches_reference(spark, bodies):
    decoded = apply(
        spark, lambda body: form_fields_to_map(parse_form_fields(body)), [None, *bodies]
    )
    assert decoded == [parse_form(body) for body in [None, *bodies]]


@hypothesis_settings
@given(
    text_batch_strategy(
        "SESSION",
        "SESSION=",
        "session=",
        "=",
        ";",
        " ",
        "\t",
        "\n",
        "x",
        "+",
        "%20",
        "%",
    )
)
def test_session_token_parsing_matches_reference(spark, cookies):
    assert apply(spark, session_token, cookies) == [
        parse_session_token(cookie) for cookie in cookies
    ]


def test_integer_and_direction_parsing_edge_cases(spark):
    texts = ["7", " +07 ", "-0", "0" * 30 + "1", str(2**63 - 1)]
    texts += ["1.0", "1 1", "\t1", "1\n", "１", ""]
    assert apply(spark, parse_integer, texts) == [integer_of(text) for text in texts]
    assert apply(spark, parse_integer, [str(2**63), None]) == [None, None]
    assert apply(spark, parse_direction, ["+1", "-01", "-0", "2", "257"]) == [
        1,
        -1,
        0,
        None,
        None,
    ]


def test_name_key_normalizes_only_case_accents_and_trailing_spaces(spark):
    equivalent_groups = [
        ["Renée", "RENEE  ", "rene\u0301e"],
        ["İpek", "ipek"],
        ["Việt", "viet"],
        ["ΟΔΌΣ", "οδος", "οδοσ"],
        ["Ёж", "еж"],
        ["", " "],
    ]
    assert [len(set(apply(spark, name_key, names))) for names in equivalent_groups] == [
        1
    ] * len(equivalent_groups)
    distinct_names = ["ab", " ab", "a b", "a\u00a0b", "ab\t", "a_b", "か", "が"]
    assert len(set(apply(spark, name_key, distinct_names))) == len(distinct_names)


def test_link_canonicalization_and_host_extraction(spark):
    urls = [" HTTP://WWW.É.Test:80/Path/#top ", "https://?q", "mailto:a@b.test"]
    assert apply(spark, canonical_link, urls) == [
        "http://www.É.test:80/Path",
        "https://?q",
        None,
    ]
    assert apply(spark, link_host, urls) == ["É.test", None, None]


def test_timestamp_truncation_ignores_dst_and_rounds_down(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    expected_seconds = [ts.replace(microsecond=0) for ts in timestamps]
    assert apply(spark, whole_seconds, timestamps, "timestamp_ntz") == expected_seconds
    expected_hours = [ts.replace(minute=0, second=0) for ts in expected_seconds]
    assert apply(spark, hour_start, timestamps, "timestamp_ntz") == expected_hours
