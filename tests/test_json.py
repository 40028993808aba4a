"""The JSON check has no limits of size."""

from __future__ import annotations

import pytest

from engagekit.functions.columns import is_deep_json_object, is_json_object_text

DEEP = 50_000


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a": ' + "9" * 10_000 + "}", True),
        ('{"a": ' + "9" * 10_000, False),
        ('{"a": ' + "[" * DEEP + "]" * DEEP + "}", True),
        ('{"a": ' + "[" * DEEP + "]" * (DEEP - 1) + "}", False),
        ('{"a": ' * DEEP + "1" + "}" * DEEP, True),
        ("[" * DEEP + "]" * DEEP, False),
    ],
)
def test_long_and_deep_texts(text, valid):
    assert is_json_object_text(text) is valid


@pytest.mark.parametrize(
    "text",
    ["", " ", "{}", ' {"a" : [1, -2.5e+3, "x\\u00e9\\n", true, null, {}] } ', "[]", "1", "{,}", '{"a":}', '{"a":1,}', "{} x", "[1,]",
     '{"a" 1}', '{"a":01}', '{"a":NaN}', '{"a":"\n"}', '{"a":"\\x"}', "{1:2}", "{]", '{"a":[}]', '{"a":1 "b":2}', '{"a"}', ":", "{"],
)
def test_both_checks_agree(text):
    assert is_deep_json_object(text) is is_json_object_text(text)
