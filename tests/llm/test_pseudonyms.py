"""Pseudonyms: permutations of their form, linked across documents, and reversible."""

import re

import pytest

from newsloom.llm import pseudonyms as P

KEY = b"made up for this test"


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_permutation(size):
    new = [P.permute(i, size, KEY) for i in range(size)]
    assert sorted(new) == list(range(size))
    assert [P.permute(x, size, KEY, undo=True) for x in new] == list(range(size))


# All values here are made up.
VALUES = {
    "number": ["4111111111111111", "4111 1111 1111 1111", "9807915762804491", "1234567890123"],
    "phone": ["+1 (017) 555-7713", "+49 30 1234 5678"], "address": ["97.51.17.173", "0.0.0.0"],
    "mail": ["und.34@mail7.example.com", "A.b+c@x.example"], "date": ["2024-02-29", "31.12.1999", "01/02/2003", "12/25/2024", "02.29.2024"],
    "account": ["DE89370400440532013000", "GB82WEST12345698765432"],
    "secret": ["b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"],
}


def shape(text):
    return re.sub(r"[A-Za-z]", "a", re.sub(r"\d", "9", text))


def test_each_kind_keeps_its_form_and_comes_back():
    for kind, values in VALUES.items():
        for value in values:
            text, kinds = P.pseudonymise(f"Before {value}, after.", KEY)
            assert kinds == [kind] and value not in text, (kind, value, text)
            if kind not in ("address", "secret"):
                assert shape(text) == shape(f"Before {value}, after.")
            if kind == "number":
                assert P.has_check_digit(text) == P.has_check_digit(value)
            assert P.pseudonymise(text, KEY, undo=True)[0] == f"Before {value}, after."


def test_dates_with_a_time():
    text, kinds = P.pseudonymise("At 2024-05-01T10:00 sharp", KEY)
    assert kinds == ["date"] and "2024-05-01" not in text and text.endswith("T10:00 sharp")
    assert P.pseudonymise(text, KEY, undo=True)[0] == "At 2024-05-01T10:00 sharp"


def test_month_first_dates_and_accounts_stay_reversible():
    # Made-up account numbers with valid check digits.
    rests = [f"{i:08}{'ABCDEF'[i % 6] * 12}" for i in range(200)] + [f"{i * 7919:018}" for i in range(200)]
    accounts = [c + P.account_check_digits(c, r) + r for r in rests for c in ("AD", "DE")]
    for value in accounts + [f"{m:02}/{d}/2024" for m in range(1, 13) for d in range(13, 30)]:
        text, kinds = P.pseudonymise(value, KEY)
        assert len(kinds) == 1 and P.pseudonymise(text, KEY, undo=True)[0] == value, (value, text)


def test_what_is_not_personal_stays():
    for text in ("DE88370400440532013000", "13/13/2024", "version 4.0. and 3.", "999.1.2.3", "2024-13-40", "In 2024, 12 of 1,000", "a@b", "deadbeef", "1.2.3.4.5", ""):
        assert P.pseudonymise(text, KEY) == (text, [])


def test_column(spark):
    docs = spark.createDataFrame([(1, "mail a.b@c.example", 1), (2, "again a.b@c.example!", 1), (3, None, 1), (4, "", 1)],
                                 "doc_id long, text string, kinds int")
    got = {r.doc_id: r.p for r in docs.select("doc_id", P.pseudonymised(spark, "text", KEY).alias("p")).collect()}
    assert got[1].text.split()[1] == got[2].text.split()[1].rstrip("!") != "a.b@c.example"
    assert got[3].text is None and got[3].kinds == [] and got[4].text == ""
    assert docs.limit(0).select(P.pseudonymised(spark, "text", KEY)).collect() == []
