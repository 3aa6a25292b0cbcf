"""Personal data that must not survive, and surrogates that must stay consistent; all values are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from segwatch.llm import pseudonyms as P

TEXTS = {
    "german": "+49 30 12 34 56",
    "french": "+33 1 23 45 67 89 or 01 23 45 67 89",
    "american": "+1 212 555 0123 or (212) 555-0123 or +12125550123",
    "surname": "John Smith met Smith and a blacksmith",
    "title later": "Fatima Khan and Mr Fatima Khan",
    "account": "GB29 NWBK 6016 1331 9268 19 is DE89370400440532013000",
    "capitals": "Bob@Mail.com wrote to bob@mail.com",
    "clean": "On 01-02-2024 10 30 people came; 12 34 56 was the score, Smith too.",
}


@pytest.fixture(scope="module")
def new(spark):
    rows = spark.createDataFrame([(k, t, 7) for k, t in TEXTS.items()], "doc_id string, text string, n_replaced int")
    made = P.pseudonymise(rows, "secret", count="n_replaced")
    assert made.columns == ["doc_id", "text", "n_replaced"]
    return {r["doc_id"]: r["text"] for r in made.collect()}


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_numbers_in_all_groupings_are_one_number(new):
    assert re.fullmatch(r"\+49 \d\d \d\d \d\d \d\d", new["german"]) and new["german"] != TEXTS["german"]
    abroad, home = new["french"].split(" or ")
    assert re.fullmatch(r"0\d \d\d \d\d \d\d \d\d", home) and digits(abroad) == "33" + digits(home)[1:] != "33123456789"
    first, second, third = new["american"].split(" or ")
    assert digits(first) == digits(third) == "1" + digits(second) != "12125550123"


def test_names_are_replaced_wherever_they_return(new):
    first, last, again = re.fullmatch(r"(\w+) (\w+) met (\w+) and a blacksmith", new["surname"]).groups()
    assert last == again != "Smith" and first != "John"
    assert "Fatima" not in new["title later"] and "Khan" not in new["title later"]
    before, after = new["title later"].split(" and Mr ")
    assert before == after


def test_account_numbers_have_valid_check_digits(new):
    for account in new["account"].split(" is "):
        bare = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1
    assert re.fullmatch(r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d is DE\d{20}", new["account"])


def test_addresses_keep_their_capitals(new):
    first, second = new["capitals"].split(" wrote to ")
    assert first.lower() == second and re.fullmatch(r"[A-Z][a-z]{2}@[A-Z][a-z]{3}\.example\.com", first)


def test_clean_texts_stay(new):
    assert new["clean"] == TEXTS["clean"]


def test_quick_test_hides_no_value(spark):
    values = ["a@b.de", "1.2.3.4", "AB12 CDEF GHIJ", "123-45-6789", "555.123.4567", "+4 1 23 45", "Mr. Xu", "Anna Lee", "ghp_" + "a" * 36]
    rows = spark.createDataFrame([(v,) for v in values + list(TEXTS.values())], "v string")
    assert rows.where(F.col("v").rlike(P.ANY) & ~F.col("v").rlike(P.HINT)).count() == 0
