"""Pseudonyms stay valid values of the same format. All numbers, dates and addresses are made up for the tests."""

import random
import re
import time
from datetime import datetime

from isotherm.llm import pseudonyms
from isotherm.llm.pseudonyms import number_spans, pseudonymise, pseudonymise_texts

KEY = b"k" * 32


def only(text):
    new, kinds = pseudonymise(text, KEY)
    assert len(kinds) == 1, text
    return new


def test_social_numbers_become_valid_and_different_ones():
    rng, found = random.Random(1), {}
    for _ in range(3000):
        area = rng.choice([a for a in range(1, 900) if a != 666])
        text = f"{area:03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
        new = found[text] = only(text)
        area, group, serial = map(int, re.fullmatch(r"(\d{3})-(\d{2})-(\d{4})", new).groups())
        assert 0 < area < 900 and area != 666 and group and serial
    assert len(set(found.values())) == len(found)


def test_dates_keep_their_way_of_writing():
    for text, form in (("1/2/2001", "%d/%m/%Y"), ("01/02/2001", "%d/%m/%Y"), ("2001-02-01", "%Y-%m-%d"), ("2001-2-1", "%Y-%m-%d"), ("1.2.2001", "%d.%m.%Y")):
        new = only(text)
        assert datetime.strptime(new, form) == datetime.strptime(only("2001-02-01"), "%Y-%m-%d")
        padded = all(len(part) > 1 for part in re.split(r"\D", text))
        assert all(len(part) > 1 if padded else not part.startswith("0") for part in re.split(r"\D", new))


def test_a_phone_number_is_linked_whatever_its_separators():
    spellings = ["+15550109999", "+1 555 010 9999", "+1-555-010-9999"]
    new = [re.sub(r"\D", "", only(text)) for text in spellings]
    assert len(set(new)) == 1 and new[0][0] == "1" and new[0] != "15550109999"
    assert only("+49 5550 109999").startswith("+49 ") and only("+353 55 5010999").startswith("+353 ")


def test_very_many_finds_take_linear_time():
    text = " ".join(f"10.{i >> 16 & 255}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))
    start = time.perf_counter()
    new, kinds = pseudonymise(text, KEY)
    assert len(kinds) == 100_000 and time.perf_counter() - start < 60
    assert len(set(new.split())) == 100_000


def test_patterns_search_only_parts_that_may_hold_numbers():
    prose = "Twelve people met in 2019, 3 of them again. " * 50
    text = f"{prose}Call +1 555 010 9999 or (555) 010-9999. {prose}"
    assert [text[start:end].strip(" .") for start, end in number_spans(text)] == ["+1 555 010 9999", "(555) 010-9999"]
    assert number_spans(prose) == number_spans("") == []
    assert number_spans("Numbers: " + "1234567, " * 1000) == [(9, 9009)]


def test_searching_parts_finds_what_searching_whole_texts_does(monkeypatch):
    rng, texts = random.Random(5), []
    parts = ["10.0.0.1", "2001-02-03", "1/2/2001", "123-45-6789", "4111 1111 1111 1111", "+1 555 010 9999", "(555) 010-9999", "a1@b.co", "+12233", "12"]
    for _ in range(5000):
        texts.append("".join(rng.choice(parts) + rng.choice(["", " ", ".", "-", "+", "(", "/", ", ", "x", "\u0663", " and so on until the next number "]) for _ in range(rng.randint(1, 6))))
        texts.append("".join(rng.choices("0123456789.-/ ()+a@\n", k=40)))
    found = [pseudonymise(text, KEY) for text in texts]
    monkeypatch.setattr(pseudonyms, "number_spans", lambda text: [(0, len(text))])
    assert found == [pseudonymise(text, KEY) for text in texts]
    assert {kind for _, kinds in found for kind in kinds} == {kind for kind, *_ in pseudonyms.KINDS}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "call +1 555 010 9999"), (3, "call +1 555 010 9999"), (4, "no data " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, pseudonymise_texts(docs, KEY).collect()), key=str)
    assert found == sorted([(i, t and pseudonymise(t, KEY)[0], pseudonymise(t, KEY)[1] if t else []) for i, t in rows], key=str)
    assert pseudonymise_texts(docs.where("false"), KEY).collect() == []
