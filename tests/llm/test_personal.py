"""Personal data rules against plain patterns, and texts that must stay as they are.

All numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from shelfwise.llm import personal


def plain_rules(text: str) -> list[personal.Span]:
    """The four kinds by their patterns alone."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdecimal()]
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        if 16 <= len(digits) <= 19 and (sum(doubled) + sum(digits[-1::-2])) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= len(re.findall("[0-9]", m.group())) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_rules_equal_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["1", "25", "0", "004", "256", "4111 1111 1111 1111", ".", ".", " ", "-", "+", "@", "a", "b.c", "(", ")", "é"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert personal.rule_spans(text) == plain_rules(text), text


@pytest.mark.parametrize(("text", "kinds"), [
    ("1" * 1_000_000 + ".1.1.1", []), ("1" * 1_000_000, []), ("1.1.1." + "0" * 1_000_000 + "7", ["ip"]),
    (("1" * 5000 + ".") * 200, []), ("+1" + "(" * 1_000_000, []), ("a" * 1_000_000 + "@" + "b." * 1000, ["email"])])
def test_long_numbers_take_little_time(text, kinds):
    start = time.perf_counter()
    rules, _ = personal.all_spans(text, personal.trained_model())
    assert time.perf_counter() - start < 20
    assert [kind for kind, _, _ in rules] == kinds


@pytest.mark.parametrize("text", [
    "opens 12:30 12:45", "12:30 12:45 13:00 trains", "2021 2022 2023", "the years 1990 1995 2000", "commit 3f2a9c1b7d",
    "merge 9f86d081884c7d659a2feaa0c55ad0159f86d081", "in 2024-01-15 we paid 12,500 for 300 items", "from 09:00-17:30"])
def test_harmless_numbers_stay(text):
    assert personal.all_spans(text, personal.trained_model()) == ([], [])


def test_many_spans_in_one_text():
    text = "write to 10.0.0.1 or sk_0123456789abcdefghijkmnpqrst now " * 300
    spans = personal.all_spans(text, personal.trained_model())[1]
    assert len(spans) == 600 and len(set(spans)) == 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert personal.find_personal(docs, ["doc_id"], mask=True).count() == 0
