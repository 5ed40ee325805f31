"""Windows of high entropy against a direct computation.  All strings are made up for the tests."""

from __future__ import annotations

import random
import string
import time
from collections import Counter
from math import log2

import pytest

from ordertrail.llm.secrets import BASE64_BITS, HEX_BITS, WINDOW, is_allowed, random_windows, secret_spans


def entropy(window: str) -> float:
    return -sum(n / len(window) * log2(n / len(window)) for n in Counter(window).values())


def plain_windows(text: str):
    found = []
    for start in range(len(text) - WINDOW + 1):
        window = text[start:start + WINDOW]
        is_hex = not set(window) - set("0123456789abcdef") or not set(window) - set("0123456789ABCDEF")
        if not window.isdigit() and any(c.isdigit() for c in window) and entropy(window) >= (HEX_BITS if is_hex else BASE64_BITS) - 1e-9:
            found.append(start)
    return (found[0], found[-1] + WINDOW) if found else None


@pytest.mark.parametrize("letters", ["01", "0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits, "aB3" + "-" * 5])
def test_windows_equal_a_direct_computation(letters):
    chance = random.Random(letters)
    for _ in range(200):
        text = "".join(chance.choices(letters, k=chance.randint(1, 60)))
        text += chance.choice(["", "0" * 30]) + "".join(chance.choices(letters, k=10))
        assert random_windows(text) == plain_windows(text)


@pytest.mark.parametrize("character", "0aA=/-+_.é")
def test_runs_of_one_character_are_no_secrets(character):
    assert [s for s in secret_spans(f"x {character * 5000} y") if s[0] == "entropy"] == []


def test_long_separators_take_little_time():
    began = time.monotonic()
    text = "-" * 10_000 + "Mixed7wOrd"
    assert not is_allowed(text) and secret_spans(text) == []
    assert is_allowed("-".join(["word", "2024", "ABC"] * 3000))
    assert time.monotonic() - began < 2


def test_hex_in_capital_letters_is_found():
    chance = random.Random(1)
    keys = ["".join(chance.choices("0123456789ABCDEF", k=40)) for _ in range(200)]
    assert sum(any(s[0] == "entropy" for s in secret_spans(f"key {k} end")) for k in keys) >= 195
