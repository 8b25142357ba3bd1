"""Odd texts that several tests run over. All are made up for the tests."""

import random

PROSE = (
    "The harbour office opens before dawn and the first boats leave while the lamps are still lit. "
    "Ropes lie in wet coils along the quay, and someone has chalked the tide on the wall of the store."
)


def odd_texts() -> list[str | None]:
    draw = random.Random(5)
    words = [w.strip(".,") for w in PROSE.split()]
    long = " ".join(draw.choice(words) + draw.choice(["", ",", ".", "\n"]) for _ in range(20_000))
    return [None, "", " \t\n\x0b\x0c\r ", "one", "two words", "É ÀB c İ K", PROSE, PROSE, PROSE.upper(), long,
            "a " * 300, "same line\n" * 12, "x" * 5_000, "tab\tand\r\nreturn\x0bhere", "😀 emoji 😀 emoji"]
