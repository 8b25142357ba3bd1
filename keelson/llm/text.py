"""Column expressions for whole texts, shared by the operators here."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pieces(text: Column, separators: str = SPACES) -> Column:
    """The non-empty parts of ``text`` between separators, in order."""
    return F.array_remove(F.split(text, separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once for each row.

    A column used inside a lambda function is worked out for every element
    when the optimizer replaces it by its expression; a bound value is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
