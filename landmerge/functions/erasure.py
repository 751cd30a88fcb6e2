"""Erase e-mail addresses from free text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERASED = "erased"
_WORD = r"A-Za-z0-9._%+@\-"


def without_addresses(text: Column, addresses: Iterable[str]) -> Column:
    """``text`` with each word that equals an address replaced; all other characters stay.

    A word is a longest run of ASCII letters, digits and ``. _ % + - @``. Letter
    case is ignored. What is not a word, such as an empty address, matches nothing.
    """
    words = sorted({a.lower() for a in addresses if re.fullmatch(f"[{_WORD}]+", a)})
    if not words:
        return text
    any_of = "|".join(re.escape(w) for w in words)
    return F.regexp_replace(text, f"(?i)(?<![{_WORD}])(?:{any_of})(?![{_WORD}])", ERASED)


def erase(table: DataFrame, columns: Iterable[str], addresses: Iterable[str]) -> DataFrame:
    """``table`` with the addresses erased from the text ``columns``; nulls stay null."""
    addresses = list(addresses)
    return table.withColumns({c: without_addresses(F.col(c), addresses) for c in columns})
