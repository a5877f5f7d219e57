"""Expressions that standardise text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

# Maps each main category's normalised key (lowercase letters only) to its name in reports.
MAIN_CATEGORIES = {
    "dairy": "Dairy",
    "beverages": "Beverages",
    "snacks": "Snacks",
    "personalcare": "Personal Care",
    "household": "Household",
    "frozen": "Frozen",
}


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_columns(*col_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that trims the given columns."""
    return {name: trim_whitespace(name) for name in col_names}


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. ``initcap`` only treats spaces as word boundaries."""

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def canonical_category(category: Column | str) -> Column:
    """Normalise main categories, ignoring case, spacing and punctuation; title-case the rest."""
    lookup_key = F.regexp_replace(F.lower(category), "[^a-z]", "")
    return F.coalesce(
        lookup(lookup_key, MAIN_CATEGORIES), title_case(trim_whitespace(category))
    )
