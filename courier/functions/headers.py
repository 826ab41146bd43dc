"""Header block, header values and mail addresses as column expressions.

A header block ends at the first empty line.  A line that starts with a space
or a tab continues the previous one; unfolding removes the line break and keeps
the white space.  Header names ignore case, and a value is everything after the
first colon minus the spaces and tabs right after it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# local@domain: letters, digits and . _ % + - in the local part; dotted labels of
# letters, digits and - in the domain.
ADDRESS = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*"
# A display name is a quoted string or whitespace-separated words.
DISPLAY_WORD = r"[^\s\"<>()@,;:\\\[\]]+"
DISPLAY_NAME = rf"(?:\"[^\"]*\"|{DISPLAY_WORD}(?:[ \t]+{DISPLAY_WORD})*)"
VALID_ADDRESS = rf"^(?:{ADDRESS}|(?:{DISPLAY_NAME}[ \t]*)?<{ADDRESS}>)$"
# What follows a comma up to the next one outside double quotes.  A quote that is never closed runs to the end.
# Possessive, so a list is read once from left to right and one address at a time.
AFTER_COMMA = r",((?:[^\",]++|\"[^\"]*+\"?+)*+)"


def header_block(text: Column) -> Column:
    """Unfolded header lines of a message: everything before its first empty line.

    A leading LF is added so that a message starting with an empty line has an
    empty header block; it does not affect the line-anchored lookups below.
    """
    framed = F.concat(F.lit("\n"), text, F.lit("\n"))
    block = F.substring_index(framed, "\n\n", 1)
    return F.regexp_replace(block, r"\n(?=[ \t])", "")


def header_values(block: Column, name: str) -> Column:
    """All values of header ``name`` in file order, as an array (empty if absent)."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*(.*)$"
    return F.regexp_extract_all(block, F.lit(pattern), 1)


def first_value(values: Column) -> Column:
    """First element of an array, or null when it is empty."""
    return F.get(values, 0)


def joined_values(values: Column) -> Column:
    """Values joined by ', ' in file order, or null when the header is absent."""
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def trim_blanks(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t]+|[ \t]+$", "")


def split_addresses(value: Column) -> Column:
    """Split one header value at commas outside double quotes; pieces are trimmed."""
    pieces = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(AFTER_COMMA), 1)
    return F.transform(pieces, trim_blanks)


def is_valid_address(address: Column) -> Column:
    return address.rlike(VALID_ADDRESS)


def first_address(value: Column) -> Column:
    """The first address of a header value if it is valid, else null."""
    first = F.get(split_addresses(value), 0)
    return F.when(is_valid_address(first), first)


def address_set(values: Column) -> Column:
    """Distinct addresses of several header values, sorted by code point.

    Empty when there are no addresses or when any single piece is not a valid
    address: one bad address empties the whole set, and the message is kept.
    """
    pieces = F.flatten(F.transform(values, split_addresses))
    empty = F.array().cast("array<string>")
    return F.when(
        (F.size(pieces) > 0) & F.forall(pieces, is_valid_address),
        F.array_sort(F.array_distinct(pieces)),
    ).otherwise(empty)
