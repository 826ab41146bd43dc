"""Bytes to message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(content: Column) -> Column:
    """UTF-8 text of a binary column, each invalid sequence replaced by U+FFFD.

    ``make_valid_utf8`` follows the maximal-subpart rule of the Unicode
    standard, so ``FF`` and ``FE`` give one replacement character each.
    """
    return F.make_valid_utf8(content.cast("string"))


def normalise_line_ends(text: Column) -> Column:
    """Turn CR LF and lone CR into LF, then drop one final LF if present."""
    unified = F.regexp_replace(text, r"\r\n?", "\n")
    return F.regexp_replace(unified, r"\n\z", "")


def header_bytes(content: Column) -> Column:
    """A message up to its first empty line, whatever its line ends, still undecoded.

    Bodies make up most of an archive, and nothing of them is decoded this way.
    """
    raw = content.cast("string")
    for empty_line in ("\n\n", "\n\r", "\r\r"):
        raw = F.substring_index(raw, empty_line, 1)
    return raw


def message_text(content: Column) -> Column:
    """Decoded message text with uniform line ends (one file is one message)."""
    return normalise_line_ends(decode_utf8(content))
