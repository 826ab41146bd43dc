"""Subject decoding (RFC 2047 encoded words) and the reply key, as JVM column expressions.

An encoded word is ``=?charset?B?base64?=`` or ``=?charset?Q?text?=`` (in Q,
``_`` is a space and ``=XX`` a byte).  Each is replaced by its text, and white
space between two adjacent encoded words is removed.  Subjects without ``=?``
are returned unchanged without any of this work.  Words in every charset that
Java knows are decoded, and bytes that mean nothing in their charset become
U+FFFD; a word in an unknown charset, or with a malformed payload, is kept as
written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODED_WORD = r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?="
# A subject splits into encoded words, runs without '=', and single '='.
TOKEN = r"=\?[^?\s]+\?[BbQq]\?[^?\s]*\?=|[^=]+|="
WHOLE_WORD = f"^{ENCODED_WORD}$"

# Charsets decoded by built-in functions, upper-cased as they appear in encoded words.
UTF8_NAMES = ["UTF-8", "UTF8"]
LATIN1_NAMES = ["ISO-8859-1", "ISO8859-1", "LATIN1", "US-ASCII", "ASCII"]
SINGLE_BYTE_NAMES = [
    *(f"ISO-8859-{part}" for part in range(2, 17) if part != 12),
    *(f"WINDOWS-{page}" for page in range(1250, 1259)),
    "KOI8-R",
    "KOI8-U",
]
UPPER_HALF = bytes(range(128, 256))


def _single_byte_text(raw: Column, charset: Column) -> Column:
    """Text of bytes in one of the single-byte charsets, or null for any other charset.

    Read as ISO-8859-1, each byte is one character; those of the upper half are
    then exchanged for what they mean in the charset.
    """
    latin = F.decode(raw, "ISO-8859-1")
    text = F.lit(None).cast("string")
    for name in SINGLE_BYTE_NAMES:
        letters = UPPER_HALF.decode(name, errors="replace")
        text = F.when(charset == name, F.translate(latin, UPPER_HALF.decode("ISO-8859-1"), letters)).otherwise(text)
    return text


def _java_text(raw: Column, charset: Column) -> Column:
    """Text of bytes in any charset that Java knows, or null for an unknown one.

    Spark's ``decode`` knows a few charsets only; Java's decoder of URLs takes
    bytes as ``%XX`` and the name of any charset.
    """
    escaped = F.regexp_replace(F.hex(raw), "(..)", "%$1")
    return F.try_reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), escaped, charset)


def _word_text(word: Column) -> Column:
    """Text of one encoded word, or the word itself when it cannot be decoded."""
    charset = F.upper(F.substring_index(F.regexp_extract(word, ENCODED_WORD, 1), "*", 1))
    encoding = F.upper(F.regexp_extract(word, ENCODED_WORD, 2))
    payload = F.regexp_extract(word, ENCODED_WORD, 3)
    padded = F.concat(payload, F.repeat(F.lit("="), F.pmod(-F.length(payload), F.lit(4))))
    b_bytes = F.try_to_binary(padded, F.lit("base64"))
    q_units = F.regexp_extract_all(F.replace(payload, F.lit("_"), F.lit(" ")), F.lit("(=[0-9A-Fa-f]{2}|.)"), 1)
    q_hex = F.array_join(
        F.transform(q_units, lambda u: F.when(F.length(u) == 3, F.substring(u, 2, 2)).otherwise(F.hex(u))), ""
    )
    raw = F.when(encoding == "B", b_bytes).otherwise(F.unhex(q_hex))
    text = F.when(charset.isin(*UTF8_NAMES), F.make_valid_utf8(raw.cast("string"))).when(
        charset.isin(*LATIN1_NAMES), F.decode(raw, "ISO-8859-1")
    )
    text = text.otherwise(F.coalesce(_single_byte_text(raw, charset), _java_text(raw, charset)))
    return F.coalesce(text, word)


def decode_subject(subject: Column) -> Column:
    """Readable subject text; null stays null and '' stays ''."""
    tokens = F.regexp_extract_all(subject, F.lit(TOKEN), 0)

    def is_word(t: Column) -> Column:
        return F.coalesce(t.rlike(WHOLE_WORD), F.lit(False))

    def rewrite(t: Column, i: Column) -> Column:
        between_words = t.rlike(r"^[ \t]+$") & is_word(F.get(tokens, i - 1)) & is_word(F.get(tokens, i + 1))
        return F.when(is_word(t), _word_text(t)).when(between_words, F.lit("")).otherwise(t)

    return F.when(subject.contains("=?"), F.array_join(F.transform(tokens, rewrite), "")).otherwise(subject)


def reply_key(subject: Column) -> Column:
    """Lower-case subject prefixed with 're: ' unless it already starts with it; null stays null."""
    lowered = F.lower(subject)
    return F.when(lowered.startswith("re: "), lowered).otherwise(F.concat(F.lit("re: "), lowered))
