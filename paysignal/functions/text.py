"""Text features and normalisation as native Spark expressions.

Everything here compiles to JVM expressions (regular expressions and
higher-order array functions), so no Python worker touches the rows.

Character classes follow Python's string semantics, which the feature
definitions were written against:

* white space is Unicode ``White_Space`` (which includes the no-break space)
  plus the separators U+001C to U+001F that Python also treats as space;
* case uses the Unicode ``Lowercase``, ``Uppercase`` and title-case properties;
* punctuation is the 32 ASCII punctuation characters;
* digits are Unicode decimal digits (category Nd).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"(?U)[^\s\x1c-\x1f]+"
# Tokens are cut at Unicode white space only, without the four separators.
TOKEN = r"(?U)\S+"
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
LOWER = r"\p{IsLowercase}"
UPPER = r"\p{IsUppercase}"
NOT_LOWER_CASED = r"[\p{IsUppercase}\p{IsTitlecase}]"
NOT_UPPER_CASED = r"[\p{IsLowercase}\p{IsTitlecase}]"
PUNCT = r"\p{Punct}"
DIGIT = r"\p{Nd}"
DIGIT_RUN = r"\p{Nd}+"
NOT_DIGIT_OR_PUNCT = r"[^\p{Nd}\p{Punct}]"
EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+\z"

# A character beyond U+FFFF written as two escapes, high surrogate first.
SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"

# One piece of text, left to right: a recognised backslash escape, a run of
# other characters, or a lone backslash that stays as it is.
ESCAPE_PIECE = (
    SURROGATE_PAIR + r"|\\(?:[ntr\\]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})|[^\\]+|\\"
)


def text_or_empty(col: Column) -> Column:
    """Null descriptions are read as the empty string."""
    return F.coalesce(col, F.lit(""))


def words(t: Column) -> Column:
    """Maximal runs of non-space characters."""
    return F.regexp_extract_all(t, F.lit(WORD), 0)


def is_lowercase(t: Column) -> Column:
    """Has a cased letter, and none is upper or title case (Python ``str.islower``)."""
    return t.rlike(LOWER) & ~t.rlike(NOT_LOWER_CASED)


def is_uppercase(t: Column) -> Column:
    """Has a cased letter, and none is lower or title case (Python ``str.isupper``)."""
    return t.rlike(UPPER) & ~t.rlike(NOT_UPPER_CASED)


def flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def surface_features(text: Column, compat: bool = False) -> dict[str, Column]:
    """The ten surface-text features of a description, keyed by output name.

    With ``compat=True`` the digit-or-punctuation and has-digit flags are 1 for
    every text (the legacy feature values some existing models were trained on).
    """
    t = text_or_empty(text)
    w = words(t)
    n_chars = F.length(t)
    n_words = F.size(w)
    rest = F.substring(t, 2, 2147483647)
    feats = {
        "length_transaction": n_chars.cast("int"),
        "mixedcase": flag(~is_lowercase(rest) & ~is_uppercase(t)),
        "lowercase": flag(is_lowercase(t)),
        "upper_case": flag(is_uppercase(t)),
        "number_words": n_words.cast("int"),
        "punctuation_found": flag(t.rlike(PUNCT)),
        "all_punctuation_or_number": flag(~t.rlike(NOT_DIGIT_OR_PUNCT)),
        "number_contains": flag(t.rlike(DIGIT)),
        "longest_word": F.coalesce(F.array_max(F.transform(w, lambda x: F.length(x))), F.lit(0)).cast(
            "int"
        ),
        "words_prop_length": F.when(n_chars == 0, F.lit(0.0)).otherwise(
            n_words.cast("double") / n_chars.cast("double")
        ),
    }
    if compat:
        feats["all_punctuation_or_number"] = F.lit(1)
        feats["number_contains"] = F.lit(1)
    return feats


def _decode_piece(p: Column) -> Column:
    def number(start: int, digits: int) -> Column:
        return F.conv(F.substring(p, start, digits), 16, 10).try_cast("bigint")

    code = F.when(
        F.length(p) == 12, (number(3, 4) - 0xD800) * 0x400 + number(9, 4) - 0xDC00 + 0x10000
    ).otherwise(number(3, 8))
    is_char = ((code >= 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code <= 0x10FFFF))
    valid = F.when(is_char, code).otherwise(F.lit(0))
    as_char = F.decode(F.unhex(F.lpad(F.hex(valid), 8, "0")), "UTF-32")
    return (
        F.when(p == F.lit("\\n"), F.lit("\n"))
        .when(p == F.lit("\\t"), F.lit("\t"))
        .when(p == F.lit("\\r"), F.lit("\r"))
        .when(p == F.lit("\\\\"), F.lit("\\"))
        .when(p.startswith(F.lit("\\")) & (F.length(p) > 2) & is_char, as_char)
        .otherwise(p)
    )


def decode_escapes(text: Column) -> Column:
    """Decode ``\\n \\t \\r \\\\ \\xHH \\uHHHH \\UHHHHHHHH`` left to right.

    Two escaped surrogates make one character, and an escape that names no
    character stays as it is. Only backslash escapes change; accented and non-Latin characters are left
    intact, and a backslash that starts no escape is kept. Texts without a
    backslash skip the work entirely.
    """
    pieces = F.regexp_extract_all(text, F.lit(ESCAPE_PIECE), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(text, "\\") > 0, decoded).otherwise(text)


def strip_escapes_and_digits(text: Column) -> Column:
    """Normalised description for text scoring: escapes decoded, digit runs deleted."""
    return F.regexp_replace(decode_escapes(text), DIGIT_RUN, "")


def raw_tokens(text: Column) -> Column:
    """Lower-cased white-space-separated tokens of the text, punctuation kept."""
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TOKEN), 0)


def strip_punct(tok: Column) -> Column:
    return F.regexp_replace(tok, EDGE_PUNCT, "")


def clean_tokens(text: Column) -> Column:
    """Lower-cased tokens stripped of leading and trailing ASCII punctuation, empties dropped."""
    return F.filter(F.transform(raw_tokens(text), strip_punct), lambda x: x != F.lit(""))


def trim_space(text: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """Empty or only white space."""
    return ~text_or_empty(text).rlike(WORD)
