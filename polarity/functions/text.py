"""String expressions: word tokens, md5-derived hashes and order keys, and
normalisation of the raw corpus columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token is a run of letters and digits, or any single character that is
# neither white space nor a letter or digit (so each punctuation mark and emoji
# stands alone).
WORD_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

SPLITS = ("train", "test")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Word tokens of the lower-cased text, in order; empty for blank text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD_PATTERN), 0)


def md5_hash63(s) -> Column:
    """First 15 hex digits of md5(UTF-8 bytes of ``s``) as a non-negative long."""
    return F.conv(F.substring(F.md5(col_of(s).cast("binary")), 1, 15), 16, 10).cast("long")


def order_key(id_col, seed: int = 42) -> Column:
    """Seeded, repeatable shuffle key: md5 hex of ``'<seed>:' || id``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(id_col).cast("string")))


def normalized_split(split) -> Column:
    """``train`` or ``test`` after trimming and lower-casing, else null."""
    s = F.lower(F.trim(col_of(split)))
    return F.when(s.isin(*SPLITS), s)


# Java also reads "1d" and "0f" as numbers.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def label_number(label) -> Column:
    """The trimmed label read as a number, null when it is not one."""
    text = F.trim(col_of(label).cast("string"))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def normalized_label(label) -> Column:
    """0 or 1 when the trimmed label reads as that number ('1.0', ' 1'), else null."""
    num = label_number(label)
    return F.when(num == 0, F.lit(0)).when(num == 1, F.lit(1))
