"""Text expressions: the mission tokenizer.

Tokens are produced the way the mission models expect them: ASCII letters A-Z lower-cased
(other letters such as 'É' are left alone), the 32 ASCII punctuation characters deleted, so
'non-profit' becomes 'nonprofit', then a split on white space with empty pieces dropped.
Dashes and curly quotes outside ASCII stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
# The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"
PADDING_TOKEN = ""
UNKNOWN_TOKEN = "[UNK]"


def standardize(text: Column) -> Column:
    """Lower-case ASCII letters and delete ASCII punctuation."""
    return F.regexp_replace(F.translate(text, ASCII_UPPER, ASCII_LOWER), PUNCTUATION_CLASS, "")


def tokenize(text: Column) -> Column:
    """array<string> of word tokens; an empty or null text gives an empty array."""
    pieces = F.split(standardize(F.coalesce(text, F.lit(""))), WHITESPACE_RUN)
    return F.array_remove(pieces, "")
