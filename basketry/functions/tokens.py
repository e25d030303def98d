"""Word tokenizer used by every word-frequency job.

Text is lower-cased (full Unicode lower case) and cut into maximal runs of
characters that are not Unicode punctuation (general category P), not ASCII
digits and not one of space, tab, line feed, carriage return and form feed.
Symbols such as ``+`` and ``$`` stay inside tokens.  Tokens shorter than
``min_len`` code points are dropped.  Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# characters that are not punctuation, ASCII digits, or space/tab/LF/CR/FF
TOKEN_PATTERN = r"[^\p{P}0-9 \t\n\r\f]+"


def token_array(text: str | Column, min_len: int = 3) -> Column:
    """Array of the kept tokens of ``text`` in order of appearance."""
    col = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda t: F.length(t) >= min_len)
