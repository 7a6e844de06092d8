"""Prefix filter that prunes line pairs using a lower bound on their edit distance.

Removing the same number of trailing characters from two lines never increases their edit distance
(Ukkonen, 1985), and neither does mapping different characters to one symbol. The distance between
lossy encodings of their prefixes is therefore a lower bound. Unrelated lines differ in about two
of every three characters, so they exceed the whole line's edit budget well before its end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    encode,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    rpad,
    substring,
    unhex,
)

# Short unrelated strings can be similar by chance, so every prefix is extended by a margin.
_MARGIN_BYTES = 8

# Caps the sketch size. If a very long line's prefix is inconclusive, the full line is compared.
_MAX_PREFIX_BYTES = 512


def opening(text: Column, min_percent: int) -> Column:
    """Encode a line's prefix as the low four bits of each character, packed two per byte."""
    max_edits = length(text).cast("long") * (100 - min_percent) / 100
    n_bytes = least(
        floor(max_edits * 5 / 6) + _MARGIN_BYTES, lit(_MAX_PREFIX_BYTES)
    ).cast("int")
    code_points = F.hex(encode(rpad(text, 2 * n_bytes, " "), "UTF-32"))
    return unhex(regexp_replace(code_points, ".{7}(.)", "$1"))


def may_be_similar(a: Column, b: Column, min_percent: int) -> Column:
    """Return false only if the lines' `length` and `opening` rule out `min_percent` similarity."""
    max_length = greatest(a["length"], b["length"])
    max_edits = floor(max_length * (100 - min_percent) / 100).cast("int")
    suffix_lengths = [side["length"] - 2 * length(side["opening"]) for side in (a, b)]
    trim_length = greatest(*suffix_lengths, lit(0))
    prefix_a, prefix_b = (
        substring(F.hex(side["opening"]), 1, (side["length"] - trim_length).cast("int"))
        for side in (a, b)
    )
    return call_function("levenshtein", prefix_a, prefix_b, max_edits) >= 0
