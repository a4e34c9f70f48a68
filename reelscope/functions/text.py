"""Text normalization and tokenization shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.keys import strip_ws

# Terms: maximal runs of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def clean_text(text: Column) -> Column:
    """Surrounding white space removed; NULL becomes ''."""
    return F.coalesce(strip_ws(text), F.lit(""))


def terms(text: Column) -> Column:
    """Lower-cased terms of a text, in text order (array<string>)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)
