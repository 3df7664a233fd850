"""Word splitting for scans. A word is a run of digits, ASCII letters and non-ASCII characters."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex matches enumerated characters with a single lookup; ranges are several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"


def extract_words(text: Column) -> Column:
    """Extract the words of a text, lowercasing only A-Z."""
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_phrase(phrase: str) -> list[str]:
    """Split a Python string into words using the same rules as `extract_words`."""
    return re.findall(WORD_PATTERN, phrase.encode().lower().decode())


def filter_outside_spans(elements: Column, spans: Column) -> Column:
    """Return the elements outside all [`start`, `end`) spans. Both bounds must be ascending."""

    def remove_spans(all_elements: Column) -> Column:
        def slice_between(start: Column, end: Column) -> Column:
            return F.slice(all_elements, start + 1, F.greatest(end - start, F.lit(0)))

        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(all_elements))
        return F.flatten(F.zip_with(gap_starts, gap_ends, slice_between))

    # Wrap `elements` in an array so that it is evaluated once rather than once per span.
    return F.transform(F.array(elements), remove_spans)[0]
