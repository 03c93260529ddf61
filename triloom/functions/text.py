"""Text tokenization and person name parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of non-whitespace characters. Whitespace covers the ASCII whitespace control
# characters, the information separators, NEL (U+0085) and all Unicode separators.
WORD_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"


def words(text: Column) -> Column:
    """Tokenize on whitespace, preserving order, case and punctuation. Null input returns null."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def person_name(name: Column, *, trim: bool = False) -> Column:
    """Parse ``Last,First`` or ``First Last`` into a struct of ``fname`` and ``lname``.

    Parts after the second are dropped, and surrounding spaces are kept unless ``trim`` is set.
    Return null if the name contains neither a comma nor a space.
    """

    def split_name(separator: str, fname_index: int, lname_index: int) -> Column:
        parts = F.split(name, separator)
        fname = F.get(parts, fname_index)
        lname = F.get(parts, lname_index)
        if trim:
            fname, lname = F.trim(fname), F.trim(lname)
        return F.struct(fname.alias("fname"), lname.alias("lname"))

    return F.when(name.contains(","), split_name(",", 1, 0)).when(
        name.contains(" "), split_name(" ", 0, 1)
    )
