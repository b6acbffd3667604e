r"""Backslash escaping for TSV fields. Each record stays on one line, so large files remain splittable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    replace,
    split,
    transform,
    when,
)

# Null marker and escape sequences. Literal backslashes are doubled. U+FEFF is escaped so that readers do not
# mistake it for a byte order mark (BOM).
NULL_FIELD = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": "\\\ufeff"}
BACKSLASH = "\\"


def escape_field(value: Column) -> Column:
    """Escape a string for use as a TSV field, encoding null as `NULL_FIELD`."""
    value = replace(value, lit(BACKSLASH), lit(2 * BACKSLASH))
    for character, escape in ESCAPES.items():
        value = replace(value, lit(character), lit(escape))
    return coalesce(value, lit(NULL_FIELD))


def unescape_field(field: Column) -> Column:
    """Decode a field encoded by `escape_field`."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on doubled backslashes first so that a literal backslash followed by 'n' is not decoded as a newline.
    unescaped = array_join(
        transform(split(field, r"\\\\"), unescape_segment), BACKSLASH
    )
    return when(~field.contains(BACKSLASH), field).when(field != NULL_FIELD, unescaped)
