"""Column expressions for entity, mention and document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    replace,
    substring,
    trim,
)

# Sentinels for "not in the knowledge base": the entity id and its representation in answer files.
NIL_ENTITY = "NIL0000"
NIL_ANSWER = "NIL"

# Prefix and suffix of document ids in the raw dumps, in removal order.
DOC_ID_AFFIXES = ("DOC_", ".sgm")

QUERY_SEPARATOR = "#"


def is_nil_entity(id_col: str = "entity_id") -> Column:
    """Check whether an entity id column equals the NIL sentinel ('not in the knowledge base')."""
    return col(id_col) == NIL_ENTITY


def clean_doc_id(doc_id: Column | str) -> Column:
    """Normalize a document id to the evaluation format, e.g. 'DOC_a1.sgm ' becomes 'a1'."""
    for affix in DOC_ID_AFFIXES:
        doc_id = replace(doc_id, lit(affix))
    return trim(doc_id)


def mention_id(mid: Column | str, query_id: Column | str) -> Column:
    """Build the composite mention key. It includes the query id, so a phrase in two queries yields two mentions."""
    return concat_ws(QUERY_SEPARATOR, mid, query_id)


def stable_fraction(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1)."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(16**8)
