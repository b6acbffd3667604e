"""Entity linking on Spark: resolve mentions in text to knowledge base entities."""

from linkloom.dataset import Dataset, Scope
from linkloom.linker import Linker
from linkloom.rules.catalog import (
    DEFAULT_RULES,
    FUZZY_RULES,
    KNOWN_RULES,
    REFINED_RULES,
    SEARCH_FREE_RULES,
)
from linkloom.rules.model import Facts, Kind, Rule, RuleSet
from linkloom.session import build_session

__all__ = [
    "DEFAULT_RULES",
    "FUZZY_RULES",
    "KNOWN_RULES",
    "REFINED_RULES",
    "SEARCH_FREE_RULES",
    "Dataset",
    "Facts",
    "Kind",
    "Linker",
    "Rule",
    "RuleSet",
    "Scope",
    "build_session",
]
