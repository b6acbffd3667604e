"""Read and write rule sets as JSON: {"name": "mine", "weights": {"everything_nil": 1.5, "exact_str_match": 2}}."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from linkloom.errors import InputError
from linkloom.rules.catalog import KNOWN_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources.filesystem import read_text_file, write_text_file


def save_rules(spark: SparkSession, rules: RuleSet, path: str) -> None:
    """Write a rule set's name and weights to a JSON file."""
    write_text_file(
        spark,
        path,
        json.dumps({"name": rules.name, "weights": rules.weights}, indent=2) + "\n",
    )


def load_rules(
    spark: SparkSession, path: str, known_rules: RuleSet = KNOWN_RULES
) -> RuleSet:
    """Read a rule set from a JSON file. Raise if it references a rule that is not in `known_rules`."""
    text = read_text_file(spark, path)
    if text is None:
        raise InputError(f"there is no rule set at {path}")
    try:
        config = json.loads(text)
        name = config["name"]
        weights = {rule: float(value) for rule, value in config["weights"].items()}
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise InputError(
            f"{path} must be a JSON object with a name and numeric weights"
        ) from error
    return known_rules.configured(name, weights)
