"""Immutable data classes for rules and rule sets."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import TYPE_CHECKING, Literal

from pyspark.sql import DataFrame

from linkloom.errors import InputError

if TYPE_CHECKING:
    from linkloom.dataset import Scope

# Rule names become evidence columns, so they must not collide with these column names.
RESERVED_NAMES = {
    "query_id",
    "mention_id",
    "entity_id",
    "score",
    "probability",
    "round1_probability",
    "is_correct",
}


class Kind(Enum):
    """What a rule asserts about the links it matches; see `functions.probability`."""

    CANDIDATE = "is_true"
    SUPPORT = "imply"
    PENALTY = "imply_not"


@dataclass(frozen=True)
class Facts:
    """Feature columns for a link's entity, mention or phrase, used in refinement rule predicates.

    `find` returns the join key named by `about` (`entity_id`, `mention_id` or `mid`) plus any feature columns. Rows
    are aggregated per key: Booleans are ORed, integers are summed, and other types are collected into an array of
    distinct values. Mention facts may read `Scope.candidates`, which already includes the entity facts by then.

    Set `from_text` if the facts depend only on a mention's candidates and `mention_text`, and share no column with
    facts that have other dependencies. They are then computed once per distinct text.
    """

    about: Literal["entity_id", "mention_id", "mid"]
    find: Callable[[Scope], DataFrame] = field(repr=False)
    from_text: bool = field(default=False, repr=False)


@dataclass(frozen=True)
class Rule:
    """A weighted rule that proposes, supports or penalizes links.

    `find` returns the matching rows: proposals (see `operators.candidates`) for a candidate rule, and otherwise
    (mention_id, entity_id), or just `entity_id` to match every link to those entities. `where` is a SQL predicate
    that filters those rows; rules that share a `find` and differ only in `where` are evaluated in a single pass.

    A candidate rule without `find` matches each mention's NIL link. A refinement rule without `find` matches the
    links that satisfy `where`, which may reference the columns of its `facts`. Such rules need no additional join.

    `reads` lists the input tables that `find` uses besides the entities, so a run can validate them up front.
    A candidate rule that reads the mentions must list "mention", or its proposals are reused across batches.
    """

    name: str
    kind: Kind
    weight: float
    find: Callable[[Scope], DataFrame] | None = field(default=None, repr=False)
    reads: tuple[str, ...] = ()
    where: str = "true"
    facts: tuple[Facts, ...] = ()

    def __post_init__(self) -> None:
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", self.name)
            or self.name in RESERVED_NAMES
        ):
            raise InputError(f"'{self.name}' cannot name a rule")
        if not math.isfinite(self.weight):
            raise InputError(f"rule '{self.name}' needs a finite weight")


@dataclass(frozen=True)
class RuleSet:
    """The rules enabled for a run. Rules outside the set contribute neither candidates nor weight."""

    name: str
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if len(set(self.names)) != len(self.rules):
            raise InputError(f"rule set '{self.name}' has a rule twice")
        if not self.candidate_rules:
            raise InputError(f"rule set '{self.name}' needs a candidate rule")

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __getitem__(self, name: str) -> Rule:
        return {rule.name: rule for rule in self}[name]

    @property
    def inputs(self) -> set[str]:
        return {table for rule in self for table in rule.reads}

    @property
    def names(self) -> list[str]:
        return [rule.name for rule in self]

    @property
    def weights(self) -> dict[str, float]:
        return {rule.name: float(rule.weight) for rule in self}

    @property
    def candidate_rules(self) -> tuple[Rule, ...]:
        return self.of_kind(Kind.CANDIDATE)

    @property
    def refinement_rules(self) -> tuple[Rule, ...]:
        return self.of_kind(Kind.SUPPORT, Kind.PENALTY)

    def of_kind(self, *kinds: Kind) -> tuple[Rule, ...]:
        """Return the rules of the given kinds, preserving their order."""
        return tuple(rule for rule in self if rule.kind in kinds)

    def require_incremental(self) -> None:
        """Raise if any rule may depend on other mentions, which prevents updating links incrementally."""
        if unsupported := [
            rule.name
            for rule in self
            if rule.kind is not Kind.CANDIDATE or "mention" in rule.reads
        ]:
            raise InputError(
                f"incremental jobs cannot apply the rules {unsupported}, which may depend on other mentions"
            )

    def configured(self, name: str, weights: Mapping[str, float]) -> RuleSet:
        """Return a rule set with only the rules in `weights`, using those weights. Raise on unknown names."""
        if unknown := sorted(set(weights) - set(self.names)):
            raise InputError(f"unknown rules {unknown}; choose from {self.names}")
        return RuleSet(
            name,
            tuple(
                replace(rule, weight=weights[rule.name])
                for rule in self
                if rule.name in weights
            ),
        )

    def reweighted(self, **weights: float) -> RuleSet:
        """Return a copy with the given weights overridden."""
        return self.configured(self.name, self.weights | weights)

    def only(self, *names: str) -> RuleSet:
        """Return a copy with only the named rules."""
        return self.configured(
            self.name, {name: self.weights.get(name, 0.0) for name in names}
        )

    def without(self, *names: str) -> RuleSet:
        """Return a copy without the named rules."""
        return self.only(*set(self.names).symmetric_difference(names))

    def plus(self, *rules: Rule) -> RuleSet:
        """Return a copy with the given rules appended."""
        return RuleSet(self.name, (*self.rules, *rules))
