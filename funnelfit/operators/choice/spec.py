"""Choice model specification and term naming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

INTERCEPT = "(intercept)"
DISTRIBUTIONS = ("normal", "lognormal")


@dataclass(frozen=True)
class ChoiceSpec:
    """Specification of a multinomial, nested (``nests``) or mixed (``random``) logit model.

    Attributes:
        alternatives: The full choice set; a situation may offer only a subset.
        attributes: Variables that vary by alternative, each with one shared coefficient.
        intercepts: Whether each non-base alternative has a constant, ``ALT:(intercept)``.
        base: The reference alternative. Defaults to the first.
        chooser_vars: Variables that vary by situation, with a coefficient ``ALT:name`` for each
            non-base alternative.
        offsets: Attributes whose coefficients are fixed rather than estimated.
        nests: Groups that partition the alternatives. Each nest with two or more members has a
            dissimilarity parameter ``iv:NEST``.
        shared_dissimilarity: Whether those nests share a single dissimilarity parameter, ``iv``.
        random: Attributes with random coefficients, each mapped to ``normal`` or ``lognormal``.
        correlated: Whether random coefficients have Cholesky terms ``chol.COLUMN:ROW`` instead of
            standard deviations ``sd.NAME``.
        panel: Whether a person's coefficients are constant across their situations.
        draws: The number of Halton draws used to simulate the mixed logit likelihood.
        alt_attributes: Variables that vary by alternative, with a coefficient ``ALT:name`` for
            every alternative.
    """

    alternatives: Sequence[str]
    attributes: Sequence[str] = ()
    intercepts: bool = False
    base: str | None = None
    chooser_vars: Sequence[str] = ()
    offsets: Mapping[str, float] = field(default_factory=dict)
    nests: Mapping[str, Sequence[str]] = field(default_factory=dict)
    shared_dissimilarity: bool = False
    random: Mapping[str, str] = field(default_factory=dict)
    correlated: bool = False
    panel: bool = False
    draws: int = 100
    alt_attributes: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            len(set(self.alternatives)) != len(self.alternatives)
            or len(self.alternatives) < 2
        ):
            raise ValueError("a choice needs two or more different alternatives")
        normalized_fields = {
            "alternatives": tuple(self.alternatives),
            "attributes": tuple(self.attributes),
            "chooser_vars": tuple(self.chooser_vars),
            "alt_attributes": tuple(self.alt_attributes),
            "base": self.alternatives[0] if self.base is None else self.base,
            "nests": {name: tuple(members) for name, members in self.nests.items()},
        }
        for name, value in normalized_fields.items():
            object.__setattr__(self, name, value)
        self._validate()

    def _validate(self) -> None:
        if self.base not in self.alternatives:
            raise ValueError(f"the base {self.base!r} is not an alternative")
        nested_alts = sorted(alt for members in self.nests.values() for alt in members)
        if self.nests and (
            nested_alts != sorted(self.alternatives) or not all(self.nests.values())
        ):
            raise ValueError("the nests must partition the alternatives")
        if self.nests and self.random:
            raise ValueError("a model has either nests or random coefficients")
        if not set(self.random) <= set(self.attributes):
            raise ValueError("only attributes can have random coefficients")
        if not set(self.random.values()) <= set(DISTRIBUTIONS) or self.draws < 1:
            raise ValueError(
                f"random coefficients are {' or '.join(DISTRIBUTIONS)} and need draws"
            )
        if set(self.alt_attributes) & {*self.attributes, *self.chooser_vars}:
            raise ValueError(
                "an attribute with a coefficient per alternative can have no other"
            )
        if not self.utility_terms or len(set(self.terms)) != len(self.terms):
            raise ValueError("a model needs one or more terms with different names")

    @property
    def own_terms(self) -> dict[str, tuple[str, str]]:
        """Alternative-specific terms, each mapped to its (alternative, variable) pair."""
        variables = [INTERCEPT] * self.intercepts + list(self.chooser_vars)
        non_base_alts = [alt for alt in self.alternatives if alt != self.base]
        pairs = [
            *product(variables, non_base_alts),
            *product(self.alt_attributes, self.alternatives),
        ]
        return {f"{alt}:{variable}": (alt, variable) for variable, alt in pairs}

    @property
    def all_attributes(self) -> tuple[str, ...]:
        """All model variables that vary by alternative."""
        return (*self.attributes, *self.alt_attributes, *self.offsets)

    @property
    def utility_terms(self) -> tuple[str, ...]:
        """The linear terms of the utility function."""
        return (*self.attributes, *self.own_terms)

    @property
    def dissimilarity_terms(self) -> dict[str, str]:
        """Dissimilarity term names by nest, excluding singleton nests, where it is fixed at 1."""
        return {
            nest: "iv" if self.shared_dissimilarity else f"iv:{nest}"
            for nest, members in self.nests.items()
            if len(members) > 1
        }

    @property
    def spread_terms(self) -> dict[str, tuple[int, int]]:
        """Terms of the random coefficients' Cholesky factor, each mapped to its (row, column)."""
        names = list(self.random)
        if not self.correlated:
            return {f"sd.{name}": (row, row) for row, name in enumerate(names)}
        return {
            f"chol.{names[column]}:{name}": (row, column)
            for row, name in enumerate(names)
            for column in range(row + 1)
        }

    @property
    def terms(self) -> tuple[str, ...]:
        """All estimated terms, in parameter vector order."""
        dissimilarities = dict.fromkeys(self.dissimilarity_terms.values())
        return (*self.utility_terms, *dissimilarities, *self.spread_terms)

    def plain(self) -> ChoiceSpec:
        """Return a multinomial logit specification with the same utility terms."""
        return replace(
            self,
            nests={},
            shared_dissimilarity=False,
            random={},
            correlated=False,
            panel=False,
        )

    def restricts(self, full: ChoiceSpec) -> bool:
        """Return whether this model is ``full`` with some parameters fixed or constrained equal."""
        restricted_nests, full_nests = (
            {*map(frozenset, spec.nests.values())} for spec in (self, full)
        )
        remaining_offsets = {
            name: value
            for name, value in self.offsets.items()
            if name not in full.attributes
        }
        return (
            len(self.terms) < len(full.terms)
            and set(self.alternatives) == set(full.alternatives)
            and set(self.attributes) <= {*full.attributes, *full.alt_attributes}
            and set(self.alt_attributes) <= set(full.alt_attributes)
            and set(self.chooser_vars) <= set(full.chooser_vars)
            and self.intercepts <= full.intercepts
            and remaining_offsets == dict(full.offsets)
            and restricted_nests in (set(), full_nests)
            and self.random.items() <= full.random.items()
            and (
                not self.random
                or (self.correlated <= full.correlated and self.panel == full.panel)
            )
        )
