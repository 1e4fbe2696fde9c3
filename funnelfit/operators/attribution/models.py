"""Declarative attribution model definitions, evaluated by a shared pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from funnelfit.functions.sql import count_true

# The stages of a journey. Touch and purchase are a user's first and last session.
MILESTONES = ("touch", "lead", "opportunity", "purchase")

# Channels that keep their own column or model term when the rest are grouped together.
MAIN_CHANNELS = ("Affiliate", "Direct", "Email", "Organic", "SEM", "SEO", "Social")


@dataclass(frozen=True)
class AttributionModel:
    """An attribution model defined by its milestones, per-milestone weight and session cutoffs.

    A session is included if it occurs at or before any of the ``cutoffs`` milestones. Without
    cutoffs, all sessions are included.
    """

    label: str
    milestones: tuple[str, ...] = ()
    weight: float = 0.0
    cutoffs: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown := {*self.milestones, *self.cutoffs} - set(MILESTONES):
            raise ValueError(f"unknown milestones: {', '.join(sorted(unknown))}")
        if not 0 <= self.weight * len(self.milestones) <= 1:
            raise ValueError("the milestones' weights must total between 0 and 1")

    def counts_session(self) -> str:
        """Return a SQL predicate for the sessions that this model includes."""
        return (
            " OR ".join(f"ts <= {milestone}_at" for milestone in self.cutoffs) or "true"
        )

    def milestones_on(self, channel_expr: str) -> str:
        """Return a SQL expression counting a user's milestones on the given channel."""
        return count_true(
            f"{milestone}_channel = {channel_expr}" for milestone in self.milestones
        )

    def milestones_reached(self) -> str:
        """Return a SQL expression counting a user's milestones with a non-null channel."""
        return count_true(
            f"{milestone}_channel IS NOT NULL" for milestone in self.milestones
        )


# The standard models with their conventional per-milestone weights.
LINEAR = AttributionModel("Linear")
FULL_PATH = AttributionModel("Full Path", MILESTONES, 0.225)
W_SHAPED = AttributionModel(
    "Wmod", ("touch", "lead", "opportunity"), 0.30, ("lead", "opportunity")
)
U_SHAPED = AttributionModel("Umod", ("touch", "lead"), 0.40, ("lead",))

POSITIONAL_MODELS = (FULL_PATH, W_SHAPED, U_SHAPED)
STANDARD_MODELS = (LINEAR, *POSITIONAL_MODELS)
