"""Convert choice situations from Arrow batches to NumPy arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.operators.choice.model import CaseSummary
from funnelfit.operators.choice.sets import ChoiceSets, source_column
from funnelfit.operators.choice.spec import INTERCEPT, ChoiceSpec


class Block(TypedDict):
    """A batch of choice situations as arrays, with situations along the last axis.

    Only utility differences matter, so attributes are stored as differences (``gaps``) from the
    chosen alternative's values (``levels``). This preserves precision when all costs in a situation
    are very large.
    """

    choice: np.ndarray
    offered: np.ndarray
    gaps: dict[str, np.ndarray]
    levels: dict[str, np.ndarray]
    chooser_vars: dict[str, np.ndarray]
    census: np.ndarray


@dataclass(frozen=True)
class BlockFormat:
    """The input schema of a Spark task and its conversion to a ``Block``."""

    alternatives: tuple[str, ...]
    attributes: tuple[str, ...]
    chooser_vars: tuple[str, ...]
    complete: bool

    @staticmethod
    def serving(choice_sets: ChoiceSets, specs: Sequence[ChoiceSpec]) -> BlockFormat:
        """Build a format containing only the variables that ``specs`` use."""
        if any(spec.alternatives != tuple(choice_sets.alternatives) for spec in specs):
            raise ValueError("a model must list the alternatives as its choice sets do")
        attributes = {name for spec in specs for name in spec.all_attributes}
        chooser_vars = {name for spec in specs for name in spec.chooser_vars}
        if missing := (attributes - set(choice_sets.cells)) | (
            chooser_vars - set(choice_sets.chooser_vars)
        ):
            raise ValueError(f"the choice sets lack {', '.join(sorted(missing))}")
        required_vars = tuple(sorted(attributes)), tuple(sorted(chooser_vars))
        return BlockFormat(
            tuple(choice_sets.alternatives), *required_vars, choice_sets.complete
        )

    def require(self, specs: Iterable[ChoiceSpec]) -> None:
        """Raise ``ValueError`` if any spec needs a variable that is missing from this format."""
        required_vars = {
            name
            for spec in specs
            for name in (*spec.all_attributes, *spec.chooser_vars)
        }
        if missing := required_vars - {*self.attributes, *self.chooser_vars}:
            raise ValueError(
                f"the cases were cached without {', '.join(sorted(missing))}"
            )

    def rows(self, choice_sets: ChoiceSets, *extra_exprs: str) -> DataFrame:
        """Select one row per situation with the columns ``pack`` reads, plus ``extra_exprs``."""
        checksum_cols = [
            "situation_id",
            "choice_index",
            *map(source_column, choice_sets.chooser_vars),
        ]
        checksum_cols += [
            expr for exprs in choice_sets.cells.values() for expr in exprs
        ]
        checksum_cols += (
            ["person_id"] if "person_id" in choice_sets.frame.columns else []
        )
        columns = {"checksum": f"xxhash64({', '.join(checksum_cols)})"}
        if not self.complete:
            columns |= {
                f"is_offered{j}": expr for j, expr in enumerate(choice_sets.offered)
            }
        for i, name in enumerate(self.attributes):
            for j, expr in enumerate(choice_sets.cells[name]):
                columns[f"attribute{i}_{j}"] = f"coalesce({expr}, 0D)"
        for i, name in enumerate(self.chooser_vars):
            columns[f"chooser{i}"] = f"double({source_column(name)})"
        select_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
        df = choice_sets.frame.selectExpr(
            "situation_id", "choice_index", *select_exprs, *extra_exprs
        )
        return df.distinct() if choice_sets.has_copies else df

    def pack(self, batch: pa.RecordBatch) -> Block:
        """Convert an Arrow batch of the columns selected by ``rows`` to a ``Block``."""

        def read_column(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        def stack_alternatives(prefix: str) -> np.ndarray:
            return np.stack(
                [read_column(f"{prefix}{j}") for j in range(len(self.alternatives))]
            )

        choice = read_column("choice_index")
        all_offered = np.ones((len(self.alternatives), len(choice)), dtype=bool)
        offered = all_offered if self.complete else stack_alternatives("is_offered")
        diffs, chosen_values = {}, {}
        for i, name in enumerate(self.attributes):
            values = stack_alternatives(f"attribute{i}_")
            chosen_values[name] = values[choice, np.arange(len(choice))]
            diffs[name] = (values - chosen_values[name]) * offered
        # Store the checksum as individual bits so that sums across blocks stay exact as doubles.
        checksum = np.bitwise_xor.reduce(read_column("checksum"), keepdims=True)
        summary_stats = [
            np.bincount(choice, minlength=len(self.alternatives)),
            [np.count_nonzero(~offered)],
            np.unpackbits(checksum.view(np.uint8)),
        ]
        return {
            "choice": choice,
            "offered": offered,
            "gaps": diffs,
            "levels": chosen_values,
            "chooser_vars": {
                name: read_column(f"chooser{i}")
                for i, name in enumerate(self.chooser_vars)
            },
            "census": np.concatenate(summary_stats).astype(float),
        }

    def census(self, totals: np.ndarray) -> CaseSummary:
        """Decode the sum of the blocks' ``census`` vectors into a ``CaseSummary``."""
        counts = totals.astype(np.int64)
        choice_counts, (n_unavailable, *bit_counts) = np.split(
            counts, [len(self.alternatives)]
        )
        checksum = np.packbits(np.array(bit_counts) & 1).tobytes().hex()
        return CaseSummary(
            dict(zip(self.alternatives, choice_counts.tolist())),
            not n_unavailable,
            checksum,
        )


def design(spec: ChoiceSpec, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Build the design matrix and offset for a block.

    Each alternative's utility relative to the chosen one is ``terms @ design + offset``. The design
    matrix has axes (term, alternative, situation). The offset is negative infinity for unavailable
    alternatives.
    """
    offered = block["offered"]
    design_matrix = np.empty((len(spec.utility_terms), *offered.shape))
    for k, name in enumerate(spec.attributes):
        design_matrix[k] = block["gaps"][name]
    for k, (alt, variable) in enumerate(spec.own_terms.values(), len(spec.attributes)):
        alt_index = spec.alternatives.index(alt)
        one_hot = np.eye(len(offered))[alt_index]
        np.subtract(one_hot[:, None], one_hot[block["choice"]], out=design_matrix[k])
        if variable in spec.alt_attributes:
            design_matrix[k] *= (
                block["levels"][variable] + block["gaps"][variable][alt_index]
            )
        elif variable != INTERCEPT:
            design_matrix[k] *= block["chooser_vars"][variable]
    offset = np.where(offered, 0.0, -np.inf)
    for name, coefficient in spec.offsets.items():
        offset += coefficient * block["gaps"][name]
    return design_matrix, offset
