"""Convert wide or long tables to choice situations.

Internally, a situation is one row with a column per attribute and alternative. Its size is fixed
by the list of alternatives, so scoring needs no window function and is not affected by key skew.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from funnelfit.functions.sql import (
    all_finite,
    inline_structs,
    column_map,
    case_when,
    literal,
    aliased_columns,
    case_index_of,
    quote_identifier,
    named_struct,
)
from funnelfit.operators.frames import make_unique_name
from funnelfit.plans.skew import KeyOps, apply_by_key, skew_join

_RESERVED_COLUMN_PATTERN = re.compile(
    r"(given_)*(situation_id|person_id|choice_index|status|scorable|alt_index|row_hash"
    r"|offered\d+|x\d+_\d+)",
    re.IGNORECASE,
)


def source_column(name: str) -> str:
    """Return the quoted SQL identifier for a source column, prefixed if its name is reserved."""
    return quote_identifier(_escape_reserved_name(name))


@dataclass(frozen=True)
class ChoiceSets:
    """A DataFrame of choice situations, with SQL expressions for each alternative's values.

    Attributes:
        frame: Contains ``situation_id``, ``choice_index`` (the chosen alternative's index),
            ``status`` (``ok``, or why the situation cannot be fitted) and ``scorable``.
        cells: Maps each attribute to one SQL expression per alternative.
        offered: One SQL predicate per alternative, true if it is available in the situation.
        has_copies: Whether ``frame`` may contain duplicate situations. Deduplication is deferred
            to ``select`` so that filters and column pruning run before the shuffle.
    """

    frame: DataFrame
    alternatives: Sequence[str]
    cells: Mapping[str, Sequence[str]]
    offered: Sequence[str]
    chooser_vars: Sequence[str] = ()
    has_copies: bool = False

    @property
    def complete(self) -> bool:
        """Whether every alternative is known to be available in every situation."""
        return set(self.offered) == {"true"}

    def where(self, condition: str) -> ChoiceSets:
        """Filter situations by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def usable(self) -> ChoiceSets:
        """Return the situations that are valid for model fitting."""
        return self.where("status = 'ok'")

    def scorable(self) -> ChoiceSets:
        """Return the situations with valid offers, whether or not the choice is known."""
        return self.where("scorable")

    def with_columns(self, **columns: str) -> ChoiceSets:
        """Add or replace situation-level columns."""
        return replace(self, frame=self.frame.withColumns(column_map(**columns)))

    def with_cells(self, **cells: Sequence[str]) -> ChoiceSets:
        """Add or replace attributes."""
        return replace(self, cells={**self.cells, **cells})

    def select(self, *columns: str) -> DataFrame:
        """Return one row per situation, with ``situation_id`` and the given SQL expressions."""
        df = self.frame.selectExpr("situation_id", *columns)
        return df.dropDuplicates(["situation_id"]) if self.has_copies else df

    def distinct(self) -> ChoiceSets:
        """Deduplicate by ``situation_id`` instead of deferring to ``select``."""
        if not self.has_copies:
            return self
        return replace(
            self, frame=self.frame.dropDuplicates(["situation_id"]), has_copies=False
        )

    def long(
        self, attributes: Sequence[str] | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot to one row per situation and available ``alt``.

        Each row includes ``chosen``, the attributes and the ``keep`` columns.
        """
        names = list(self.cells if attributes is None else attributes)
        offer_structs = (
            named_struct(
                is_offered=self.offered[j],
                alt=literal(alt),
                chosen=f"choice_index <=> {j}",
                **{name: self.cells[name][j] for name in names},
            )
            for j, alt in enumerate(self.alternatives)
        )
        df = self.distinct().frame.selectExpr(
            "situation_id", inline_structs(offer_structs), *keep
        )
        return df.where("is_offered").drop("is_offered")

    def panel(self) -> DataFrame:
        """Return the ``long`` format with ``person_id`` and each person's situation count."""

        def build_panel(df: DataFrame, person_ops: KeyOps) -> DataFrame:
            df = df.dropDuplicates(["person_id", "situation_id"])
            with_counts_df = person_ops.with_totals(df, person_situations="count(*)")
            return replace(self, frame=with_counts_df, has_copies=False).long(
                keep=["person_id", "person_situations"]
            )

        return apply_by_key(self.frame, "person_id", build_panel)


@dataclass(frozen=True)
class WideLayout:
    """Layout of a table with one row per situation, where every alternative is available.

    Attributes:
        attributes: Maps each attribute to a column name template with an ``{alt}`` placeholder.
            A name without ``{alt}`` refers to a single column shared by all alternatives.
        only_for: Attributes that apply only to the listed alternatives and are 0 for the others.
        negated: Attributes whose sign is flipped, so that a cost gets a positive coefficient.
        has_copies: Whether the table may contain duplicate rows. ``False`` avoids a shuffle.
    """

    situation: str
    choice: str
    alternatives: Sequence[str]
    attributes: Mapping[str, str]
    chooser_vars: Sequence[str] = ()
    person: str | None = None
    only_for: Mapping[str, Sequence[str]] = field(default_factory=dict)
    negated: Sequence[str] = ()
    has_copies: bool = True

    @property
    def columns(self) -> set[str]:
        """The required input columns."""
        attribute_cols = {
            template.format(alt=alt)
            for name, template in self.attributes.items()
            for alt in self.only_for.get(name, self.alternatives)
        }
        return {
            self.situation,
            self.choice,
            self.person,
            *self.chooser_vars,
            *attribute_cols,
        } - {None}

    def _cell(self, attribute: str, alt: str) -> str:
        if alt not in self.only_for.get(attribute, self.alternatives):
            return "0D"
        expr = f"double({source_column(self.attributes[attribute].format(alt=alt))})"
        return f"(0D - {expr})" if attribute in self.negated else expr

    def sets(self, df: DataFrame) -> ChoiceSets:
        """Build choice sets for all situations in a batch or streaming DataFrame.

        The input columns remain accessible through ``source_column``.
        """
        cells = {
            name: [self._cell(name, alt) for alt in self.alternatives]
            for name in self.attributes
        }
        columns = {
            "situation_id": source_column(self.situation),
            "choice_index": case_index_of(
                source_column(self.choice), self.alternatives
            ),
            "scorable": all_finite(
                dict.fromkeys(cell for row in cells.values() for cell in row)
            ),
        }
        rejection_rules = {
            "unknown_choice": f"{columns['choice_index']} IS NULL",
            "bad_attribute": f"NOT {columns['scorable']}",
            "bad_chooser_variable": f"NOT {all_finite(map(source_column, self.chooser_vars))}",
        }
        if self.person:
            columns["person_id"] = source_column(self.person)
            rejection_rules["no_person"] = f"{source_column(self.person)} IS NULL"
        situations_df = _escape_reserved_columns(df).withColumns(
            column_map(**columns, status=case_when(rejection_rules))
        )
        offered = ["true"] * len(self.alternatives)
        return ChoiceSets(
            situations_df,
            self.alternatives,
            cells,
            offered,
            self.chooser_vars,
            self.has_copies,
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows that cannot be fitted, with a ``reason`` column.

        If that column already exists, the new one gets the first unused suffix: ``reason_2``, ...
        """
        invalid_sets = self.sets(df).where("status != 'ok'").distinct()
        return _restore_source_columns(invalid_sets.frame, df, "reason")


@dataclass(frozen=True)
class LongLayout:
    """Layout with one row per offer, so choice sets may vary. Exact duplicates count once."""

    situation: str
    alt: str
    chosen: str
    alternatives: Sequence[str]
    attributes: Sequence[str]
    chooser_vars: Sequence[str] = ()
    person: str | None = None

    @property
    def columns(self) -> set[str]:
        """The required input columns."""
        keys = {self.situation, self.alt, self.chosen, self.person} - {None}
        return {*keys, *self.attributes, *self.chooser_vars}

    def _group(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate by situation.

        ``row_hash`` distinguishes exact duplicates from conflicting rows without an extra shuffle.
        """
        hash_args = ", ".join(
            f"{name}, {name} IS NULL" for name in map(source_column, df.columns)
        )
        offers_df = _escape_reserved_columns(df).withColumns(
            column_map(
                situation_id=source_column(self.situation),
                alt_index=case_index_of(source_column(self.alt), self.alternatives),
                row_hash=f"xxhash64({hash_args})",
            )
        )
        return offers_df.groupBy("situation_id").agg(*aliased_columns(**aggregates))

    def _per_alternative(self, agg_func: str, expr: str) -> list[str]:
        n_alts = len(self.alternatives)
        return [f"{agg_func}(IF(alt_index = {j}, {expr}, NULL))" for j in range(n_alts)]

    def _choice(self, agg_func: str) -> str:
        return f"{agg_func}(IF({source_column(self.chosen)}, alt_index, NULL))"

    def _unsound_offers(self) -> dict[str, str]:
        hashes = zip(
            *(
                self._per_alternative(agg_func, "row_hash")
                for agg_func in ("min", "max")
            )
        )
        return {
            "unknown_alt": "max(alt_index IS NULL)",
            "repeated_alt": " OR ".join(f"{low} < {high}" for low, high in hashes),
            "bad_attribute": f"NOT min({all_finite(map(source_column, self.attributes))})",
        }

    def _status(self) -> str:
        rejection_rules = {
            **self._unsound_offers(),
            "no_choice": f"{self._choice('min')} IS NULL",
            "many_choices": f"{self._choice('min')} < {self._choice('max')}",
            "single_offer": "min(alt_index) = max(alt_index)",
            "bad_chooser_variable": f"NOT {all_finite(map(_unique_value_expr, self.chooser_vars))}",
        }
        return case_when(rejection_rules)

    def sets(self, df: DataFrame) -> ChoiceSets:
        """Build choice sets for all situations in one aggregation with a map-side combine."""
        n_alts = len(self.alternatives)
        cells = {
            name: [f"x{a}_{j}" for j in range(n_alts)]
            for a, name in enumerate(self.attributes)
        }
        offered = [f"offered{j}" for j in range(n_alts)]
        columns = {
            "choice_index": self._choice("min"),
            "status": self._status(),
            "scorable": f"{case_when(self._unsound_offers())} = 'ok'",
            **{
                _escape_reserved_name(name): _unique_value_expr(name)
                for name in self.chooser_vars
            },
        }
        for name, min_hash in zip(offered, self._per_alternative("min", "row_hash")):
            columns[name] = f"{min_hash} IS NOT NULL"
        for name, row in cells.items():
            columns.update(
                zip(row, self._per_alternative("max", f"double({source_column(name)})"))
            )
        if self.person:
            columns["person_id"] = _unique_value_expr(self.person)
        situations_df = self._group(df, **columns)
        return ChoiceSets(
            situations_df, self.alternatives, cells, offered, self.chooser_vars
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Return distinct and chosen row counts, status and a single-person flag per situation."""
        person_check = (
            {"one_person": f"{_unique_value_expr(self.person)} IS NOT NULL"}
            if self.person
            else {}
        )
        return self._group(
            df.distinct(),
            offers="count(*)",
            chosen_rows=f"count_if({source_column(self.chosen)})",
            status=self._status(),
            **person_check,
        )

    def rejected(
        self, df: DataFrame, validation_df: DataFrame, status_col: str = "status"
    ) -> DataFrame:
        """Return all rows of the situations that failed ``validate``, with their status.

        The status is stored in ``status_col``, with a numeric suffix if that column already exists.
        """
        invalid_df = validation_df.where("status != 'ok'").select(
            "situation_id", "status"
        )
        keyed_df = _escape_reserved_columns(df).withColumns(
            column_map(situation_id=source_column(self.situation))
        )
        return _restore_source_columns(
            skew_join(keyed_df, invalid_df, "situation_id", "inner"), df, status_col
        )


def _escape_reserved_name(name: str) -> str:
    return f"given_{name}" if _RESERVED_COLUMN_PATTERN.fullmatch(name) else name


def _escape_reserved_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_escape_reserved_name, df.columns))


def _restore_source_columns(
    df: DataFrame, source_df: DataFrame, status_col: str
) -> DataFrame:
    """Select the source columns under their original names, plus a uniquely named status column."""
    selected_df = df.selectExpr(*map(source_column, source_df.columns), "status")
    return selected_df.toDF(
        *source_df.columns, make_unique_name(status_col, source_df.columns)
    )


def _unique_value_expr(column: str) -> str:
    """Return SQL for a group's single distinct value, or null if values differ or any is null."""
    name = source_column(column)
    return (
        f"IF(min({name}) = max({name}) AND NOT max({name} IS NULL), min({name}), NULL)"
    )
