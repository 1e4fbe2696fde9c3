"""Parse, validate and deduplicate uploaded CSV lines of trip choices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelfit.functions.parsing import parse_key, parse_number
from funnelfit.functions.sql import column_map, case_when, aliased_columns, is_in
from funnelfit.sources.tables import RAIL_CHOICES

_PARSERS = {"bigint": parse_key, "double": parse_number, "string": "trim({})".format}


def parse_lines(uploads_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns, with its first validation error, if any, in ``problem``.

    An unparseable attribute becomes null and does not cause the line to be rejected.
    """
    field_exprs = {
        name: _PARSERS[data_type](f"get(fields, {index})")
        for index, (name, data_type) in enumerate(RAIL_CHOICES.columns.items())
    }
    rejection_rules = {
        "blank": "raw_line IS NULL OR trim(raw_line) = ''",
        "header": "trim(fields[0]) = 'choiceid'",
        "bad_shape": f"size(fields) != {len(field_exprs)}",
        "bad_key": "choiceid IS NULL OR id IS NULL",
        "bad_choice": f"NOT {is_in('choice', ['A', 'B'])}",
    }
    return (
        uploads_df.selectExpr("line_id", "raw_line", "split(raw_line, ',') AS fields")
        .withColumns(column_map(**field_exprs))
        .withColumns(column_map(problem=case_when(rejection_rules, default=None)))
        .drop("fields")
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the first valid line for each ``choiceid``, as ``line_id`` and the typed columns."""
    first_line_expr = f"min(struct(line_id, {', '.join(RAIL_CHOICES.columns)}))"
    valid_df = parsed_df.where("problem IS NULL")
    return (
        valid_df.groupBy("choiceid")
        .agg(*aliased_columns(line=first_line_expr))
        .select("line.*")
    )


def rejected_lines(parsed_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and status; valid duplicates get ``repeat``."""
    return parsed_df.join(
        accepted_df.select("line_id"), "line_id", "left_anti"
    ).selectExpr("line_id", "raw_line", "coalesce(problem, 'repeat') AS status")
