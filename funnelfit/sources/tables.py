"""Input table definitions, schemas and readers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class InputError(ValueError):
    """Raised when an input table is missing a column or has a null in a non-nullable column."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table with its column types and required (non-nullable) columns."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a directory of input tables."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory with the declared schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Like ``read``, but raise ``InputError`` on a missing column or a null in a required one.

        The null check uses Parquet's null-count statistics, so a valid table needs no full scan.
        """
        actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
        if missing_columns := [
            name for name in self.columns if name not in actual_columns
        ]:
            raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")
        df = self.read(spark, path)
        any_null = " OR ".join(f"{name} IS NULL" for name in self.required)
        if invalid_row := df.where(any_null).selectExpr(*self.required).first():
            null_columns = [name for name in self.required if invalid_row[name] is None]
            raise InputError(f"{path} has a null in {', '.join(null_columns)}")
        return df

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet file, or the files that arrive in a directory, as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


WEB_SESSIONS = InputTable(
    "web_sessions",
    {
        "session_id": "string",
        "id": "bigint",
        "current_session_channel": "string",
        "session_timestamp": "timestamp_ntz",
        "kpi_signup": "int",
        "kpi_purchase": "int",
        "landing_page": "string",
        "loaded_at": "timestamp_ntz",
    },
    required=("id", "session_id", "session_timestamp"),
)

USER_FUNNEL = InputTable(
    "user_funnel",
    {
        "id": "bigint",
        "first_lead_channel": "string",
        "first_opportunity_channel": "string",
        "lead_recorded_at": "timestamp_ntz",
        "opportunity_recorded_at": "timestamp_ntz",
    },
    required=("id",),
)

SESSION_FEED = InputTable(
    "session_feed",
    {
        "feed_id": "bigint",
        "session_no": "string",
        "id": "bigint",
        "channel": "string",
        "session_time": "string",
        "kpi_signup": "int",
        "kpi_purchase": "int",
        "landing_page": "string",
        "received_at": "timestamp_ntz",
    },
    required=("feed_id", "received_at"),
)

FUNNEL_UPDATES = InputTable(
    "funnel_updates",
    {
        "update_id": "bigint",
        "id": "bigint",
        "lead_channel": "string",
        "opportunity_channel": "string",
        "recorded_at": "timestamp_ntz",
    },
    required=("update_id", "recorded_at"),
)

HEATING_CHOICES = InputTable(
    "heating_choices",
    {
        "idcase": "bigint",
        "depvar": "string",
        **_double_columns("ic_gc", "ic_gr", "ic_ec", "ic_er", "ic_hp"),
        **_double_columns("oc_gc", "oc_gr", "oc_ec", "oc_er", "oc_hp"),
        "income": "double",
        "district": "string",
        "surveyed_at": "timestamp_ntz",
    },
    required=("idcase",),
)

COOLING_CHOICES = InputTable(
    "cooling_choices",
    {
        "idcase": "bigint",
        "depvar": "string",
        **_double_columns(
            "ich_gcc", "ich_ecc", "ich_erc", "ich_hpc", "ich_gc", "ich_ec", "ich_er"
        ),
        "icca": "double",
        **_double_columns(
            "och_gcc", "och_ecc", "och_erc", "och_hpc", "och_gc", "och_ec", "och_er"
        ),
        "occa": "double",
    },
    required=("idcase",),
)

RAIL_CHOICES = InputTable(
    "rail_choices",
    {
        "choiceid": "bigint",
        "id": "bigint",
        "choice": "string",
        **_double_columns("price_a", "time_a", "change_a", "comfort_a"),
        **_double_columns("price_b", "time_b", "change_b", "comfort_b"),
    },
    required=("choiceid",),
)

RAIL_UPLOADS = InputTable(
    "rail_uploads", {"line_id": "bigint", "raw_line": "string"}, required=("line_id",)
)

TRIP_OFFERS = InputTable(
    "trip_offers",
    {
        "situation_id": "bigint",
        "person_id": "bigint",
        "alt": "string",
        "chosen": "boolean",
        **_double_columns("price", "duration", "transfers"),
    },
    required=("situation_id",),
)

COST_SCENARIOS = InputTable(
    "cost_scenarios",
    {
        "scenario_id": "bigint",
        "alt": "string",
        **_double_columns("install_factor", "operating_factor"),
    },
    required=("scenario_id",),
)

INPUT_TABLES = (
    WEB_SESSIONS,
    USER_FUNNEL,
    SESSION_FEED,
    FUNNEL_UPDATES,
    HEATING_CHOICES,
    COOLING_CHOICES,
    RAIL_CHOICES,
    RAIL_UPLOADS,
    TRIP_OFFERS,
    COST_SCENARIOS,
)
