"""Queries that reshape, validate and summarise the choice tables before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.functions.sql import literal
from funnelfit.jobs.loads import validate_offers
from funnelfit.operators.choice import shares
from funnelfit.operators.choice.sets import ChoiceSets
from funnelfit.operators.frames import move_to_front
from funnelfit.plans.staging import new_staging_path
from funnelfit.sources.tables import (
    COOLING_CHOICES,
    HEATING_CHOICES,
    RAIL_CHOICES,
    TRIP_OFFERS,
)
from funnelfit.studies import (
    COOLING,
    COOLING_NESTS,
    HEATING,
    RAIL,
    TRAVEL,
    clean_heating_choices,
)


def load_heating_sets(spark: SparkSession, data_dir: str) -> ChoiceSets:
    """Load ``heating_choices`` as choice sets."""
    return HEATING.sets(HEATING_CHOICES.load(spark, data_dir))


def load_cooling_sets(spark: SparkSession, data_dir: str) -> ChoiceSets:
    """Load ``cooling_choices`` as choice sets."""
    return COOLING.sets(COOLING_CHOICES.load(spark, data_dir))


def load_rail_sets(spark: SparkSession, data_dir: str) -> ChoiceSets:
    """Load ``rail_choices`` as choice sets."""
    return RAIL.sets(RAIL_CHOICES.load(spark, data_dir))


def load_travel_sets(spark: SparkSession, data_dir: str) -> ChoiceSets:
    """Load ``trip_offers`` as choice sets."""
    return TRAVEL.sets(TRIP_OFFERS.load(spark, data_dir))


def tidy_heating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heating table with the chosen system decoded and descriptive cost column names."""
    return clean_heating_choices(HEATING_CHOICES.load(spark, data_dir))


def choice_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per household and heating system, with ``chosen`` and ``usable`` flags."""
    choice_sets = load_heating_sets(spark, data_dir).with_columns(
        usable="status = 'ok'"
    )
    return choice_sets.long(keep=["income", "usable"])


def mask_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per household and system, with cooling costs of 0 for non-cooling systems."""
    cooling_flags = [
        literal(alt in COOLING_NESTS["cooling"]) for alt in COOLING.alternatives
    ]
    choice_sets = load_cooling_sets(spark, data_dir).with_cells(cooling=cooling_flags)
    return choice_sets.long(["cooling", *COOLING.attributes])


def choice_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rail choices as a long-format panel with negated attributes."""
    panel_df = load_rail_sets(spark, data_dir).usable().panel()
    return move_to_front(panel_df, "situation_id", "alt", "person_id")


def validate_choice_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each travel search's validation status and quarantine the rows of invalid searches."""
    return validate_offers(
        spark, TRIP_OFFERS.path_in(data_dir), new_staging_path(spark, "offers")
    )


def alternative_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer and booking frequencies and mean attribute values for each travel mode."""
    means_df = shares.alternative_means(load_travel_sets(spark, data_dir))
    return means_df.drop("mean_chosen_duration", "mean_chosen_transfers")
