"""Table layouts and model specifications for the choice datasets used by the jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from funnelfit.functions.sql import column_map, is_in, recode
from funnelfit.operators.choice.sets import LongLayout, WideLayout
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.operators.frames import move_to_front, rename_by_pattern

# Heating: households choosing a heating system.

# Descriptive names for the system codes and the cost column prefixes.
SYSTEM_NAMES = {
    "gc": "gas central",
    "gr": "gas room",
    "ec": "electric central",
    "er": "electric room",
    "hp": "heat pump",
}
COST_NAMES = {"^ic_": "install_cost_", "^oc_": "operating_cost_"}

HEATING = WideLayout(
    situation="idcase",
    choice="depvar",
    alternatives=("ec", "er", "gc", "gr", "hp"),
    attributes={"install_cost": "ic_{alt}", "operating_cost": "oc_{alt}"},
    chooser_vars=("income",),
)
_HEATING_COSTS = ChoiceSpec(HEATING.alternatives, tuple(HEATING.attributes), base="hp")
HEATING_MODELS = {
    "costs": _HEATING_COSTS,
    "intercepts": replace(_HEATING_COSTS, intercepts=True),
    "income": replace(_HEATING_COSTS, intercepts=True, chooser_vars=("income",)),
}
_GAS_CENTRAL_BASE_SPEC = replace(HEATING_MODELS["income"], base="gc")
CENTRAL_OR_ROOM_MODELS = {
    "restricted": _GAS_CENTRAL_BASE_SPEC,
    "full": replace(
        _GAS_CENTRAL_BASE_SPEC,
        nests={"central": ("ec", "gc", "hp"), "room": ("er", "gr")},
        shared_dissimilarity=True,
    ),
}


def clean_heating_choices(households_df: DataFrame) -> DataFrame:
    """Deduplicate the heating table, label the chosen system and expand the cost column names.

    Unknown system codes default to the heat pump label; ``known_code`` distinguishes those rows.
    """
    label_columns = column_map(
        expanded_dv=recode("depvar", SYSTEM_NAMES, default=SYSTEM_NAMES["hp"]),
        known_code=is_in("depvar", SYSTEM_NAMES),
    )
    labelled_df = households_df.dropDuplicates(["idcase"]).withColumns(label_columns)
    return move_to_front(
        rename_by_pattern(labelled_df, COST_NAMES), "idcase", "depvar", *label_columns
    )


# Cooling: households choosing heating with or without cooling.

COOLING_NESTS = {"cooling": ("ecc", "erc", "gcc", "hpc"), "noncool": ("ec", "er", "gc")}
GAS_NESTS = {"gas": ("gc", "gcc"), "nongas": ("ec", "ecc", "er", "erc", "hpc")}

COOLING = WideLayout(
    situation="idcase",
    choice="depvar",
    alternatives=("ec", "ecc", "er", "erc", "gc", "gcc", "hpc"),
    attributes={"ich": "ich_{alt}", "och": "och_{alt}", "icca": "icca", "occa": "occa"},
    only_for={"icca": COOLING_NESTS["cooling"], "occa": COOLING_NESTS["cooling"]},
    has_copies=False,
)
_COOLING_FLAT = ChoiceSpec(
    COOLING.alternatives, tuple(COOLING.attributes), intercepts=True
)
COOLING_MODELS = {
    "flat": _COOLING_FLAT,
    "nested": replace(_COOLING_FLAT, nests=COOLING_NESTS),
    "gas": replace(_COOLING_FLAT, nests=GAS_NESTS, shared_dissimilarity=True),
}

# Rail: panel data of repeated choices between two train trips.

_TRIP_ATTRIBUTES = ("price", "time", "change", "comfort")
RAIL = WideLayout(
    situation="choiceid",
    choice="choice",
    alternatives=("A", "B"),
    attributes={name: f"{name}_{{alt}}" for name in _TRIP_ATTRIBUTES},
    person="id",
    negated=_TRIP_ATTRIBUTES,
)
_RAIL_FIXED = ChoiceSpec(RAIL.alternatives, _TRIP_ATTRIBUTES, intercepts=True)
RAIL_MODELS = {
    "fixed": _RAIL_FIXED,
    "mixed": replace(
        _RAIL_FIXED,
        random={"time": "normal", "change": "normal", "comfort": "lognormal"},
        correlated=True,
        panel=True,
    ),
}

# Travel: trip searches, each with its own choice set of travel modes.

TRAVEL = LongLayout(
    situation="situation_id",
    alt="alt",
    chosen="chosen",
    alternatives=("air", "car", "coach", "rail", "taxi"),
    attributes=("price", "duration", "transfers"),
    person="person_id",
)
_TRAVEL_INTERCEPTS = ChoiceSpec(TRAVEL.alternatives, TRAVEL.attributes, intercepts=True)
TRAVEL_MODELS = {
    "attributes": replace(_TRAVEL_INTERCEPTS, intercepts=False),
    "intercepts": _TRAVEL_INTERCEPTS,
    "nested": replace(
        _TRAVEL_INTERCEPTS,
        nests={
            "private": ("car", "taxi"),
            "public": ("coach", "rail"),
            "air": ("air",),
        },
    ),
    "mixed": replace(
        _TRAVEL_INTERCEPTS, random={"duration": "normal", "transfers": "normal"}
    ),
}
_RAIL_BASE_SPEC = replace(_TRAVEL_INTERCEPTS, base="rail")
DURATION_BY_MODE_MODELS = {
    "restricted": _RAIL_BASE_SPEC,
    "full": replace(
        _RAIL_BASE_SPEC, attributes=("price", "transfers"), alt_attributes=("duration",)
    ),
}
