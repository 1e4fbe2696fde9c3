"""Choice modelling jobs for full catalogues: visited pages and channels, or any offers table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelfit.functions.sql import literal, is_in, quote_identifier
from funnelfit.operators.choice.catalogue import (
    CatalogueModel,
    fit_catalogue,
    item_label_expr,
)
from funnelfit.operators.choice.catalogue_demand import ScoredMarket
from funnelfit.operators.choice.catalogue_scoring import score_catalogue
from funnelfit.operators.paths.sequences import (
    DERIVED_TRAITS,
    PURCHASE,
    DateRange,
    sessions_as_offers,
)
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.staging import materialize
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import WEB_SESSIONS, InputError


def catalogue_study(
    spark: SparkSession,
    sessions: str,
    output: str,
    first_day: datetime.date,
    last_day: datetime.date,
    alternatives: Sequence[str] = ("page", "channel"),
    penalty: float = 1.0,
    kpi: str = PURCHASE,
) -> DataFrame:
    """Fit a logit for which session in a path converts, with a constant per page and channel.

    Other session log columns can also identify alternatives; their values are inferred from the
    data. Writes the tables offers (long-format choices), model (the constants) and report.
    """
    WEB_SESSIONS.read_checked(spark, sessions)
    sessions_df = spark.read.parquet(sessions)
    if missing_cols := set(alternatives) - {*DERIVED_TRAITS, *sessions_df.columns}:
        raise InputError(
            f"{sessions} lacks the columns {', '.join(sorted(missing_cols))}"
        )
    offers = sessions_as_offers(
        sessions_df, DateRange(first_day, last_day), alternatives, kpi
    )
    offers = StoredTable(spark, f"{output}/offers").replace(offers).read()

    model = fit_catalogue(offers, alternatives, penalty)
    fit_metadata = {
        name: getattr(model, name)
        for name in ("penalty", "log_likelihood", "situations")
    }
    items_df = (
        StoredTable(spark, f"{output}/model")
        .replace(model.items, note=fit_metadata)
        .read()
    )
    report_df = items_df.selectExpr(
        "* EXCEPT (constant)",
        "exp(constant) AS odds_factor",
        f"{literal(model.log_likelihood)} AS log_likelihood",
        f"{model.situations}L AS situations",
    )
    return StoredTable(spark, f"{output}/report").replace(report_df).read()


def offer_study(
    spark: SparkSession,
    offers: str,
    output: str,
    alternatives: Sequence[str],
    attributes: Sequence[str] = (),
    penalty: float = 1.0,
    situation: str = "situation_id",
    chosen: str = "chosen",
) -> DataFrame:
    """Fit a logit to an offers table, inferring alternatives from the data, and score each offer.

    Exact duplicate rows are dropped. Writes the tables model, probabilities and report. The report
    has one row per item constant, and one row with a null kind per attribute coefficient.
    """
    offers_df = spark.read.parquet(offers)
    if missing_cols := {*alternatives, *attributes, situation, chosen} - set(
        offers_df.columns
    ):
        raise InputError(
            f"{offers} lacks the columns {', '.join(sorted(missing_cols))}"
        )
    if dict(offers_df.dtypes)[chosen] != "boolean":
        raise InputError(
            f"the column {quote_identifier(chosen)} of {offers} must be boolean"
        )
    offers_df = materialize(offers_df.distinct(), "distinct-offers")

    model = fit_catalogue(
        offers_df, alternatives, penalty, situation, chosen, attributes=attributes
    )
    fit_metadata = {
        name: value for name, value in vars(model).items() if name != "items"
    }
    StoredTable(spark, f"{output}/model").replace(model.items, note=fit_metadata)
    model = load_offer_model(spark, output)
    scored_df = score_catalogue(model, offers_df, alternatives, situation)
    StoredTable(spark, f"{output}/probabilities").replace(scored_df)

    slopes = (
        {
            "term": term,
            "estimate": model.slopes[term],
            "std_error": model.std_errors[term],
        }
        for term in attributes
    )
    slopes = create_result_df(
        spark, slopes, "term string, estimate double, std_error double"
    )
    report_df = (
        model.items.withColumnsRenamed({"item": "term", "constant": "estimate"})
        .unionByName(slopes, allowMissingColumns=True)
        .selectExpr(
            *(
                "kind",
                "term",
                "estimate",
                "std_error",
                "offers",
                "choices",
                "predicted_choices",
            ),
            f"{literal(model.log_likelihood)} AS log_likelihood",
            f"{model.situations}L AS situations",
        )
    )
    return StoredTable(spark, f"{output}/report").replace(report_df).read()


def forecast_demand(
    spark: SparkSession,
    offers: str,
    fitted: str,
    output: str,
    attribute: str = "price",
    withdrawn: Sequence[str] = (),
    situation: str = "situation_id",
) -> DataFrame:
    """Compute each item's demand and elasticities, and its demand after some items are withdrawn.

    Loads the model from ``fitted``, the output directory of an offer study. Withdrawn items are
    specified as column=item. Exact duplicate rows are dropped. Writes the report table.
    """
    if not StoredTable(spark, f"{fitted}/model").version:
        raise InputError(f"{fitted} holds no model")
    model, offers_df = load_offer_model(spark, fitted), spark.read.parquet(offers)
    item_cols = sorted(
        row.kind for row in model.items.select("kind").distinct().collect()
    )
    if missing_cols := {*item_cols, *model.slopes, situation} - set(offers_df.columns):
        raise InputError(
            f"{offers} lacks the columns {', '.join(sorted(missing_cols))}"
        )
    if attribute not in model.slopes:
        raise InputError(f"the model has no slope for {attribute}")
    withdrawn_by_col: dict[str, list[str]] = {}
    for entry in withdrawn:
        item_col, separator, item = entry.partition("=")
        if not separator or item_col not in item_cols:
            raise InputError(
                f"{entry} is not column=item with one of {', '.join(item_cols)}"
            )
        withdrawn_by_col.setdefault(item_col, []).append(item)

    offers_df = remaining_df = materialize(offers_df.distinct(), "distinct-offers")
    for item_col, items in withdrawn_by_col.items():
        remaining_df = remaining_df.where(
            f"NOT ({is_in(item_label_expr(item_col), items)})"
        )
    baseline, scenario = run_concurrently(
        spark,
        *(
            partial(ScoredMarket, model, df, item_cols, situation)
            for df in (offers_df, remaining_df)
        ),
    )
    shifts_df = baseline.shift_to(scenario).drop("demand")
    report_df = baseline.elasticities(attribute).join(shifts_df, ["kind", "item"])
    return StoredTable(spark, f"{output}/report").replace(report_df).read()


def load_offer_model(spark: SparkSession, output: str) -> CatalogueModel:
    """Load the model from an ``offer_study`` output directory, for scoring new offers."""
    model_table = StoredTable(spark, f"{output}/model")
    return CatalogueModel(model_table.read(), **model_table.note)
