"""Command-line interface: one subcommand per job, with options derived from its signature."""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelfit.jobs import (
    attribution,
    catalogue,
    choice,
    described,
    loads,
    merges,
    refresh,
    segments,
    survey,
    survival,
)
from funnelfit.operators.choice.search import FitError
from funnelfit.session import build_session
from funnelfit.sources.models import ModelStore
from funnelfit.sources.tables import InputError
from funnelfit.streaming import sessions, shares
from funnelfit.streaming.runner import StreamOptions


def _monitor_saved_model(
    spark: SparkSession,
    choices: str,
    models: str,
    model: str,
    output: str,
    pace: StreamOptions,
) -> StreamingQuery:
    """Stream weekly observed heating shares and a saved model's predictions to weekly_shares."""
    if not (saved_model := ModelStore(spark, models).load(model)):
        raise InputError(f"{models} holds no model named {model}")
    return shares.start_weekly_shares_stream(spark, choices, saved_model, output, pace)


COMMANDS = {
    "attribution": attribution.report_attribution,
    "path-rates": attribution.report_path_rates,
    "path-credit": attribution.report_path_credit,
    "time-to-conversion": survival.survival_study,
    "refresh-attribution": refresh.refresh_report,
    "load-feed": loads.load_feed,
    "load-uploads": loads.load_uploads,
    "validate-offers": loads.validate_offers,
    "merge-feed": merges.merge_feed,
    "merge-updates": merges.merge_updates,
    "heating-study": choice.heating_study,
    "cooling-study": choice.cooling_study,
    "rail-study": choice.rail_study,
    "segment-study": segments.segment_study,
    "catalogue-study": catalogue.catalogue_study,
    "offer-study": catalogue.offer_study,
    "demand-outlook": catalogue.forecast_demand,
    "study": described.run_configured_study,
    "refresh-survey": survey.refresh_survey,
    "score-households": choice.score_households,
    "stream-session-log": sessions.start_session_log_stream,
    "stream-daily-sessions": sessions.start_daily_sessions_stream,
    "stream-linear-attribution": sessions.start_linear_attribution_stream,
    "stream-user-milestones": sessions.start_user_milestones_stream,
    "stream-weekly-shares": _monitor_saved_model,
}

_OPTIONS = {
    "sessions": {"help": "Parquet session log"},
    "funnel": {"help": "Parquet table of users' leads and opportunities"},
    "feed": {"help": "Parquet feed of new and corrected sessions"},
    "updates": {"help": "Parquet reports of leads and opportunities"},
    "uploads": {"help": "Parquet table of uploaded lines"},
    "offers": {"help": "Parquet table with one row per offer"},
    "choices": {"help": "Parquet table of choice situations"},
    "study": {"help": "JSON file that describes the table's layout and the models"},
    "output": {"help": "folder for the job's tables, models and checkpoints"},
    "models": {"help": "the models folder of a study"},
    "model": {"help": "name of the saved model"},
    "mode": {
        "choices": ["residual", "weighted"],
        "help": "how milestones affect credit",
    },
    "first_day": {"type": datetime.date.fromisoformat, "help": "YYYY-MM-DD"},
    "last_day": {"type": datetime.date.fromisoformat, "help": "YYYY-MM-DD, included"},
    "kpis": {"nargs": "+", "help": "conversions to cut paths at, read from kpi_<name>"},
    "channels": {
        "nargs": "+",
        "help": "channels to credit by name; the others are pooled",
    },
    "kpi": {"help": "the conversion to cut paths at, read from kpi_<name>"},
    "base": {"help": "the channel that the others are compared with"},
    "alternatives": {
        "nargs": "+",
        "help": "page, channel or columns that name an alternative",
    },
    "attributes": {
        "nargs": "*",
        "help": "numeric columns that each get a slope, such as price",
    },
    "situation": {"help": "the column that says which offers compete"},
    "chosen": {"help": "the boolean column that marks the chosen offer"},
    "fitted": {"help": "the output folder of an offer study"},
    "attribute": {"help": "the attribute that elasticities refer to"},
    "withdrawn": {
        "nargs": "*",
        "help": "items to take off the market, each as column=item",
    },
    "segments": {"nargs": "+", "type": int, "help": "numbers of segments to try"},
    "penalty": {
        "type": float,
        "help": "weight of half the sum of the squared coefficients",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "limit the size of a batch"},
    "partitions": {
        "type": int,
        "help": "partitions of the state, fixed at the first start",
    },
}


def _iter_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "pace":
            yield from _iter_job_parameters(StreamOptions)
        elif name != "spark":
            yield parameter


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelfit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _iter_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 1 if its input is invalid or its model cannot be fitted."""
    job_args = vars(_build_parser().parse_args(argv))
    job = COMMANDS[job_args.pop("command")]
    if "interval" in job_args:
        job_args["pace"] = StreamOptions(
            *(
                job_args.pop(option.name)
                for option in _iter_job_parameters(StreamOptions)
            )
        )
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **job_args)
    except (InputError, FitError) as error:
        print(f"funnelfit: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=40)
    return 0
