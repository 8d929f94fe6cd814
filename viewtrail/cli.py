"""CLI that exposes each job's paths as positional arguments and keyword parameters as options."""

import argparse
import dataclasses
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from viewtrail.affinity.generating import run_history_generation
from viewtrail.affinity.sampling import run_sampling
from viewtrail.audience.breakdowns import run_cube_build
from viewtrail.cleaning.users import run_user_cleaning, run_user_quarantine
from viewtrail.cleaning.videos import run_video_cleaning, run_video_quarantine
from viewtrail.cleaning.views import run_history_load
from viewtrail.dimensions.categories import run_category_build
from viewtrail.dimensions.interests import run_interest_draw
from viewtrail.dimensions.quotas import run_quota_build, run_quota_draw
from viewtrail.estimates.sketches import run_reach_build
from viewtrail.plans.end_to_end import run_end_to_end
from viewtrail.plans.named import run_query
from viewtrail.plans.refresh import run_delivery_refresh
from viewtrail.plans.seeding import run_seeded_experiment
from viewtrail.plans.stages import StageFailed
from viewtrail.reports.publishing import run_reports
from viewtrail.session import build_session
from viewtrail.streaming import activity, counting, intake, monitoring
from viewtrail.upkeep import backfill, daily, derived, upserts
from viewtrail.watchmodel import jobs as model

JOBS: dict[str, Callable] = {
    "run": run_end_to_end,
    "refresh": run_delivery_refresh,
    "seed-experiment": run_seeded_experiment,
    "query": run_query,
    "clean-users": run_user_cleaning,
    "clean-videos": run_video_cleaning,
    "quarantine-users": run_user_quarantine,
    "quarantine-videos": run_video_quarantine,
    "load-history": run_history_load,
    "build-categories": run_category_build,
    "build-quotas": run_quota_build,
    "draw-quotas": run_quota_draw,
    "draw-interests": run_interest_draw,
    "sample": run_sampling,
    "generate-history": run_history_generation,
    "report": run_reports,
    "predict": model.run_prediction,
    "predict-and-judge": model.run_judged_prediction,
    "evaluate": model.run_evaluation,
    "evaluate-saved": model.run_saved_evaluation,
    "experiment": model.run_experiment,
    "train": model.run_training,
    "score-new-videos": model.run_new_video_scoring,
    "build-priors": model.run_prior_build,
    "build-conditionals": model.run_conditional_build,
    "upsert-users": upserts.run_user_upsert,
    "upsert-videos": upserts.run_video_upsert,
    "backfill": backfill.run_backfill,
    "update-daily-views": daily.run_daily_update,
    "enrich": derived.run_enrichment,
    "build-pairs": derived.run_pair_build,
    "build-cube": run_cube_build,
    "build-reach": run_reach_build,
    "stream-users": intake.run_user_stream,
    "stream-videos": intake.run_video_stream,
    "stream-views": intake.run_view_stream,
    "stream-daily": activity.run_daily_stream,
    "stream-charts": activity.run_chart_stream,
    "stream-streaks": activity.run_streak_stream,
    "stream-counts": counting.run_count_stream,
    "stream-recall": monitoring.run_recall_stream,
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "viewtrail"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print the result's start"
        )
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "viewtrail",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[args["job"]]
    try:
        result = job(
            build_session(f"{program} {args['job']}"), **_bind_arguments(job, args)
        )
    except StageFailed as exc:
        sys.exit(str(exc))
    if args["show"] and result is not None:
        result.show(args["show"], truncate=False)


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add CLI arguments for ``target``, expanding dataclass parameters into per-field options."""
    for parameter in _get_cli_parameters(target):
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if dataclasses.is_dataclass(arg_type):
            _add_arguments(parser, arg_type)
        elif default is parameter.empty:
            parser.add_argument(parameter.name)
        elif arg_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            nargs = "*" if typing.get_origin(parameter.annotation) is Sequence else None
            help_text = "default: %(default)s"
            parser.add_argument(
                option, type=arg_type, nargs=nargs, default=default, help=help_text
            )


def _bind_arguments(target: Callable, args: dict) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_bind_arguments(parameter.annotation, args))
        return args[parameter.name]

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }
