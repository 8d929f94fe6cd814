"""End-to-end pipeline in one base directory: clean, sample, build history, report, train, evaluate."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from viewtrail.affinity.generating import run_history_generation
from viewtrail.affinity.rule import LONG_BUCKETS
from viewtrail.affinity.sampling import SAMPLE_FRACTION
from viewtrail.cleaning.users import (
    CLEAN_USER_SCHEMA,
    USER_URL_PREFIX,
    run_user_cleaning,
)
from viewtrail.cleaning.videos import VIDEO_URL_PREFIX, run_video_cleaning
from viewtrail.operators.stacking import union_by_name, sum_by
from viewtrail.plans.stages import StageTracker, Stage
from viewtrail.reports.publishing import REPORTS, run_reports
from viewtrail.schemas import USER, VIDEO, VIEW
from viewtrail.session import run_concurrently
from viewtrail.sources.experiment import Experiment
from viewtrail.sources.files import join_path, exists
from viewtrail.sources.formats import read_csv
from viewtrail.watchmodel import jobs
from viewtrail.watchmodel.predicting import read_predictions
from viewtrail.watchmodel.settings import TrainingConfig


def run_end_to_end(
    spark: SparkSession,
    base_dir: str,
    *,
    input_dir: str | None = None,
    user_fraction: float = SAMPLE_FRACTION,
    video_fraction: float = SAMPLE_FRACTION,
    long_buckets: Sequence[str] = LONG_BUCKETS,
    keep_fraction: float = 1.0,
    smoothing: float = 1.0,
    normalized: bool = False,
    watched_scope: str = "all",
    experiment: str = jobs.DEFAULT_EXPERIMENT,
    user_url_mark: str = USER_URL_PREFIX,
    video_url_mark: str = VIDEO_URL_PREFIX,
    only: str | None = None,
) -> DataFrame | None:
    """Run all incomplete stages and write ``result.txt`` to the base directory.

    The input directory (``<base_dir>/raw`` by default) contains ``raw_user_lines``,
    ``raw_videos``, ``user_quotas`` and ``categories``. Returns the ``row_count`` read back from
    each ``output``. If ``only`` is set, reruns just that stage and returns ``None``.
    """
    model_params = {
        "keep_fraction": keep_fraction,
        "smoothing": smoothing,
        "normalized": normalized,
        "watched_scope": watched_scope,
    }
    predictions_dir = jobs.prediction_folder(
        base_dir, experiment, TrainingConfig(**model_params)
    )
    paths = _RunPaths(
        spark, base_dir, input_dir or join_path(base_dir, "raw"), predictions_dir
    )
    options = {
        "clean_users": {"url_mark": user_url_mark, "latest_dir": paths.latest.users},
        "clean_videos": {"url_mark": video_url_mark, "latest_dir": paths.latest.videos},
        "history": {
            "user_fraction": user_fraction,
            "video_fraction": video_fraction,
            "long_buckets": long_buckets,
        },
        "predictions": {**model_params, "experiment": experiment},
    }
    steps = paths.steps(options)
    tracker = StageTracker(spark, base_dir)
    if only:
        stages = {stage.name: stage for step in steps for stage in step}
        if only not in stages:
            raise ValueError(
                f"there is no stage {only}; choose from {', '.join(stages)}"
            )
        tracker.run(stages[only])
        return None
    for step in steps:
        run_concurrently(spark, *(partial(tracker.resume, stage) for stage in step))
    return paths.row_counts()


class _RunPaths:
    """Input and output paths for the stages of a pipeline run."""

    def __init__(
        self, spark: SparkSession, base_dir: str, input_dir: str, predictions: str
    ):
        self.spark = spark
        self.base_dir = str(base_dir)
        self.input_dir = input_dir
        self.predictions = predictions
        self.clean = Experiment(join_path(base_dir, "clean"))
        self.latest = Experiment(join_path(base_dir, "latest"))
        self.sample = Experiment(join_path(base_dir, "experiment"))

    def steps(self, options: dict[str, dict]) -> list[list[Stage]]:
        """Return the stages grouped into ordered steps; stages within a step are independent."""
        clean = self.clean
        latest = self.latest
        sample = self.sample
        base_dir = self.base_dir
        raw_inputs = [
            *map(
                self._input,
                ("raw_user_lines", "raw_videos", "user_quotas", "categories"),
            )
        ]
        raw_users, raw_videos, quotas, categories = raw_inputs
        history_paths = categories, latest.users, latest.videos, quotas, sample.folder
        report_paths = categories, sample.users, sample.videos, sample.history, base_dir
        prediction_paths = (sample.folder, base_dir)
        evaluation_paths = (self.predictions, base_dir)

        def make_stage(
            name: str, job: Callable, paths: tuple[str, ...], *upstream: str
        ) -> Stage:
            inputs = tuple(path for path in paths if path in raw_inputs)
            return Stage(name, job, paths, options.get(name, {}), upstream, inputs)

        return [
            [
                make_stage("clean_users", run_user_cleaning, (raw_users, clean.folder)),
                make_stage(
                    "clean_videos", run_video_cleaning, (raw_videos, clean.folder)
                ),
            ],
            [
                make_stage(
                    "history",
                    run_history_generation,
                    history_paths,
                    "clean_users",
                    "clean_videos",
                )
            ],
            [
                make_stage("reports", run_reports, report_paths, "history"),
                make_stage(
                    "predictions", jobs.run_prediction, prediction_paths, "history"
                ),
            ],
            [
                make_stage(
                    "result", jobs.run_saved_evaluation, evaluation_paths, "predictions"
                )
            ],
        ]

    def row_counts(self) -> DataFrame:
        """Return the number of data rows in each written output."""
        spark = self.spark
        outputs = {
            "clean_users": read_csv(spark, self.clean.users, CLEAN_USER_SCHEMA),
            "clean_videos": read_csv(spark, self.clean.videos, VIDEO),
            "sampled_users": read_csv(spark, self.sample.users, USER),
            "sampled_videos": read_csv(spark, self.sample.videos, VIDEO),
            "history": read_csv(spark, self.sample.history, VIEW),
            **{report.name: report.read(spark, self.base_dir) for report in REPORTS},
            "predictions": read_predictions(spark, self.predictions),
            "result": spark.read.text(join_path(self.base_dir, jobs.RESULT_FILE)),
        }
        names = spark.range(1).select(explode(lit(list(outputs))).alias("output"))
        tagged_dfs = (df.select(lit(name), lit(1)) for name, df in outputs.items())
        combined = union_by_name(
            names, *(tagged.toDF("output", "row_count") for tagged in tagged_dfs)
        )
        return combined.transform(sum_by("output"))

    def _input(self, name: str) -> str:
        """Resolve an input to its Parquet or CSV file, falling back to its directory."""
        directory = join_path(self.input_dir, name)
        candidates = (f"{directory}.{extension}" for extension in ("parquet", "csv"))
        return next(
            (path for path in candidates if exists(self.spark, path)), directory
        )
