"""The command line. Every input path may be a file, a folder or a glob on any Hadoop storage."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.learning.settings import EXPLICIT_SETTINGS, ModelSettings
from earshot.operators.cleaning import clean_plays
from earshot.operators.ctr import TOP_NOTIFICATIONS
from earshot.plans.campaign_job import RATES, ExclusiveCampaignJob, MergedCampaignJob
from earshot.plans.cohort_model import CohortModel
from earshot.plans.inputs import Inputs
from earshot.plans.running_totals import PlayCounts
from earshot.queries import (
    artists,
    audiences,
    cohorts,
    estimates,
    exports,
    models,
    preparation,
    rates,
    streams,
    updates,
    vectors,
)
from earshot.session import build_session
from earshot.sources import files, schemas, sinks
from earshot.sources.store import TableStore
from earshot.streaming.live_cohorts import LiveCohorts
from earshot.streaming.runner import follow

_QUERY_MODULES = (
    preparation,
    cohorts,
    audiences,
    rates,
    exports,
    artists,
    estimates,
    updates,
    streams,
    models,
    vectors,
)

_MODEL_OPTIONS = {
    "cohorts": "clusters to learn",
    "rank": "taste factors per listener",
    "regularisation": "penalty on large factors",
    "seed": "seed of the random starts",
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _campaign(spark: SparkSession, args: Namespace) -> None:
    """Learn cohorts, score the notifications and write the three output folders."""
    job_type = MergedCampaignJob if args.merge_cohorts else ExclusiveCampaignJob
    paths = args.plays, args.metadata, args.notifications, args.clicks
    segments = None
    if args.segments:
        segments = spark.read.schema(schemas.LISTENER_SEGMENTS).parquet(args.segments)
    job = job_type(
        Inputs(files.RawFiles(spark, *paths, multiline=args.multiline)),
        args.output,
        segments=segments,
        settings=args.settings,
        top_count=args.top,
        single_file=args.single_file,
    )
    job.run(resume=args.resume).read(RATES).show(args.top, truncate=False)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a cohort model, or finish one that was stopped."""
    plays = clean_plays(files.read_plays(spark, args.plays, args.multiline))
    CohortModel.train(plays, args.model, args.settings)


def _place(spark: SparkSession, args: Namespace) -> None:
    """Add the new listeners of click-stream files to the cohorts of a saved model."""
    plays = clean_plays(files.read_plays(spark, args.plays, args.multiline))
    CohortModel(spark, args.model).add_new_listeners(plays)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Split click-stream files into Parquet folders of usable plays and quarantined lines."""
    plays = files.ingest_play_files(spark, args.plays, f"{args.output}/quarantine")
    plays.write.parquet(f"{args.output}/plays.parquet")


def _merge_plays(spark: SparkSession, args: Namespace) -> None:
    """Merge click-stream files into the saved play counts, each file once."""
    PlayCounts(spark, args.state).add_files(
        files.read_lines(spark, args.plays), files.usable_plays
    )


def _follow_plays(spark: SparkSession, args: Namespace) -> None:
    """Keep play counts, or with --model the cohorts, current as click-stream files land."""
    if args.model:
        job = LiveCohorts(spark, args.state, CohortModel(spark, args.model))
    else:
        job = PlayCounts(spark, args.state)
    follow(job, files.stream_plays(spark, args.plays), args.every).awaitTermination()


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List superseded folders of a model, state or output, which may be expired between runs."""
    superseded = TableStore(spark, args.state).unused_folders()
    for folder in superseded + sinks.replaced_outputs(spark, args.state):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    options = {"output": args.output} if args.output else {}
    result = get_named_queries()[args.name](spark, args.tables, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in get_named_queries().items()
    }
    return "queries:" + "".join(
        f"\n  {name}\n      {text}" for name, text in summaries.items()
    )


def _build_parser() -> ArgumentParser:
    plays_parser, csv_parser, model_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    plays_parser.add_argument("plays", help="CSV of user_id,play_ts,song_id,play_date")
    csv_parser.add_argument(
        "--multiline", action="store_true", help="allow quoted line breaks in CSV"
    )
    for name, text in _MODEL_OPTIONS.items():
        default = getattr(EXPLICIT_SETTINGS, name)
        text = f"{text} (default: %(default)s)"
        model_parser.add_argument(
            f"--{name}", type=type(default), default=default, help=text
        )

    parser = ArgumentParser(prog="earshot", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, epilog: str = ""
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("campaign", _campaign, plays_parser, csv_parser, model_parser)
    add_arg("metadata", help="text lines of song_id,artist_id,artist_id,...")
    add_arg("notifications", help="CSV of notify_id,artist_id")
    add_arg("clicks", help="CSV of notify_id,user_id,click_date")
    add_arg("output", help="folder for the outputs")
    add_arg(
        "--merge-cohorts",
        action="store_true",
        help="merge cohorts that share an artist",
    )
    add_arg(
        "--segments",
        help="Parquet of user_id,segment_id to use instead of learning cohorts",
    )
    add_arg(
        "--top",
        type=_positive,
        default=TOP_NOTIFICATIONS,
        help="notifications to report",
    )
    add_arg(
        "--single-file",
        action="store_true",
        help="write the cohort members as one file",
    )
    add_arg("--resume", action="store_true", help="finish a run that was stopped")

    add_arg = add_command("train", _train, plays_parser, csv_parser, model_parser)
    add_arg("model", help="folder for the model")
    add_arg("--implicit", action="store_true", help="take plays as implicit feedback")

    add_arg = add_command("place", _place, plays_parser, csv_parser)
    add_arg("model", help="folder of a trained model")

    add_arg = add_command("ingest", _ingest, plays_parser)
    add_arg("output", help="folder for the plays and the quarantine")

    add_arg = add_command("merge-plays", _merge_plays, plays_parser)
    add_arg("state", help="folder of the saved counts")

    add_arg = add_command("follow-plays", _follow_plays, plays_parser)
    add_arg("state", help="folder of the tables and the stream's progress")
    add_arg("--model", help="folder of a trained model to keep learning from")
    add_arg(
        "--every",
        help="look for files at this interval, e.g. '5 minutes'; by default only once",
    )

    add_arg = add_command("unused", _unused)
    add_arg("state", help="folder of a model, of saved tables or of outputs")

    add_arg = add_command("query", _query, epilog=_format_query_list())
    add_arg(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the queries below",
    )
    add_arg("tables", help="folder of the Parquet tables")
    add_arg(
        "--result",
        help="new Parquet folder for the result; by default the first rows are shown",
    )
    add_arg("--output", help="folder for the files or state of a query that writes any")
    return parser


def _validate_args(args: Namespace) -> None:
    """Validate argument combinations and build ``args.settings`` from the model options."""
    if args.run in (_campaign, _train):
        implicit = args.merge_cohorts if args.run is _campaign else args.implicit
        model_options = {name: getattr(args, name) for name in _MODEL_OPTIONS}
        args.settings = ModelSettings(implicit=implicit, **model_options)
    if args.run is _query and args.output:
        if "output" not in inspect.signature(get_named_queries()[args.name]).parameters:
            raise ValueError(f"{args.name} writes no files of its own; use --result")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments print the usage message before Spark is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = build_session(
        settings={"spark.ui.enabled": "true"} if args.spark_ui else None
    )
    try:
        args.run(spark, args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"earshot: {error}\n")
