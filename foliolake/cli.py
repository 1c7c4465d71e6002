"""The command line: one command per stage, one for all three, and the named queries.

Settings are checked before any work starts, and each stage ends with a preview of its table.
"""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from foliolake import schemas
from foliolake.functions import identifiers
from foliolake.functions.chunks import Chunking
from foliolake.jobs import bronze, gold, silver, upkeep
from foliolake.jobs.end_to_end import run_pipeline
from foliolake.operators.chunking import BATCH_SIZE
from foliolake.operators.embedding import ON_ERROR_MODES, Embedder
from foliolake.operators.preview import preview_audit, gold_preview, preview_silver
from foliolake.plans.bronze import build_recorded_catalog
from foliolake.plans.listing import discover_queries
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.models import MODEL_VARIABLES, DigestModel, HostedModel
from foliolake.sources.pdf import get_extractor
from foliolake.sources.services import Catalog, HttpService
from foliolake.sources.tables import REJECTS, Written

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_GOLD_JOBS = {
    "all": gold.embed_all,
    "new": gold.embed_new_papers,
    "changed": gold.merge_changed,
}


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, format=args.format)


def _create_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if args.replay:
        return build_recorded_catalog(Snapshot(spark, args.replay))
    service = HttpService(connections=args.connections)
    return Catalog(service, service, args.search_endpoint, args.download_endpoint)


def _create_searches_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.searches:
        return spark.read.schema(schemas.SEARCHES).parquet(args.searches)
    now = datetime.now(UTC)
    rows = [
        (number, keyword, args.max_results, now)
        for number, keyword in enumerate(args.keywords)
    ]
    return spark.createDataFrame(rows, schemas.SEARCHES)


def _report_write_result(written: Written, args: argparse.Namespace) -> None:
    stored = written.read().count()
    rejected = written.read(REJECTS).count()
    print(f"Stored {stored} rows and rejected {rejected} items.")
    if rejected and args.strict:
        raise SystemExit(
            "Failing because of --strict; the table's rejects hold the reasons."
        )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bronze: search the catalog, land the papers found and log each outcome."""
    lake = _create_lake(spark, args)
    job = bronze.ingest_new_papers if args.new_only else bronze.ingest
    _report_write_result(
        job(lake, _create_searches_df(spark, args), _create_catalog(spark, args)), args
    )
    return preview_audit(lake.audit.read())


def retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bronze: download again the papers that have only ever failed."""
    lake = _create_lake(spark, args)
    _report_write_result(bronze.retry_failed(lake, _create_catalog(spark, args)), args)
    return preview_audit(lake.audit.read())


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Silver: extract the texts of one day's papers, or of all that silver lacks."""
    lake = _create_lake(spark, args)
    extractor = args.extractor
    day = args.date or datetime.now(UTC).date()
    _report_write_result(
        (
            silver.backfill(lake, extractor)
            if args.backfill
            else silver.extract_day(lake, day, extractor)
        ),
        args,
    )
    return preview_silver(lake.silver.read())


def embed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Gold: cut the silver texts into chunks and embed them."""
    lake = _create_lake(spark, args)
    in_parts = {} if args.papers == "changed" else {"installments": args.installments}
    _report_write_result(
        _GOLD_JOBS[args.papers](lake, args.embedder, args.chunking, **in_parts), args
    )
    return gold_preview(lake.gold.read())


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """All three stages. Started again with the same run id, it goes on where it stopped."""
    lake = _create_lake(spark, args)
    stages = (
        _create_catalog(spark, args),
        args.extractor,
        args.embedder,
        args.chunking,
    )
    run_pipeline(
        lake,
        args.run_id,
        _create_searches_df(spark, args),
        *stages,
        installments=args.installments,
        on_error=args.on_error,
    )
    return gold_preview(lake.gold.read())


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reduce silver and gold to their current rows."""
    lake = _create_lake(spark, args)
    silver.compact(lake)
    return gold_preview(gold.compact(lake).read())


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each paper's title and status and read them back, which also proves that storage works."""
    return upkeep.overwrite_status(_create_lake(spark, args)).read()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a snapshot folder."""
    result = discover_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake",
        required=True,
        help="the lake folder, on any file system that Spark reads",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="the format of the fact tables, such as orc or delta",
    )


def _stage_options(parser: argparse.ArgumentParser) -> None:
    _lake_options(parser)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with an error if any item was rejected",
    )


def _search_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--keywords",
        nargs="+",
        default=[identifiers.DEFAULT_KEYWORD],
        help="one search each",
    )
    source.add_argument("--searches", help="a Parquet table of searches")
    parser.add_argument(
        "--max-results",
        type=int,
        default=identifiers.DEFAULT_MAX_RESULTS,
        help="per keyword",
    )


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--search-endpoint", default=identifiers.SEARCH_ENDPOINT)
    parser.add_argument("--download-endpoint", default=identifiers.DOWNLOAD_ENDPOINT)
    parser.add_argument(
        "--connections",
        type=int,
        default=1,
        help="requests open at once; mind the host's limit",
    )
    parser.add_argument(
        "--replay",
        help="a snapshot folder whose recorded replies stand in for the catalog",
    )


def _extractor_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--extractor",
        choices=("typeset", "plain"),
        default="typeset",
        help="'typeset' needs pypdf",
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.epilog = (
        f"The hosted model is read from the environment: {', '.join(MODEL_VARIABLES)}."
    )
    parser.add_argument(
        "--test-model",
        action="store_true",
        help="use meaningless local vectors, for dry runs",
    )
    parser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="chunks per request"
    )
    parser.add_argument(
        "--model-connections",
        type=int,
        help="requests open at once; by default one per core",
    )
    parser.add_argument(
        "--on-error",
        choices=ON_ERROR_MODES,
        default="raise",
        help="what a paper's last failed try does",
    )
    parser.add_argument(
        "--installments",
        type=int,
        default=1,
        help="parts that are stored one after the other",
    )
    parser.add_argument(
        "--chunk-size", type=int, default=Chunking.size, help="words per chunk"
    )
    parser.add_argument(
        "--overlap",
        type=int,
        default=Chunking.overlap,
        help="words that a chunk repeats",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliolake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *options: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, width=0)
        for add_options in options:
            add_options(subparser)
        return subparser

    add(ingest, _stage_options, _search_options, _catalog_options).add_argument(
        "--new-only", action="store_true", help="skip papers that were ever ingested"
    )
    add(retry, _stage_options, _catalog_options)
    days = add(
        extract, _stage_options, _extractor_options
    ).add_mutually_exclusive_group()
    days.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the day to extract; by default today, in UTC",
    )
    days.add_argument(
        "--backfill", action="store_true", help="every ingested paper that silver lacks"
    )
    add(embed, _stage_options, _model_options).add_argument(
        "--papers",
        choices=_GOLD_JOBS,
        default="all",
        help="which to embed; 'changed' also drops stale chunks",
    )
    whole_run = add(
        run,
        _lake_options,
        _search_options,
        _catalog_options,
        _extractor_options,
        _model_options,
    )
    whole_run.add_argument("--run-id", required=True)
    add(compact, _lake_options)
    add(status, _lake_options)
    named = add(query)
    named.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    named.add_argument("--data", required=True, help="the snapshot folder")
    named.add_argument("--output", help="a new folder for the whole result, as Parquet")
    named.add_argument(
        "--width", type=int, default=40, help="characters shown per cell; 0 for all"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if "test_model" in args:
            model = DigestModel() if args.test_model else HostedModel.from_environment()
            args.embedder = Embedder(
                model,
                args.batch_size,
                connections=args.model_connections,
                on_error=args.on_error,
            )
            args.chunking = Chunking(args.chunk_size, args.overlap)
        if "extractor" in args:
            args.extractor = get_extractor(args.extractor)
    except ValueError as problem:
        parser.error(str(problem))
    spark = (
        SparkSession.builder.appName("foliolake")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    args.command(spark, args).show(truncate=args.width)
