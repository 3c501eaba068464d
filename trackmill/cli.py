"""Command-line interface for running batch jobs, streaming jobs and built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmill.plans import (
    artist_graph,
    catalogue_profile,
    delivery_cleaning,
    frequency_report,
    ingest,
    popularity_study,
    quality_report,
)
from trackmill.queries import (
    catalogue,
    deliveries,
    estimates,
    export,
    feed,
    genres,
    hubs,
    jobs,
    models,
    network,
    popularity,
)
from trackmill.session import build_session
from trackmill.sources.tables import parquet_sink
from trackmill.streaming.daily_kpis import DailyBucketKpis
from trackmill.streaming.hub_arrivals import HubArrivals
from trackmill.streaming.listings import LatestListings, TopGenres
from trackmill.streaming.quality_gate import QualityGate
from trackmill.streaming.summaries import ArtistSummary, FeatureRegressions

JOBS = {
    "popularity-study": popularity_study.run,
    "catalogue-profile": catalogue_profile.run,
    "frequency-report": frequency_report.run,
    "quality-report": quality_report.run,
    "artist-graph": artist_graph.run,
    "artist-graph-staged": artist_graph.run_staged,
    "load-export": ingest.load_export,
    "load-deliveries": ingest.load_delivered_files,
    "delivery-study": popularity_study.run_on_deliveries,
    "delivery-cleaning": delivery_cleaning.run,
}

STREAMS = {
    "quality-gate": QualityGate,
    "latest-listings": LatestListings,
    "top-genres": TopGenres,
    "daily-kpis": DailyBucketKpis,
    "artist-summary": ArtistSummary,
    "feature-regressions": FeatureRegressions,
    "hub-arrivals": HubArrivals,
}

QUERIES = {
    name: function
    for module in (
        catalogue,
        deliveries,
        estimates,
        export,
        feed,
        genres,
        hubs,
        jobs,
        models,
        network,
        popularity,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser(
        "list", help="describe all jobs, streams and queries"
    ).set_defaults(run=_list)

    job_parser = subparsers.add_parser(
        "job", help="run a batch job on a folder of CSV files"
    )
    job_parser.add_argument("name", choices=JOBS)
    job_parser.add_argument("source", help="a CSV file or a folder of them")
    job_parser.add_argument("output", help="the folder to write the results under")
    job_parser.add_argument(
        "--min-degree",
        type=int,
        help="for the artist graph: the tracks that make a hub",
    )
    job_parser.add_argument(
        "--fraction", type=float, help="for the studies: the share of points to plot"
    )
    job_parser.add_argument(
        "--seed", type=int, help="for the studies: which points are drawn"
    )
    job_parser.add_argument(
        "--features", nargs="+", help="for the studies: the audio features to study"
    )
    job_parser.set_defaults(run=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", help="follow a folder of Parquet files"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("source", help="the folder that files arrive in")
    stream_parser.add_argument(
        "output", help="the folder for the results and the checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running, with this pause between batches, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    stream_parser.add_argument(
        "--catalogue",
        help="for hub-arrivals: a Parquet table of the tracks to start from",
    )
    stream_parser.add_argument(
        "--buckets", type=int, help="into how many parts new keyed tables are divided"
    )
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a catalogue folder"
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="see 'trackmill list'"
    )
    query_parser.add_argument(
        "data_dir", help="the folder with tracks.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output", help="the folder for the query's own outputs and for its result"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _list(args: argparse.Namespace) -> None:
    lines = []
    for title, entries in (("Jobs", JOBS), ("Streams", STREAMS), ("Queries", QUERIES)):
        lines.append(f"{title}:")
        lines += [
            f"  {name:32} {inspect.getdoc(entry).splitlines()[0]}"
            for name, entry in sorted(entries.items())
        ]
    print("\n".join(lines).replace("``", ""))


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    options = _get_provided_options(
        args, job, "min_degree", "fraction", "seed", "features"
    )
    job(build_session(f"trackmill {args.name}"), args.source, args.output, **options)


def _run_stream(args: argparse.Namespace) -> None:
    if args.catalogue and STREAMS[args.name] is not HubArrivals:
        raise SystemExit(f"{args.name} takes no --catalogue")
    options = _get_provided_options(args, STREAMS[args.name], "buckets")
    spark = build_session(f"trackmill {args.name}")
    job = STREAMS[args.name](spark, args.output, **options)
    if args.catalogue:
        job.seed(spark.read.parquet(args.catalogue))
    job.start(args.source, args.interval, args.files_per_batch).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    options = {"output": args.output} if _accepts_parameter(query, "output") else {}
    result = query(build_session(f"trackmill {args.name}"), args.data_dir, **options)
    if args.output:
        result = parquet_sink(result, f"{args.output}/result")
    result.show(args.rows)


def _get_provided_options(
    args: argparse.Namespace, target: Callable, *names: str
) -> dict:
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    for name in options:
        if not _accepts_parameter(target, name):
            raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    return options


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters
