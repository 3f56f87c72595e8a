"""Commands that stream files from an input directory. Each resumes where its previous run stopped."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.cli.commands import Command, Commands, Results
from shelfrank.plans.serving import SavedModels
from shelfrank.plans.training import load_factors
from shelfrank.sources import schemas
from shelfrank.sources.csv_files import RATINGS_FEED, read_csv, stream_csv
from shelfrank.sources.parquet import stream_parquet
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.monitoring import (
    DailyBookActivityJob,
    EventValidationJob,
    ModelErrorJob,
)
from shelfrank.streaming.ratings import (
    LatestRatingsJob,
    PopularBooksJob,
    RatingFileIngestJob,
)
from shelfrank.streaming.serving import RecommendationServingJob


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, args: Namespace
) -> Results:
    job.start(stream_df, args.interval).awaitTermination()
    return {"result": job.read()}


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.inbox_dir, schemas.RATING_EVENTS)


def _stream_rating_files(spark: SparkSession, args: Namespace) -> Results:
    """Ingest incoming CSV files into a cleaned ratings table."""
    return _run_streaming_job(
        RatingFileIngestJob(spark, args.state_dir),
        stream_csv(spark, args.inbox_dir, RATINGS_FEED),
        args,
    )


def _stream_event_validation(spark: SparkSession, args: Namespace) -> Results:
    """Deduplicate and store valid rating events, and quarantine invalid ones."""
    return _run_streaming_job(
        EventValidationJob(spark, args.state_dir), _read_event_stream(spark, args), args
    )


def _stream_latest_ratings(spark: SparkSession, args: Namespace) -> Results:
    """Maintain the latest rating per user and book from rating events."""
    return _run_streaming_job(
        LatestRatingsJob(spark, args.state_dir), _read_event_stream(spark, args), args
    )


def _stream_daily_activity(spark: SparkSession, args: Namespace) -> Results:
    """Compute the daily count and average of new ratings per book."""
    return _run_streaming_job(
        DailyBookActivityJob(spark, args.state_dir),
        _read_event_stream(spark, args),
        args,
    )


def _stream_popular_books(spark: SparkSession, args: Namespace) -> Results:
    """Maintain the list of top-rated books."""
    job = PopularBooksJob(spark, args.state_dir)
    events_df = _read_event_stream(spark, args)
    if args.export:
        job.load_export(read_csv(spark, args.export, RATINGS_FEED))
    return _run_streaming_job(job, events_df, args)


def _stream_model_error(spark: SparkSession, args: Namespace) -> Results:
    """Track the factor model's daily prediction error on new ratings."""
    factors = load_factors(spark, args.model_dir).materialized()
    return _run_streaming_job(
        ModelErrorJob(spark, args.state_dir, factors),
        _read_event_stream(spark, args),
        args,
    )


def _stream_recommendations(spark: SparkSession, args: Namespace) -> Results:
    """Serve personalized recommendations using both models, processing each request exactly once."""
    requests_df = stream_parquet(spark, args.inbox_dir, schemas.RECOMMEND_REQUESTS)
    models = SavedModels(spark, args.data_dir, args.model_dir)
    factors = models.factors.materialized()
    scorer = models.reranker.predict
    return _run_streaming_job(
        RecommendationServingJob(
            spark, args.state_dir, factors, models.statistics, scorer
        ),
        requests_df,
        args,
    )


def register(commands: Commands) -> None:
    """Register the streaming commands."""

    def add_stream_command(
        name: str, handler: Command, *folders: str
    ) -> ArgumentParser:
        parser = commands.add(f"follow-{name}", handler, "inbox", "state", *folders)
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
        return parser

    add_stream_command("rating-files", _stream_rating_files)
    add_stream_command("validation", _stream_event_validation)
    add_stream_command("latest-ratings", _stream_latest_ratings)
    add_stream_command("activity", _stream_daily_activity)
    add_stream_command("popular", _stream_popular_books).add_argument(
        "--export", help="the CSV export of ratings that a new list starts from"
    )
    add_stream_command("model-error", _stream_model_error, "model")
    add_stream_command("requests", _stream_recommendations, "data", "model")
