"""Streaming sources for landing folders, and helpers to replay historical deliveries through them.

A replay backfills a new stream by simulating scheduled runs: data lands, the stream processes it and
stops, and the next run resumes from persisted state only.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import run_concurrently, new_work_folder
from tillhouse.sources import files
from tillhouse.sources.invoice_csv import restore_files, stream_files
from tillhouse.sources.schemas import DELIVERED_LINE

StartStream = Callable[[DataFrame], StreamingQuery]


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of typed invoice lines from the Parquet files in ``folder`` and its subfolders."""
    reader = spark.readStream.schema(DELIVERED_LINE).options(**files.LANDING_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def catch_up(arriving: DataFrame, *streams: StartStream) -> None:
    """Start the streams on the ``arriving`` source, process all available data, then stop them."""
    queries = []
    try:
        for start_stream in streams:
            queries.append(start_stream(arriving))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def replay_lines(lines: DataFrame, *streams: StartStream, runs: int = 3) -> None:
    """Replay ``lines`` in delivery order, with an equal ingestion time range of complete deliveries per run.

    Only the columns in ``lines`` are staged, so drop any that the streams do not read.
    """
    spark = lines.sparkSession
    ingested_at = F.col("ingestion_time")
    [(min_ts, max_ts)] = (
        lines.agg(F.unix_micros(F.min(ingested_at)), F.unix_micros(F.max(ingested_at)))
        .fillna(0)
        .collect()
    )
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * run // runs))
        for run in range(runs + 1)
    ]
    parts = [
        lines.where((ingested_at >= start) & (ingested_at < end))
        for start, end in pairwise(bounds)
    ]
    for landing_dir in _stage_and_land_parts(parts, _write_lines):
        catch_up(stream_lines(spark, landing_dir).select(lines.columns), *streams)


def replay_files(archive: DataFrame, *streams: StartStream, runs: int = 3) -> None:
    """Replay archived CSV files through the streams, assigning each file to a run by the hash of its name."""
    parts = [
        archive.where(F.pmod(F.xxhash64("file_name"), runs) == run)
        for run in range(runs)
    ]
    for landing_dir in _stage_and_land_parts(parts, restore_files):
        catch_up(stream_files(archive.sparkSession, landing_dir), *streams)


def _write_lines(lines: DataFrame, folder: str) -> None:
    """Write Parquet with small row groups, so a batch with few files still splits into enough parallel tasks."""
    lines.write.option("parquet.block.size", 2 * 1024 * 1024).parquet(folder)


def _stage_and_land_parts(
    parts: Sequence[DataFrame], write_part: Callable[[DataFrame, str], None]
) -> Iterator[str]:
    """Stage all parts concurrently, then move them one by one to a new landing folder, yielding its path each time."""
    spark = parts[0].sparkSession
    work_dir = new_work_folder(spark, "replay")
    run_concurrently(
        spark,
        lambda run: write_part(parts[run], f"{work_dir}/waiting-{run}"),
        range(len(parts)),
    )
    for run in range(len(parts)):
        files.move(spark, f"{work_dir}/waiting-{run}", f"{work_dir}/landing/run-{run}")
        yield f"{work_dir}/landing"
