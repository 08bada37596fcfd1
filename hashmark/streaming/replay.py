"""Read file streams and backfill streaming jobs from existing tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hashmark.operators.columns import nan_to_null
from hashmark.operators.splits import SEED
from hashmark.scratch import create_scratch_folder
from hashmark.session import default_setting, wide_rows
from hashmark.sources import filesystem
from hashmark.sources.formats import write_files

# A streaming job takes an input stream and a checkpoint directory, and returns an unstarted stream writer.
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def read_input_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, replacing NaN with null."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return nan_to_null(reader.parquet(input_dir))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame, job: StreamingJob, batches_per_run: Sequence[int] = (2, 1)
) -> None:
    """Replay all rows of ``df`` through ``job`` in arbitrary order over multiple runs.

    Rows are randomly split into staged batches. Each run moves its batches to the input directory, resumes from
    the previous run's checkpoint, and stops once all available data is processed.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    batched_df = df.withColumn("delivery", F.floor(F.rand(SEED) * sum(batches_per_run)))
    write_files(batched_df, staging_dir, "parquet", "delivery")
    batch_dirs = [
        f"{staging_dir}/{name}"
        for name in filesystem.list_names(spark, staging_dir)
        if name.startswith("delivery")
    ]
    files_per_batch = max(
        (len(filesystem.list_names(spark, batch_dir)) for batch_dir in batch_dirs),
        default=1,
    )

    filesystem.make_folder(spark, input_dir)
    if not batch_dirs:
        # Trigger one micro-batch even for empty input, so the job creates its output tables.
        write_files(df, f"{input_dir}/empty", "parquet")
    for n_batches in batches_per_run:
        for batch_dir in batch_dirs[:n_batches]:
            filesystem.rename(
                spark, batch_dir, input_dir + batch_dir.removeprefix(staging_dir)
            )
        batch_dirs = batch_dirs[n_batches:]
        # Use one state partition per core: each is written in every micro-batch, and AQE cannot coalesce them.
        n_cores = spark.sparkContext.defaultParallelism
        with wide_rows(spark), default_setting(
            spark, "spark.sql.shuffle.partitions", n_cores
        ):
            run_available_now(
                job(
                    read_input_stream(spark, input_dir, df.schema, files_per_batch),
                    f"{scratch_dir}/progress",
                )
            )
