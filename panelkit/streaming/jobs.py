"""Streaming jobs: the feeds read as streams keep their tables current.

Every job reads a feed folder as a file stream with the declared schema
(``max_files_per_trigger`` files per micro-batch), keeps its checkpoint,
raw log and output table together under its warehouse folder (or under
``output_dir``), and returns a scan of the maintained table once all
available input is processed. Running a job
again resumes from its checkpoint. ``stream_path`` names the folder or
pattern to stream; by default it is the feed in ``source_dir``, which also
provides the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.dates import week_start
from panelkit.plans.dimensions import build_population_dim
from panelkit.plans.facts import WEEK, build_cases_fact
from panelkit.plans.policy import JURISDICTION, add_previous_reading, changed_readings, stringency_readings
from panelkit.plans.vaccination import CUM_DOSES, FEED_COLUMNS
from panelkit.session import job_output_dir
from panelkit.sources.feeds import feed_path, feeds
from panelkit.streaming.maintained import SERIES, AppendTable, SeriesTable, UpsertTable, run_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store provider.

    The provider is recorded with a query's checkpoint, so it must stay the
    same for the life of that checkpoint. A batch saves its changes to the
    state, not the state as a whole, unless the session says otherwise.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if not spark.conf.get(ROCKSDB_CHANGELOG, None):
        spark.conf.set(ROCKSDB_CHANGELOG, "true")


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A feed folder (or file pattern) read as a stream of files, with its declared schema."""
    return (spark.readStream.schema(schemas.FEEDS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(path))


def _locations(spark, source_dir, job, stream_path, output_dir=None):
    """Stream source, checkpoint, raw log and output table of a job.

    Checkpoint, log and table live side by side, so progress and output
    can never belong to different runs.
    """
    root = output_dir or job_output_dir(spark, source_dir, job)
    src = stream_path or feed_stream_pattern(source_dir, job_feed(job))
    return src, f"{root}/_checkpoint", f"{root}/_log", f"{root}/table"


def feed_stream_pattern(source_dir: str, name: str) -> str:
    """Glob matching feed ``name`` whether it is one Parquet file or a folder of them.

    A file stream needs a folder or a pattern as its path; the pattern
    keeps other feeds of the same folder out of the stream.
    """
    return feed_path(source_dir, name) + "*"


def job_feed(job: str) -> str:
    return {"stream_cases_fact": "who_daily", "stream_weekly_case_totals": "who_daily",
            "stream_latest_vaccination_status": "vaccination_daily",
            "stream_distinct_vaccination_reports": "vaccination_daily",
            "stream_policy_change_events": "policy_daily"}[job]


# Hash buckets of a maintained table: a batch rewrites those of its keys.
# More buckets make small late batches cheaper; each is a folder (one per year for series).
DEFAULT_BUCKETS = 16


def cases_fact_table(spark: SparkSession, source_dir: str, log: str, table: str,
                     buckets: int = DEFAULT_BUCKETS) -> SeriesTable:
    """Cases fact maintained per country and day; dimensions come from ``source_dir``.

    A week's growth compares a seven-row sum with the one seven rows earlier, so a
    report reaches the thirteen rows after it.
    """
    f = feeds(spark, source_dir)
    codes, population = f.country_codes, build_population_dim(f.population_wide)

    def compute(rows: DataFrame) -> DataFrame:
        return build_cases_fact(rows, codes, population, carry=(SERIES,))

    return SeriesTable(log, table, ["Country_code"], F.col("Date_reported"), "Date_reported", 2 * WEEK - 1, compute,
                       buckets=buckets)


def stream_cases_fact(spark: SparkSession, source_dir: str, stream_path: str | None = None,
                      max_files_per_trigger: int = 1, output_dir: str | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the cases fact current from the case feed read as a stream."""
    src, ckpt, log, out = _locations(spark, source_dir, "stream_cases_fact", stream_path, output_dir)
    table = cases_fact_table(spark, source_dir, log, out, buckets)
    run_stream(read_feed_stream(spark, src, "who_daily", max_files_per_trigger), table.process_batch, ckpt)
    return table.read(spark)


def weekly_totals(rows: DataFrame) -> DataFrame:
    """Cases, deaths and rows per country and Monday-starting week, every row counted."""
    keyed = rows.where(F.col("Country_code").isNotNull())
    return (keyed.groupBy("Country_code", week_start("Date_reported").alias("week_start"))
                 .agg(F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"),
                      F.count(F.lit(1)).alias("rows")))


def stream_weekly_case_totals(spark: SparkSession, source_dir: str, stream_path: str | None = None,
                              max_files_per_trigger: int = 1, output_dir: str | None = None) -> DataFrame:
    """Keep weekly case and death totals per country current, weeks reopened by late rows included.

    A streaming aggregation without a watermark keeps every week's totals
    in the state store, so no row is dropped for arriving late; in
    ``update`` mode each batch emits the weeks it changed, which are merged
    into the table by (country, week).
    """
    src, ckpt, _, out = _locations(spark, source_dir, "stream_weekly_case_totals", stream_path, output_dir)
    use_rocksdb_state(spark)
    table = UpsertTable(out, ["Country_code", "week_start"])
    totals = weekly_totals(read_feed_stream(spark, src, "who_daily", max_files_per_trigger))
    run_stream(totals, table.merge_batch, ckpt, mode="update")
    return table.read(spark)


def daily_status(reports: DataFrame) -> DataFrame:
    """Location, day, cumulative doses and persons of the reports that have either."""
    known = F.col("location_key").isNotNull() & F.coalesce(CUM_DOSES, "cumulative_persons_vaccinated").isNotNull()
    return reports.where(known).select("location_key", "date", F.col(CUM_DOSES).alias("cumulative_doses"),
                                       F.col("cumulative_persons_vaccinated").alias("cumulative_persons"))


def latest_status(days: DataFrame) -> DataFrame:
    """Each location's latest day with doses, and later days that may still get some; older days can't matter again.

    The largest values of a day count.
    """
    merged = days.repartition("location_key").groupBy("location_key", "date").agg(
        F.max("cumulative_doses").alias("cumulative_doses"), F.max("cumulative_persons").alias("cumulative_persons"))
    latest = F.max(F.when(F.col("cumulative_doses").isNotNull(), F.col("date"))).over(Window.partitionBy("location_key"))
    merged = merged.withColumn("__latest", latest)
    return merged.where(F.col("__latest").isNull() | (F.col("date") >= F.col("__latest"))).drop("__latest")


def stream_latest_vaccination_status(spark: SparkSession, source_dir: str, stream_path: str | None = None,
                                     max_files_per_trigger: int = 1, output_dir: str | None = None) -> DataFrame:
    """Upsert each location's latest cumulative doses into a status table; older late rows never win."""
    src, ckpt, _, out = _locations(spark, source_dir, "stream_latest_vaccination_status", stream_path, output_dir)
    table = UpsertTable(out, ["location_key"], latest_status)
    run_stream(read_feed_stream(spark, src, "vaccination_daily", max_files_per_trigger),
               lambda batch, batch_id: table.merge_batch(daily_status(batch), batch_id), ckpt)
    return table.read(spark).where(F.col("cumulative_doses").isNotNull()).select(
        "location_key", F.col("date").alias("as_of_date"), "cumulative_doses", "cumulative_persons")


def compared_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings, each beside the one before it among all that are merged."""
    return add_previous_reading(readings.drop("previous").repartition(*JURISDICTION).distinct())


def stream_policy_change_events(spark: SparkSession, source_dir: str, stream_path: str | None = None,
                                max_files_per_trigger: int = 1, output_dir: str | None = None) -> DataFrame:
    """Emit stringency change events, correcting events whose previous value a late row changes.

    A batch is stored with the changes among its own readings. Merging it with other
    batches compares the readings of all of them again, which corrects these changes.
    """
    src, ckpt, _, out = _locations(spark, source_dir, "stream_policy_change_events", stream_path, output_dir)
    table = UpsertTable(out, JURISDICTION, compared_readings)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_batch(stringency_readings(batch).withColumn("previous", F.lit(None).cast("double")), batch_id)

    run_stream(read_feed_stream(spark, src, "policy_daily", max_files_per_trigger), merge, ckpt)
    return changed_readings(table.read(spark))


def stream_distinct_vaccination_reports(spark: SparkSession, source_dir: str, stream_path: str | None = None,
                                        max_files_per_trigger: int = 1, output_dir: str | None = None) -> DataFrame:
    """Append vaccination rows not seen in any earlier batch to a clean table.

    The state store holds the rows seen and is asked for those of a batch only, so
    a batch costs the same however many rows the table has.
    """
    src, ckpt, _, out = _locations(spark, source_dir, "stream_distinct_vaccination_reports", stream_path, output_dir)
    use_rocksdb_state(spark)
    table = AppendTable(out)
    stream = read_feed_stream(spark, src, "vaccination_daily", max_files_per_trigger).select(*FEED_COLUMNS)
    run_stream(stream.dropDuplicates(), table.append_batch, ckpt)
    return table.read(spark)
