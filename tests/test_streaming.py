"""Streamed tables end equal to the batch jobs on the whole feed, late rows and restarts included."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import numpy as np
import pytest

from panelkit.plans import facts, policy, vaccination
from panelkit.plans.dimensions import build_population_dim
from panelkit.sources.feeds import feeds
from panelkit.streaming import jobs
from tests.compare import data_dir, multiset


def split_feed(src: str, name: str, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Write the feed shuffled into ``parts`` files, so older days arrive after newer ones."""
    table = pq.read_table(f"{src}/{name}.parquet")
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def rows(df):
    return multiset(map(tuple, df.collect()))


def test_stream_cases_fact_with_late_rows_and_restart(spark, scratch_dir):
    src = data_dir("odd")
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    paths = split_feed(src, "who_daily", staged, 5)
    for p in paths[:3]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    out = os.path.join(scratch_dir, "out")
    first = jobs.stream_cases_fact(spark, src, stream_path=feed_dir, output_dir=out)
    f = feeds(spark, src)
    partial = spark.read.parquet(*paths[:3])
    assert rows(first) == rows(facts.build_cases_fact(partial, f.country_codes, build_population_dim(f.population_wide)))
    for p in paths[3:]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    final = jobs.stream_cases_fact(spark, src, stream_path=feed_dir, output_dir=out)
    assert rows(final) == rows(facts.build_cases_fact(f.who_daily, f.country_codes,
                                                      build_population_dim(f.population_wide)))


def test_stream_weekly_totals_with_restart(spark, scratch_dir):
    src = data_dir("odd")
    feed_dir = os.path.join(scratch_dir, "feed")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(feed_dir)
    os.makedirs(staged)
    paths = split_feed(src, "who_daily", staged, 4)
    out = os.path.join(scratch_dir, "o")
    for p in paths[:2]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    jobs.stream_weekly_case_totals(spark, src, stream_path=feed_dir, output_dir=out).count()
    for p in paths[2:]:
        os.link(p, os.path.join(feed_dir, os.path.basename(p)))
    got = jobs.stream_weekly_case_totals(spark, src, stream_path=feed_dir, output_dir=out)
    from panelkit.functions.dates import week_start
    from pyspark.sql import functions as F
    who = feeds(spark, src).who_daily.where(F.col("Country_code").isNotNull())
    want = who.groupBy("Country_code", week_start("Date_reported").alias("week_start")).agg(
        F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"), F.count(F.lit(1)).alias("rows"))
    assert rows(got.select(*want.columns)) == rows(want)


@pytest.mark.parametrize("name,feed,batch", [
    ("latest", "vaccination_daily", vaccination.build_latest_vaccination_status),
    ("events", "policy_daily", policy.build_policy_change_events),
    ("distinct", "vaccination_daily", vaccination.build_distinct_reports),
])
def test_stream_matches_batch(spark, scratch_dir, name, feed, batch):
    src = data_dir("odd")
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    split_feed(src, feed, feed_dir, 4)
    run = {"latest": jobs.stream_latest_vaccination_status, "events": jobs.stream_policy_change_events,
           "distinct": jobs.stream_distinct_vaccination_reports}[name]
    got = run(spark, src, stream_path=feed_dir, output_dir=os.path.join(scratch_dir, "o"))
    want = batch(feeds(spark, src).read(feed))
    assert rows(got.select(*want.columns)) == rows(want)


def files_by_partition(table):
    return {os.path.relpath(folder, table): sorted(f for f in names if f.endswith(".parquet"))
            for folder, _, names in os.walk(table) if "_year=" in folder}


def test_a_late_report_rewrites_only_its_country_and_year(spark, scratch_dir):
    src = data_dir("sf0.001")
    f = feeds(spark, src)
    out = os.path.join(scratch_dir, "table")
    table = jobs.cases_fact_table(spark, src, os.path.join(scratch_dir, "log"), out)
    late = f.who_daily.where("Country_code = 'AV' and Date_reported = '2021-03-01'")
    table.process_batch(f.who_daily.subtract(late), 0)
    before = files_by_partition(out)
    table.process_batch(late, 1)
    after = files_by_partition(out)
    changed = [p for p in after if after[p] != before.get(p)]
    assert len(changed) == 1 and changed[0].endswith("_year=2021") and len(before) > 20
    # A replay of the same batch changes no result.
    table.process_batch(late, 1)
    assert rows(table.read(spark)) == rows(facts.build_cases_fact(
        f.who_daily.subtract(late).union(late), f.country_codes, build_population_dim(f.population_wide)))


def test_policy_batches_store_their_own_readings_and_correct_earlier_events(spark, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    # Made up for the test: the third file brings a day before the second file's.
    for i, (day, value) in enumerate([(20210101, 10.0), (20210105, 20.0), (20210103, 20.0), (20210107, 30.0)]):
        reading = {"CountryCode": ["XX"], "Jurisdiction": ["NAT_TOTAL"], "Date": pa.array([day], pa.int32()), policy.STRINGENCY: [value]}
        pq.write_table(pa.table(reading), f"{feed_dir}/part-{i}.parquet")
        os.utime(f"{feed_dir}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch_dir, "o")
    events = jobs.stream_policy_change_events(spark, scratch_dir, stream_path=feed_dir, output_dir=out)
    assert sorted((str(e.Date), e.previous, e.current) for e in events.collect()) == [
        ("2021-01-03", 10.0, 20.0), ("2021-01-07", 20.0, 30.0)]
    written = spark.read.parquet(f"{out}/table").groupBy("_batch").count().collect()
    assert dict(map(tuple, written)) == {0: 1, 1: 2, 2: 1, 3: 4}
