"""Map legends: every label has its own colour, and counts agree with the maps' rows."""

from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.functions.bins import PRESETS, RAMPS, BinSpec, Ramp
from tests.compare import data_dir


def test_every_label_has_a_colour_of_its_own():
    for measure, spec in PRESETS.items():
        colors = spec.colors(RAMPS[measure])
        assert list(colors) == spec.labels() and len(set(colors.values())) == len(colors)
    colors = BinSpec((-10, 0, 10)).colors(Ramp("#ff0000", "#0000ff"))
    assert colors == {"missing data": "#d3d3d3", "<-10": "#0000ff", "-10-0": "#8080ff", "0-10": "#ff8080", "10+": "#ff0000"}


def test_counts_agree_with_the_maps(spark):
    src = data_dir("odd")
    legend = jobs.map_legend(spark, src).collect()
    assert [len([r for r in legend if r.measure == m]) for m in PRESETS] == [len(s.labels()) for s in PRESETS.values()]
    maps = {"New_deaths_per_million": (jobs.map_frames_new_deaths, "Date_reported"),
            "cumulative_vaccine_doses_administered_per_hundred": (jobs.map_frames_cumulative_doses, "date")}
    for measure, (job, day) in maps.items():
        shown = job(spark, src).where("Country_code is not null").groupBy("category").agg(
            F.count_distinct("Country_code", day).alias("n"))
        expected = {r.category: r.n for r in shown.collect()}
        assert {r.category: r.country_days for r in legend if r.measure == measure and r.country_days} == expected
