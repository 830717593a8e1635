"""Every job of the package under its name, each a function ``(spark, source_dir) -> DataFrame``."""

from panelkit.plans.approximate import (approx_daily_dose_quantiles, approx_distinct_locations_per_country,
                                        approx_heavy_locations)
from panelkit.plans.burden import (burden_around_policy_steps, burden_by_vaccination_level, country_scorecard,
                                    death_delay_per_country, epidemic_waves,
                                    vaccination_policy_effect)
from panelkit.plans.cases_reports import (case_fatality_ratio, days_since_first_case, doubling_time,
                                          peak_week_per_country, region_weekly_totals, reporting_anomalies,
                                          rolling_mean, weekly_country_summary, weekly_top_countries)
from panelkit.plans.coverage import (national_vaccination_rollup, regional_coverage_gap,
                                      subnational_vaccination_rates)
from panelkit.plans.dashboard import (comparison_panel, map_frames_case_growth, map_frames_cumulative_cases,
                                      map_frames_cumulative_deaths, map_frames_cumulative_doses,
                                      map_frames_death_growth, map_frames_new_cases, map_frames_new_deaths,
                                      map_frames_new_doses, trend_series)
from panelkit.plans.dimensions import gdp_growth_dim, location_dim, population_dim
from panelkit.plans.extracts import (cases_extract, entity_options, rows_to_documents, sort_panel,
                                     vaccination_extract)
from panelkit.plans.feed_operators import (attach_population, bin_label, calendar_parts, convert_codes,
                                           date_bounds, densify_panel, distinct_values, entity_date_grid,
                                           frame_category_grid, keep_national_level, measure_peak, scan_indicator,
                                           null_negatives, pct_growth, resolve_names, rolling_sum,
                                           series_length, unpivot_years, warehouse_query)
from panelkit.plans.facts import cases_fact, policy_fact, vaccination_fact
from panelkit.plans.landed_files import scan_csv, scan_csv_feeds, scan_json_array
from panelkit.plans.legend import map_legend
from panelkit.plans.policy import (lockdown_periods, policy_change_events, policy_days_at_level,
                                   policy_indicator_long, policy_state_panel, policy_weekly_average,
                                   stringency_by_region_daily, stringency_growth_correlation,
                                   vaccination_case_correlation)
from panelkit.plans.quality import (check_feed_keys_vaccinations, check_monotonic, check_monotonic_vaccinations,
                                    check_primary_key_cases, check_primary_key_location, check_primary_key_policy,
                                    check_primary_key_vaccinations, missing_population, unmatched_country_codes,
                                    validate_case_reports)
from panelkit.plans.star import (gdp_growth_vs_burden, star_join, star_rollup_region_month,
                                 vaccination_coverage_by_region, vaccination_rollup_subregion_month)
from panelkit.plans.totals import daily_doses_from_totals, repair_cumulative_doses
from panelkit.plans.vaccination import (cumulative_reconciliation, distinct_vaccination_reports,
                                        interpolate_cumulative_doses_all_locations, latest_vaccination_status,
                                        location_hierarchy, reporting_gaps, stale_locations,
                                        subnational_coverage_check, subnational_vaccination_panel,
                                        subnational_weekly_doses, top_locations_per_country,
                                        vaccination_milestones)
from panelkit.plans.refresh import full_refresh, land_raw_feeds
from panelkit.plans.warehouse import load_typed_warehouse
from panelkit.streaming.jobs import (stream_cases_fact, stream_distinct_vaccination_reports,
                                     stream_latest_vaccination_status, stream_policy_change_events,
                                     stream_weekly_case_totals)

__all__ = [
    "cumulative_reconciliation", "distinct_vaccination_reports", "interpolate_cumulative_doses_all_locations",
    "latest_vaccination_status", "location_hierarchy", "reporting_gaps", "stale_locations",
    "subnational_coverage_check", "subnational_vaccination_panel", "subnational_weekly_doses",
    "top_locations_per_country", "vaccination_milestones",
    "lockdown_periods", "policy_change_events", "policy_days_at_level", "policy_indicator_long",
    "policy_state_panel", "policy_weekly_average", "stringency_by_region_daily", "stringency_growth_correlation",
    "vaccination_case_correlation",
    "star_join", "star_rollup_region_month", "vaccination_rollup_subregion_month",
    "comparison_panel", "map_frames_case_growth", "map_frames_cumulative_doses", "map_frames_death_growth",
    "map_frames_new_cases", "trend_series",
    "case_fatality_ratio", "days_since_first_case", "doubling_time", "peak_week_per_country",
    "region_weekly_totals", "reporting_anomalies", "rolling_mean", "weekly_country_summary",
    "weekly_top_countries",
    "check_feed_keys_vaccinations", "check_monotonic", "check_monotonic_vaccinations", "check_primary_key_cases",
    "check_primary_key_location", "check_primary_key_policy", "check_primary_key_vaccinations",
    "missing_population", "unmatched_country_codes", "validate_case_reports",
    "cases_extract", "cases_fact", "entity_options", "full_refresh", "gdp_growth_dim", "land_raw_feeds",
    "location_dim", "policy_fact", "population_dim", "rows_to_documents", "sort_panel", "vaccination_extract",
    "vaccination_fact",
    "approx_daily_dose_quantiles", "approx_distinct_locations_per_country", "approx_heavy_locations",
    
    "stream_cases_fact", "stream_distinct_vaccination_reports", "stream_latest_vaccination_status",
    "stream_policy_change_events", "stream_weekly_case_totals",
    "map_frames_cumulative_cases", "map_frames_cumulative_deaths", "map_frames_new_deaths", "map_frames_new_doses",
    "gdp_growth_vs_burden", "vaccination_coverage_by_region",
    "keep_national_level", "null_negatives", "unpivot_years", "convert_codes", "attach_population", "calendar_parts", "entity_date_grid", "densify_panel", "rolling_sum", "pct_growth", "bin_label", "frame_category_grid", "distinct_values", "date_bounds", "measure_peak", "series_length", "resolve_names",
    "scan_indicator", "warehouse_query", "scan_csv", "scan_csv_feeds", "scan_json_array", "load_typed_warehouse",
    "burden_by_vaccination_level", "death_delay_per_country", "repair_cumulative_doses", "daily_doses_from_totals",
    "map_legend", "burden_around_policy_steps", "country_scorecard", "epidemic_waves", "national_vaccination_rollup",
    "regional_coverage_gap", "subnational_vaccination_rates", "vaccination_policy_effect",
]
