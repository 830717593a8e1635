"""Declared schemas of the six source feeds and of the five star tables.

Feeds are always read with these schemas, never inferred, so a changed
upstream type fails the read instead of drifting through the pipeline.
Country codes stay text: ``NA`` is a real alpha-2 code, not a null.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, L, D, DT, I = StringType(), LongType(), DoubleType(), DateType(), IntegerType()

COUNTRY_CODES = _fields([
    ("name", S), ("alpha_2", S), ("alpha_3", S), ("country_code", S), ("iso_3166_2", S),
    ("region", S), ("sub_region", S), ("intermediate_region", S), ("region_code", S),
    ("sub_region_code", S), ("intermediate_region_code", S),
])

WHO_DAILY = _fields([
    ("Date_reported", DT), ("Country_code", S), ("Country", S), ("WHO_region", S),
    ("New_cases", L), ("Cumulative_cases", L), ("New_deaths", L), ("Cumulative_deaths", L),
])

VACCINATION_MEASURES = ["persons_vaccinated", "persons_fully_vaccinated", "vaccine_doses_administered"]

VACCINATION_DAILY = _fields([
    ("date", DT), ("location_key", S),
    ("new_persons_vaccinated", L), ("cumulative_persons_vaccinated", L),
    ("new_persons_fully_vaccinated", L), ("cumulative_persons_fully_vaccinated", L),
    ("new_vaccine_doses_administered", L), ("cumulative_vaccine_doses_administered", L),
    ("new_persons_vaccinated_type_a", L), ("cumulative_persons_vaccinated_type_a", L),
    ("new_vaccine_doses_administered_type_b", L), ("cumulative_vaccine_doses_administered_type_b", L),
])

POLICY_INDICATORS = [
    "C1M_School_closing", "C2M_Workplace_closing", "C6M_Stay_at_home_requirements",
    "H6M_Facial_Coverings", "H7_Vaccination_policy", "E1_Income_support",
]

POLICY_INDICES = [
    "StringencyIndex_Average", "GovernmentResponseIndex_Average",
    "ContainmentHealthIndex_Average", "EconomicSupportIndex",
]

POLICY_DAILY = _fields([
    ("CountryName", S), ("CountryCode", S), ("RegionName", S), ("RegionCode", S),
    ("Jurisdiction", S), ("Date", I),
    ("C1M_School_closing", D), ("C1M_Flag", D), ("C2M_Workplace_closing", D), ("C2M_Flag", D),
    ("C6M_Stay_at_home_requirements", D), ("C6M_Flag", D), ("H6M_Facial_Coverings", D),
    ("H7_Vaccination_policy", D), ("E1_Income_support", D),
    ("StringencyIndex_Average", D), ("GovernmentResponseIndex_Average", D),
    ("ContainmentHealthIndex_Average", D), ("EconomicSupportIndex", D),
])

INDICATOR_WIDE = _fields([
    ("economy", S), ("Country", S), ("YR2019", D), ("YR2020", D), ("YR2021", D), ("YR2022", D),
])

LOCATION_POPULATION = _fields([("location_key", S), ("population", L)])

FEEDS = {
    "country_codes": COUNTRY_CODES,
    "who_daily": WHO_DAILY,
    "vaccination_daily": VACCINATION_DAILY,
    "policy_daily": POLICY_DAILY,
    "population_wide": INDICATOR_WIDE,
    "gdp_growth_wide": INDICATOR_WIDE,
}

STAR_TABLES = {
    "cases_fact": _fields([
        ("Date_reported", DT), ("WHO_region", S), ("New_cases", L), ("Cumulative_cases", L), ("New_deaths", L),
        ("Cumulative_deaths", L), ("Weekly_cases", L), ("Weekly_deaths", L), ("Weekly_pct_growth_cases", D),
        ("Weekly_pct_growth_deaths", D), ("Country_code", S), ("Country_name", S), ("population", D),
        ("New_cases_per_million", D), ("New_deaths_per_million", D), ("Cumulative_cases_per_million", D),
        ("Cumulative_deaths_per_million", D), ("Weekly_cases_per_million", D), ("Weekly_deaths_per_million", D),
    ]),
    "vaccination_fact": _fields(
        [("date", DT)] + [(f"{kind}_{m}", L) for m in VACCINATION_MEASURES for kind in ("new", "cumulative")]
        + [("Country_name", S), ("Country_code", S)]
        + [(f"Weekly_{m}", L) for m in VACCINATION_MEASURES]
        + [(f"Weekly_pct_growth_{m}", D) for m in VACCINATION_MEASURES]
        + [("population", D)]
        + [(f"{kind}_{m}_per_hundred", D) for kind in ("new", "Weekly") for m in VACCINATION_MEASURES]
        + [("cumulative_vaccine_doses_administered_per_hundred", D)]),
    "policy_fact": _fields([("CountryName", S), ("CountryCode", S), ("Jurisdiction", S), ("Date", DT),
                            *[(index, D) for index in POLICY_INDICES]]),
    "location_dim": _fields([
        ("name", S), ("alpha_2", S), ("alpha_3", S), ("country_code", I), ("iso_3166_2", S), ("region", S),
        ("sub_region", S), ("intermediate_region", S), ("region_code", I), ("sub_region_code", I),
        ("intermediate_region_code", I),
    ]),
    "time_dim": _fields([("Date", DT), ("Week", I), ("Month", I), ("Trimester", I), ("Semester", I), ("Year", I)]),
}

# Columns that identify a row of each fact.
PRIMARY_KEYS = {
    "cases_fact": ("Date_reported", "Country_code"),
    "vaccination_fact": ("date", "Country_code"),
    "policy_fact": ("Date", "CountryCode"),
}

# Feed rows that no fact could take, each as JSON under the fact it was meant for.
QUARANTINE = _fields([("table_name", S), ("reason", S), ("report", S)])
