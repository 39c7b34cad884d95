"""Schemas of the records that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(
    schema: StructType, names: Iterable[str] | None = None
) -> dict[str, DataType]:
    """Map field names to data types, restricted to ``names`` if given."""
    return {
        name: schema[name].dataType
        for name in (schema.names if names is None else names)
    }


# Daily observation fields, in CSV column order.
OBSERVATION_FIELDS = (
    "iso_code",
    "continent",
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "total_cases_per_million",
    "new_cases_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "new_tests",
    "total_tests",
    "total_tests_per_thousand",
    "new_tests_per_thousand",
    "positive_rate",
    "tests_per_case",
    "tests_units",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "new_vaccinations",
    "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred",
    "new_vaccinations_smoothed_per_million",
    "stringency_index",
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
    "excess_mortality",
)

_DIMENSION_TYPES = {
    "iso_code": STRING,
    "continent": STRING,
    "location": STRING,
    "date": DATE,
    "tests_units": STRING,
}

MEASURES = tuple(name for name in OBSERVATION_FIELDS if name not in _DIMENSION_TYPES)


def observation_schema(names: Iterable[str]) -> StructType:
    """Build a schema for the given observation fields. All measures, even counts, are doubles."""
    return build_schema(**{name: _DIMENSION_TYPES.get(name, DOUBLE) for name in names})


OBSERVATION = observation_schema(OBSERVATION_FIELDS)

# Input fields of the rate report; the CDC source table has the same fields.
ROW_FIELDS = (
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "total_vaccinations",
    "people_vaccinated",
    "new_vaccinations",
    "population",
    "median_age",
    "aged_65_older",
    "aged_70_older",
)
ROW = observation_schema(ROW_FIELDS)

# The columns of the rate report, in the order its consumers expect.
REPORT_FIELDS = (
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "mortality_rate",
    "death_percentage_median_age",
    "death_percentage_aged_65_older",
    "death_percentage_aged_70_older",
    "total_vaccinations",
    "people_vaccinated",
    "new_vaccinations",
    "vaccination_rate",
    "population",
)
REPORT = observation_schema(REPORT_FIELDS)

# Known fields of the row images in the JSON change feed.
FEED_ROW = observation_schema(
    (
        "location",
        "date",
        "total_cases",
        "total_deaths",
        "population",
        "people_vaccinated",
    )
)

LOADED_OBSERVATION = build_schema(
    obs_id=LONG, **get_field_types(OBSERVATION), loaded_at=TIMESTAMP
)
PROVISIONAL_COUNT = build_schema(
    **get_field_types(
        LOADED_OBSERVATION, ["obs_id", "location", "date", "new_cases", "loaded_at"]
    )
)
CSV_LINE = build_schema(file_id=LONG, line_no=LONG, line=STRING)
MESSAGE = build_schema(
    topic=STRING,
    partition_no=INT,
    offset_no=LONG,
    sent_at=TIMESTAMP,
    key=BINARY,
    value=BINARY,
)
# Optional ordering column on outgoing messages.
MESSAGE_ORDER = "order"
SNAPSHOT = build_schema(row_id=LONG, **get_field_types(ROW))
ROW_CHANGE = build_schema(
    seq=LONG,
    tx_id=LONG,
    source_table=STRING,
    row_id=LONG,
    op=STRING,
    ts=TIMESTAMP,
    before=ROW,
    after=ROW,
)

# Metadata columns stored with each replica row.
ROW_STATE = build_schema(deleted=BOOLEAN, last_seq=LONG)

DOCUMENT = build_schema(
    kind=STRING,
    location=STRING,
    amount=DOUBLE,
    note=STRING,
    tags=ArrayType(STRING),
    props=build_schema(k=INT, src_name=STRING, src_rev=INT),
)
STORED_DOCUMENT = build_schema(doc_id=STRING, **get_field_types(DOCUMENT))
DOCUMENT_MESSAGE = build_schema(
    seq=LONG,
    topic=STRING,
    key=build_schema(id=STRING, shard=INT),
    value=build_schema(_id=STRING, **get_field_types(DOCUMENT)),
)
DOCUMENT_CHANGE = build_schema(
    seq=LONG,
    doc_id=STRING,
    op=STRING,
    ts=TIMESTAMP,
    doc=DOCUMENT,
    removed=ArrayType(STRING),
)
