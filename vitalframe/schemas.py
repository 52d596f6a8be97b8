"""Table schemas, text length limits and the three feed specifications.

Every typed table carries a surrogate ``id``, the ``run_id`` of the load that
wrote it and an ``ingested_at`` load time.  Typed tables are partitioned by
``run_id`` so that a rerun of a load replaces exactly its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Size of one load batch: one refused record rolls back the whole batch.
BATCH_SIZE = 1000
# Records per landed page of a paged fetch.
PAGE_SIZE = 500
# The cap of the original single capped request per fetch.
DEFAULT_MAX_ROWS = 5000
# Error text of an audit row for a fetch that returned nothing.
NO_DATA_MESSAGE = "No records returned from API"

# Audit statuses.
SUCCESS, PARTIAL, NO_DATA, FAILED = "SUCCESS", "PARTIAL", "NO_DATA", "FAILED"

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

_STAMP = [
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
]

DEATH_COUNTS = T.StructType(
    _STAMP
    + [
        T.StructField("data_as_of", T.DateType()),
        T.StructField("start_week", T.DateType()),
        T.StructField("end_week", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("condition_group", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("icd10_codes", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("covid_19_deaths", T.IntegerType()),
        T.StructField("number_of_mentions", T.IntegerType()),
        T.StructField("flag", T.StringType()),
    ]
)

CHRONIC_INDICATORS = T.StructType(
    _STAMP
    + [
        T.StructField("year_start", T.IntegerType()),
        T.StructField("year_end", T.IntegerType()),
        T.StructField("location_abbr", T.StringType()),
        T.StructField("location_desc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("data_value_type", T.StringType()),
        T.StructField("data_value", T.DecimalType(18, 6)),
        T.StructField("data_value_unit", T.StringType()),
        T.StructField("stratification1", T.StringType()),
    ]
)

VACCINATION_COUNTS = T.StructType(
    _STAMP
    + [
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("mmwr_week", T.IntegerType()),
        T.StructField("administered_dose1", T.LongType()),
        T.StructField("series_complete", T.LongType()),
        T.StructField("additional_doses", T.LongType()),
    ]
)

LOAD_AUDIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("source_endpoint", T.StringType()),
        T.StructField("rows_fetched", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_failed", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
    ]
)

REJECTED_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("record_pos", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

FEED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("total_records", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_requests": FEED_REQUESTS,
    "feed_pages": FEED_PAGES,
    "death_counts": DEATH_COUNTS,
    "chronic_indicators": CHRONIC_INDICATORS,
    "vaccination_counts": VACCINATION_COUNTS,
    "load_audit": LOAD_AUDIT,
    "rejected_records": REJECTED_RECORDS,
}


@dataclass(frozen=True)
class Field:
    """One typed column of a feed: its target name, source key(s) and cleaner.

    ``kind`` is one of ``date``, ``int``, ``bigint``, ``decimal`` or ``text``.
    ``keys`` lists source keys in order of preference: the first key present
    in a record is read.  ``limit`` is the text length limit, if any.
    """

    column: str
    kind: str
    keys: tuple[str, ...]
    limit: int | None = None


@dataclass(frozen=True)
class FeedSpec:
    """A feed: its name, endpoint, target table and typed columns."""

    name: str
    endpoint: str
    table: str
    schema: T.StructType
    fields: tuple[Field, ...] = field(default_factory=tuple)

    def extended(self, added: Field, kind: T.DataType) -> FeedSpec:
        """This feed with one more column, of type ``kind``, at the end of its table."""
        schema = T.StructType([*self.schema.fields, T.StructField(added.column, kind)])
        return replace(self, schema=schema, fields=(*self.fields, added))

    @property
    def source_keys(self) -> list[str]:
        """Every source key the feed reads, in field order."""
        out: list[str] = []
        for f in self.fields:
            for k in f.keys:
                if k not in out:
                    out.append(k)
        return out

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


def _f(column, kind, key=None, limit=None, keys=None):
    return Field(column, kind, tuple(keys) if keys else (key or column,), limit)


# Source endpoints of the three feeds.
COVID_DEATHS_ENDPOINT = "https://data.example.org/resource/q7rz-4kd2.json"
CHRONIC_DISEASE_ENDPOINT = "https://data.example.org/resource/m3vt-8hw1.json"
VACCINATION_ENDPOINT = "https://data.example.org/resource/x2pn-6cj9.json"

COVID_DEATHS = FeedSpec(
    "covid_deaths",
    COVID_DEATHS_ENDPOINT,
    "death_counts",
    DEATH_COUNTS,
    (
        _f("data_as_of", "date"),
        _f("start_week", "date"),
        _f("end_week", "date"),
        _f("state", "text", limit=100),
        _f("condition_group", "text", limit=255),
        _f("condition", "text", limit=255),
        _f("icd10_codes", "text", limit=100),
        _f("age_group", "text", limit=50),
        _f("covid_19_deaths", "int"),
        _f("number_of_mentions", "int"),
        _f("flag", "text", limit=10),
    ),
)

CHRONIC_DISEASE = FeedSpec(
    "chronic_disease",
    CHRONIC_DISEASE_ENDPOINT,
    "chronic_indicators",
    CHRONIC_INDICATORS,
    (
        _f("year_start", "int", "yearstart"),
        _f("year_end", "int", "yearend"),
        _f("location_abbr", "text", "locationabbr", 10),
        _f("location_desc", "text", "locationdesc", 100),
        _f("category", "text", limit=255),
        _f("topic", "text", limit=255),
        _f("question", "text"),
        _f("data_value_type", "text", "datavaluetype", 100),
        _f("data_value", "decimal", "datavalue"),
        # The unit is read from the misspelt key when present, else the usual one.
        _f("data_value_unit", "text", limit=50, keys=("datavaluunit", "datavalueunit")),
        _f("stratification1", "text", "stratificationcategory1", 100),
    ),
)

VACCINATION = FeedSpec(
    "vaccination",
    VACCINATION_ENDPOINT,
    "vaccination_counts",
    VACCINATION_COUNTS,
    (
        _f("date", "date"),
        _f("location", "text", limit=10),
        _f("mmwr_week", "int"),
        _f("administered_dose1", "bigint", "administered_dose1_recip"),
        _f("series_complete", "bigint", "series_complete_yes"),
        _f("additional_doses", "bigint"),
    ),
)

# A counter that the vaccination feed sends but its table doesn't hold.
DISTRIBUTED = _f("distributed", "bigint")

# Vaccine doses distributed, which the vaccination endpoint reports beside its counters.
DOSE_SUPPLY = FeedSpec(
    "dose_supply",
    VACCINATION_ENDPOINT,
    "dose_supply",
    T.StructType(
        _STAMP
        + [
            T.StructField("date", T.DateType()),
            T.StructField("location", T.StringType()),
            T.StructField("distributed", T.LongType()),
        ]
    ),
    (_f("date", "date"), _f("location", "text", limit=10), DISTRIBUTED),
)

# The feeds that every load reads unless told otherwise.
FEEDS: dict[str, FeedSpec] = {s.name: s for s in (COVID_DEATHS, CHRONIC_DISEASE, VACCINATION)}

# Roll-up jurisdictions left out of per-state death reports.
DEATH_ROLLUP_STATES = ("United States", "Puerto Rico", "New York City")
# Roll-up age groups left out of per-age reports.
ROLLUP_AGE_GROUPS = ("All Ages", "Not stated")
# National and territory location codes left out of per-state vaccination reports.
VACCINATION_ROLLUP_LOCATIONS = ("US", "PR", "VI", "GU", "MP", "AS", "FM", "MH", "PW")
# The value type the prevalence reports read, compared exactly.
AGE_ADJUSTED_PREVALENCE = "Age-adjusted prevalence"
