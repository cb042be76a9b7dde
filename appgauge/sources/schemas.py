"""Source table definitions and schema validation."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and required columns. Extra columns are ignored."""

    name: str
    schema: StructType

    @property
    def holds_events(self) -> bool:
        return "time" in self.schema.names

    def check(self, actual_schema: StructType) -> None:
        """Validate a schema, reporting all missing or mistyped columns in one ``SchemaError``."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        errors = []
        for field in self.schema:
            actual = actual_types.get(field.name)
            expected = field.dataType
            if actual is None:
                errors.append(f"{field.name} is missing")
            elif actual != expected and (actual, expected) != (
                TimestampType(),
                TIMESTAMP_NTZ,
            ):
                errors.append(
                    f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


FEED_EVENT_SCHEMA = struct_of(
    user_id=BIGINT,
    post_id=BIGINT,
    action=TEXT,
    time=TIMESTAMP_NTZ,
    gender=INT,
    age=INT,
    country=TEXT,
    os=TEXT,
    source=TEXT,
    exp_group=INT,
)
MESSAGE_EVENT_SCHEMA = struct_of(
    user_id=BIGINT, receiver_id=BIGINT, time=TIMESTAMP_NTZ, gender=INT, age=INT, os=TEXT
)
LOADED_AT = StructField("loaded_at", TIMESTAMP_NTZ)
EVENT_DATE = StructField("event_date", DATE)
_EXPORT_LINE_SCHEMA = struct_of(line_id=BIGINT, file_name=TEXT, body=TEXT)

FEED = Table("feed_actions", StructType([*FEED_EVENT_SCHEMA, LOADED_AT]))
MESSAGES = Table("message_actions", StructType([*MESSAGE_EVENT_SCHEMA, LOADED_AT]))
RETEST = Table("retest_actions", FEED_EVENT_SCHEMA)
FEED_EXPORT = Table("feed_export", _EXPORT_LINE_SCHEMA)
MESSAGE_EXPORT = Table("message_export", _EXPORT_LINE_SCHEMA)
EXPERIMENTS = Table(
    "experiments",
    struct_of(
        experiment_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
        control_group=INT,
        treatment_group=INT,
    ),
)
CAMPAIGNS = Table(
    "campaigns", struct_of(campaign_id=BIGINT, launch_date=DATE, source=TEXT)
)
JOB_RUNS = Table(
    "job_runs",
    struct_of(run_id=BIGINT, job=TEXT, started_at=TIMESTAMP_NTZ, status=TEXT),
)
