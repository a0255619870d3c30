"""Reading the service-desk and billing tables, with schema checks.

A *source* is either a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``, a file or a partitioned folder) or a
:class:`JdbcSource` pointing at the operational database.  Readers only
check that the columns the reports need exist with a compatible type;
extra columns are allowed and flow through untouched.  Catalyst prunes
the scan to the columns a query uses and pushes its filters into the
Parquet reader or the JDBC ``WHERE`` clause.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Required columns per table and the type family each must have.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "service_desk": {
        "recid": "integral",
        "sd_number": "string",
        "sd_source_lists_recid": "integral",
        "requestor_contacts_recid": "integral",
    },
    "service_desk_activity": {
        "recid": "integral",
        "service_desk_recid": "integral",
        "activity_type": "string",
        "modified_date": "timestamp_ntz",
    },
    "lists": {"recid": "integral", "value": "string"},
    "contacts": {"recid": "integral", "last_name": "string", "dept_hierarchy_recid": "integral"},
    "dept_hierarchy": {"recid": "integral", "name": "string"},
    "activity_assignees": {"recid": "integral", "team": "string"},
    "accounts": {"recid": "integral", "customer_contacts_recid": "integral", "dept_hierarchy_recid": "integral",
                 "service": "string"},
    "bills": {
        "recid": "integral",
        "bill_date": "date",
        "test_bill": "integral",
        "call_count": "integral",
        "total": "decimal",
    },
    "bill_details": {
        "recid": "integral",
        "bill_year": "integral",
        "bill_month": "integral",
        "revenue_object_code_desc": "string",
        "cost": "decimal",
    },
}

TICKET_TABLES = ("service_desk", "service_desk_activity", "lists", "contacts", "dept_hierarchy")
BILLING_TABLES = ("bills", "bill_details")


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class JdbcSource:
    """An operational database reached over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper,
    partitions)`` so that large tables are read by many tasks in parallel.
    """

    url: str
    properties: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)


def _type_ok(dtype: T.DataType, family: str) -> bool:
    if family == "integral":
        return isinstance(dtype, INTEGRAL)
    if family == "string":
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if family == "timestamp_ntz":
        return isinstance(dtype, T.TimestampNTZType)
    if family == "date":
        return isinstance(dtype, T.DateType)
    if family == "decimal":
        return isinstance(dtype, T.DecimalType)
    raise ValueError(family)


def check_schema(df: DataFrame, table: str, required: dict[str, str] | None = None) -> DataFrame:
    """Fail with the table and column named when a required column is unusable."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    fields = {f.name.lower(): f for f in df.schema.fields}
    for column, family in required.items():
        f = fields.get(column)
        if f is None:
            raise SchemaError(f"table {table}: required column {column} is missing")
        if not _type_ok(f.dataType, family):
            raise SchemaError(
                f"table {table}: column {column} has type {f.dataType.simpleString()}, "
                f"expected {family}")
    return df


def read_table(spark: SparkSession, source, name: str, check: bool = True) -> DataFrame:
    """Read one table from a Parquet folder or a JDBC source and check it."""
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url)
        reader = reader.option("dbtable", source.table_names.get(name, name))
        reader = reader.option("preferTimestampNTZ", "true")
        for key, value in source.properties.items():
            reader = reader.option(key, value)
        if name in source.partitioning:
            column, lower, upper, parts = source.partitioning[name]
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
        df = reader.load()
        df = df.toDF(*[c.lower() for c in df.columns])
    else:
        df = spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")
    return check_schema(df, name) if check and name in REQUIRED_COLUMNS else df


@dataclass
class TicketTables:
    """The five ticket tables, as read from one source."""

    service_desk: DataFrame
    activity: DataFrame
    lists: DataFrame
    contacts: DataFrame
    dept: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source) -> "TicketTables":
        return cls(*(read_table(spark, source, n) for n in TICKET_TABLES))


def read_bills(spark: SparkSession, source) -> DataFrame:
    """Bills with their account, which only the series per account need."""
    return check_schema(read_table(spark, source, "bills"), "bills", {"account_recid": "integral"})


def read_bill_details(spark: SparkSession, source) -> DataFrame:
    return read_table(spark, source, "bill_details")
