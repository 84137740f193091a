"""Schemas and per-service presets for taxi trip data.

Two source dialects exist: yellow files have 18 columns with ``tpep_*`` times; green files
have 20 columns with ``lpep_*`` times, ``ehail_fee`` and ``trip_type`` in a different order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Monthly yellow file columns, in file order.
YELLOW_SOURCE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Monthly green file columns, in file order.
GREEN_SOURCE_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Types used when a file is read by header name: ids and counts become 64-bit integers so a
# missing id stays NULL instead of turning the column into fractions.
BY_NAME_TYPES: dict[str, DataType] = {
    "VendorID": LongType(),
    "passenger_count": LongType(),
    "RatecodeID": LongType(),
    "PULocationID": LongType(),
    "DOLocationID": LongType(),
    "payment_type": LongType(),
    "trip_type": LongType(),
    "tpep_pickup_datetime": TimestampNTZType(),
    "tpep_dropoff_datetime": TimestampNTZType(),
    "lpep_pickup_datetime": TimestampNTZType(),
    "lpep_dropoff_datetime": TimestampNTZType(),
    "trip_distance": DoubleType(),
    "store_and_fwd_flag": StringType(),
    **{c: DoubleType() for c in MONEY_COLUMNS},
}

# Types of the raw load tables: ids are kept as the text of the integer, counts as int.
_LOAD_TYPES: dict[str, DataType] = {
    "VendorID": StringType(),
    "RatecodeID": StringType(),
    "PULocationID": StringType(),
    "DOLocationID": StringType(),
    "store_and_fwd_flag": StringType(),
    "passenger_count": IntegerType(),
    "payment_type": IntegerType(),
    "trip_type": IntegerType(),
    "trip_distance": DoubleType(),
    "tpep_pickup_datetime": TimestampNTZType(),
    "tpep_dropoff_datetime": TimestampNTZType(),
    "lpep_pickup_datetime": TimestampNTZType(),
    "lpep_dropoff_datetime": TimestampNTZType(),
    **{c: DoubleType() for c in MONEY_COLUMNS},
}


def struct_of(columns: list[str], types: dict[str, DataType]) -> StructType:
    return StructType([StructField(c, types[c], True) for c in columns])


@dataclass(frozen=True)
class TripService:
    """Everything that differs between the yellow and green trip dialects."""

    name: str
    pickup_col: str
    dropoff_col: str
    source_columns: tuple[str, ...]

    @property
    def load_schema(self) -> StructType:
        """Positional schema of a monthly CSV file as the loader reads it."""
        return struct_of(list(self.source_columns), _LOAD_TYPES)

    @property
    def by_name_schema(self) -> StructType:
        """Schema of the source columns typed by header name."""
        return struct_of(list(self.source_columns), BY_NAME_TYPES)

    @property
    def raw_schema(self) -> StructType:
        """Raw table schema: fingerprint and file name, then the load schema."""
        return StructType(
            [StructField("unique_row_id", StringType(), True),
             StructField("filename", StringType(), True)]
            + list(self.load_schema.fields)
        )

    def file_name(self, month: str) -> str:
        """Name of the monthly CSV file, e.g. ``yellow_tripdata_2019-01.csv``."""
        return f"{self.name}_tripdata_{month}.csv"


YELLOW = TripService("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     tuple(YELLOW_SOURCE_COLUMNS))
GREEN = TripService("green", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                    tuple(GREEN_SOURCE_COLUMNS))
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> TripService:
    try:
        return SERVICES[name.lower()]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None


ZONE_SCHEMA = StructType([
    StructField("locationid", LongType(), True),
    StructField("borough", StringType(), True),
    StructField("zone", StringType(), True),
    StructField("service_zone", StringType(), True),
])

# Seven model features and the label of the tip model; ids are text categories.
TIP_FEATURE_SCHEMA = StructType([
    StructField("passenger_count", LongType(), True),
    StructField("trip_distance", DoubleType(), True),
    StructField("PULocationID", StringType(), True),
    StructField("DOLocationID", StringType(), True),
    StructField("payment_type", StringType(), True),
    StructField("fare_amount", DoubleType(), True),
    StructField("tolls_amount", DoubleType(), True),
])
TIP_LABEL = "tip_amount"
