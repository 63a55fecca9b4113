"""The three taxi services and their trip file schemas, with columns in file order."""

from collections.abc import Mapping
from dataclasses import dataclass

# Column names as used in file headers and messages, for columns that are not all lower case.
PUBLISHED_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "sr_flag": "SR_Flag",
}


def published_name(column: str) -> str:
    """Return the column name as it appears in file headers and messages."""
    return PUBLISHED_NAMES.get(column, column)


@dataclass(frozen=True)
class Service:
    """A taxi service's name, timestamp columns and schema. ``layout`` maps columns to SQL types, in file order."""

    name: str
    pickup: str
    dropoff: str
    layout: Mapping[str, str]

    @property
    def table(self) -> str:
        """The name of the raw trips table."""
        return f"{self.name}_trips"

    @property
    def standard_time_names(self) -> dict[str, str]:
        """The mapping from the service's timestamp columns to their standard, unprefixed names."""
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}

    @property
    def header(self) -> str:
        """The CSV header row."""
        return ",".join(map(published_name, self.layout))

    def file_name(self, month: str) -> str:
        """Return the canonical file name for a ``yyyy-MM`` delivery, even if it arrived as multiple files."""
        return f"{self.name}_tripdata_{month}.csv"


YELLOW = Service(
    "yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    layout={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp",
        "tpep_dropoff_datetime": "timestamp",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
)

GREEN = Service(
    "green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    layout={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp",
        "lpep_dropoff_datetime": "timestamp",
        "store_and_fwd_flag": "string",
        "ratecodeid": "bigint",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
)

FOR_HIRE = Service(
    "fhv",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    layout={
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp",
        "dropoff_datetime": "timestamp",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "string",
    },
)

METERED_SERVICES = (GREEN, YELLOW)
SERVICES = {service.name: service for service in (GREEN, YELLOW, FOR_HIRE)}
