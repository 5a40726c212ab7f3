"""Column roles of a versioned table.

A ``HistorySpec`` names the key, the row-image fields and which of them are tracked. A change to a
tracked field opens a new version; the other image fields are carried along unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class HistorySpec:
    key: str
    image: tuple[str, ...]
    tracked: tuple[str, ...]
    image_types: tuple[T.DataType, ...]
    # Column order of the flattened (silver) table; fields are always resolved by name.
    silver_order: tuple[str, ...]

    @property
    def carried(self) -> tuple[str, ...]:
        return tuple(c for c in self.image if c != self.key and c not in self.tracked)

    @property
    def non_key(self) -> tuple[str, ...]:
        return tuple(c for c in self.image if c != self.key)

    @property
    def image_type(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in zip(self.image, self.image_types)])

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.image + ("valid_from", "valid_to", "is_current")

    @property
    def history_type(self) -> T.StructType:
        return T.StructType(
            list(self.image_type.fields)
            + [
                T.StructField("valid_from", T.TimestampType(), True),
                T.StructField("valid_to", T.TimestampType(), True),
                T.StructField("is_current", T.BooleanType(), True),
            ]
        )

    @property
    def envelope_type(self) -> T.StructType:
        """The change-log row: capture sequence, landing batch, op code, both images, event time."""
        return T.StructType(
            [
                T.StructField("seq", T.LongType(), True),
                T.StructField("batch_id", T.IntegerType(), True),
                T.StructField("op", T.StringType(), True),
                T.StructField("before", self.image_type, True),
                T.StructField("after", self.image_type, True),
                T.StructField("ts_ms", T.LongType(), True),
            ]
        )

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return self.silver_order + ("event_ts", "seq", "batch_id")


# The taxi-trip row image: key, carried pickup/dropoff times, tracked fare, distance and ZIPs.
TRIPS = HistorySpec(
    key="trip_id",
    image=(
        "trip_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "fare_amount",
        "trip_distance",
        "pickup_zip",
        "dropoff_zip",
    ),
    tracked=("fare_amount", "trip_distance", "pickup_zip", "dropoff_zip"),
    image_types=(
        T.StringType(),
        T.TimestampType(),
        T.TimestampType(),
        T.DoubleType(),
        T.DoubleType(),
        T.StringType(),
        T.StringType(),
    ),
    silver_order=(
        "trip_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "pickup_zip",
        "dropoff_zip",
    ),
)

# The raw trip columns, in the order they are hashed into the content key.
TRIP_KEY_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
)

# Valid change-log op codes: create, update, delete. Case matters.
CHANGE_OPS = ("c", "u")
ALL_OPS = ("c", "u", "d")
