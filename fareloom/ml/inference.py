"""Batch inference with any model that takes a pandas DataFrame."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from fareloom.services import GREEN
from fareloom.sources.tables import read_table

PredictFn = Callable[[pd.DataFrame], Sequence[float]]

DURATION_FEATURES = (
    "vendorid",
    "lpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)


def apply_model(
    df: DataFrame, input_cols: Sequence[str], model: PredictFn, output_col: str
) -> DataFrame:
    """Add the model's predictions as a double column, converting NaN to null.

    Only ``input_cols`` are sent from the JVM to Python, in Arrow batches. Integer columns are passed to the model as
    pandas nullable integers.
    """

    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nullable_int_dtypes = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}
        for batch in batches:
            predictions = model(
                pa.Table.from_struct_array(batch).to_pandas(
                    types_mapper=nullable_int_dtypes.get
                )
            )
            yield pa.array(predictions, from_pandas=True).cast(pa.float64())

    return df.withColumn(output_col, predict(struct(*input_cols)))


def five_minutes_a_mile(trips: pd.DataFrame) -> pd.Series:
    """Predict trip duration with a baseline of five minutes per mile."""
    return trips["trip_distance"] * 5


def predict_duration_in_batches(
    spark: SparkSession, data_dir: str, model: PredictFn = five_minutes_a_mile
) -> DataFrame:
    """Return the features and predicted duration of every green taxi trip."""
    trips = read_table(spark, data_dir, GREEN.table).select(*DURATION_FEATURES)
    return apply_model(trips, DURATION_FEATURES, model, "predicted_duration")
