"""Card features for MLlib."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType


def with_features(
    df: DataFrame, num_features: int, indices: Column, values: Column
) -> DataFrame:
    """Add a sparse ``features`` vector from index and value arrays, summing at duplicate indices.

    MLlib itself converts only dense arrays, which would be mostly zeros here.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_rows = batch.num_rows
            index_lists = batch["_indices"]
            flat_indices = (
                index_lists.value_parent_indices().to_numpy() * num_features
                + index_lists.flatten().to_numpy()
            )
            sums = np.bincount(
                flat_indices,
                batch["_values"].flatten().to_numpy(),
                num_rows * num_features,
            )
            nonzero = np.flatnonzero(sums)
            offsets = pa.array(
                np.searchsorted(nonzero, np.arange(num_rows + 1) * num_features),
                pa.int32(),
            )
            # Match the underlying struct schema of VectorUDT; type 0 is sparse.
            vectors = pa.StructArray.from_arrays(
                [
                    np.zeros(num_rows, np.int8),
                    np.full(num_rows, num_features, np.int32),
                    pa.ListArray.from_arrays(
                        offsets, (nonzero % num_features).astype(np.int32)
                    ),
                    pa.ListArray.from_arrays(offsets, sums[nonzero].astype(np.float64)),
                ],
                ["type", "size", "indices", "values"],
            )
            yield batch.drop_columns(["_indices", "_values"]).append_column(
                "features", vectors
            )

    schema = StructType([*df.schema.fields, StructField("features", VectorUDT())])
    return df.withColumns({"_indices": indices, "_values": values}).mapInArrow(
        vectorize, schema
    )
