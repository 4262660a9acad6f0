"""Deterministic training samples of bounded size, regardless of corpus size."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from deckwise.llm.frames import doc_key, with_join_hint, materialize, sanitize_text


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of full texts as ``doc_key``, ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label``. The ``max_rows`` and ``max_bytes`` budgets are split
    evenly across labels, and ``weight`` is the number of rows each sampled row represents.
    Sampling is hash-based, so it is independent of partitioning. Null ids and labels are dropped,
    and duplicate rows count once. Only keys are shuffled to draw the sample; a second scan fetches
    the texts.
    """
    size = octet_length(sanitize_text()).alias("size")
    keys = docs.select("doc_id", doc_key(docs).alias("doc_key"), size).distinct()
    valid_labels = (
        labels.where(col("label").isNotNull()).select("doc_id", "label").distinct()
    )
    sampled_keys = _stratified_sample_keys(
        materialize(keys.join(valid_labels, "doc_id").drop("doc_id")),
        max_rows,
        max_bytes,
    )
    texts = docs.select(doc_key(docs).alias("doc_key"), sanitize_text().alias("text"))
    return texts.join(broadcast(sampled_keys), "doc_key").dropDuplicates(
        ["doc_key", "label"]
    )


def _stratified_sample_keys(
    keys: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample keys per label, downsampling to slightly over the row budget before collecting."""
    label_counts = materialize(keys.groupBy("label").agg(count("*").alias("total")))
    num_labels = max(label_counts.count(), 1)
    rows_per_label = max_rows // num_labels
    bytes_per_label = max_bytes // num_labels
    candidates = (
        keys.join(with_join_hint(label_counts), "label")
        .withColumn("lot", pmod(xxhash64("doc_key"), lit(1 << 52)) / (1 << 52))
        .where(
            f"lot * total < {rows_per_label + 10 * rows_per_label**0.5} AND size <= {bytes_per_label}"
        )
        .toArrow()
        .sort_by("lot")
    )
    rows = (
        candidates.select(["label", "size", "total"])
        .to_pandas()
        .astype({"size": "int64"})
    )
    sizes_by_label = rows.groupby("label")["size"]
    rows = rows[
        (sizes_by_label.cumcount() < rows_per_label)
        & (sizes_by_label.cumsum() <= bytes_per_label)
    ]
    weights = rows["total"] / rows.groupby("label")["total"].transform("size")
    sampled_keys = candidates.select(["doc_key", "label"]).take(rows.index.to_numpy())
    weighted_keys = sampled_keys.append_column(
        "weight", pa.array(weights, pa.float64())
    )
    return keys.sparkSession.createDataFrame(weighted_keys)
