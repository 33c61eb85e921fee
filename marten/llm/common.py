"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marten.session import run_dir

TOKENIZER_ENV = "TOKENIZER_DIR"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Later stages start from the files, so a lost executor costs one stage and
    not the whole lineage.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ[TOKENIZER_ENV], name)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``; NULL ids go to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds), F.lit(0))


def labelled_sample(docs: DataFrame, label: str, per_label: int, longest: int) -> pd.DataFrame:
    """A bounded sample of labelled texts for fitting a model on the driver.

    About ``per_label`` rows of each label are taken by a hash of the text, so
    the choice does not depend on partitioning; texts of over ``longest``
    characters are left out, which bounds the bytes as well as the rows.
    """
    usable = docs.where(F.col(label).isNotNull() & (F.length("text") <= longest))
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], label: []})
    position = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    picked = usable.where(position < share).select("text", label).toPandas()
    return picked.sort_values([label, "text"], ignore_index=True)


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut an Arrow batch into runs of rows of about ``max_bytes`` of text each; NULL becomes ''."""
    texts = batch.column(column)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        part = batch.slice(start, end - start)
        yield part, [t or "" for t in part.column(column).to_pylist()]
        start = end
