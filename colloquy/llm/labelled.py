"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """A fixed part number for each id: the CRC-32 of its decimal text modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % parts


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` labelled ids of each class.

    Ids are taken in the order of their hash. Only these few ids are broadcast,
    so the texts are read but not exchanged. Ids with contradicting labels and
    null labels teach nothing and are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(id_col).agg(F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other")
    order = F.xxhash64(id_col)
    chosen = [known.where(F.col("label") == value).orderBy(order, id_col).limit(per_class) for value in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).select(F.col(id_col).alias("_labelled"), "label")
    return docs.join(F.broadcast(ids), docs[id_col] == F.col("_labelled")).select(F.coalesce(docs[text_col], F.lit("")).alias("text"), "label")
