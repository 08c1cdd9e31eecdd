"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import ensure_checkpoint_dir

# The six ASCII white-space characters; words are runs of anything else.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder; later steps and retries read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (NULL as empty) of ``documents``, as ``doc_id`` and ``text``.

    Further columns stay behind, so that none of them can clash with what an
    operator computes.
    """
    return documents.select(F.col(id_col).alias("doc_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def map_texts(df: DataFrame, function: Callable[[str], tuple], schema: str) -> DataFrame:
    """``doc_id`` plus the values that ``function`` returns for each whole text.

    ``schema`` names those values.  Rows stream through in Arrow batches, so a
    task holds one batch of texts at a time.
    """
    out = df.sparkSession.createDataFrame([], f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {schema}")
    names = out.columns[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(function(text.as_py()) for text in batch.column("text")), strict=True)
            columns = [list(v) for v in values] or [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, type=t) for v, t in zip(columns, types, strict=True))],
                ["doc_id", *names])

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(field.dataType) for field in out.schema.fields[1:]]
    return df.select("doc_id", "text").mapInArrow(run, out.schema)
