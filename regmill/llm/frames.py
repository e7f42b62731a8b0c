"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.llm.words import iter_blocks

ID_BITMAP_SIZE = 1 << 20


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column in small blocks. It must return one value per text."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_blocks(texts):
                yield func(texts[block])

    return F.arrow_udf(map_blocks, return_type)(F.col("text").cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct is wrapped in a generator (`explode`) to prevent Catalyst from re-evaluating it for
    each field and each downstream filter.
    """
    temp_name = f"record_{uuid.uuid4().hex}"
    exploded = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = {
        name: F.col(temp_name)[name]
        for name in exploded.schema[temp_name].dataType.names
    }
    return exploded.withColumns(fields).drop(temp_name)


def split_by_id_bitmap(
    df: DataFrame, target_ids: DataFrame, id_column: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose id may be in `target_ids` and rows whose id definitely is not.

    Membership is tested with a fixed-size hashed bitmap, so an exact join only needs to shuffle the
    first DataFrame. The false positive rate grows with the number of ids.
    """
    id_hash = F.xxhash64(id_column)
    cell = F.pmod(F.shiftright(id_hash, 6), F.lit(ID_BITMAP_SIZE))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = target_ids.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    is_set = (cell == bitmap["cell"]) & (bitmap["bits"].bitwiseAND(bit) != 0)
    return tuple(df.join(F.broadcast(bitmap), is_set, how) for how in ("semi", "anti"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hash, deterministically and regardless of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def get_majority_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a boolean `label` per `doc_id` by majority vote, ignoring nulls. Ties are true."""
    votes = labels.select(
        "doc_id", (F.col(column).cast("int") != 0).cast("int").alias("label")
    )
    return votes.dropna().groupBy("doc_id").agg((F.avg("label") >= 0.5).alias("label"))


def join_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Add `text` to the rows of a `bounded_sample` with a broadcast join on `doc_id`."""
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
