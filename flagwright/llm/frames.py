"""DataFrame helpers for enriching documents that may have null or duplicate IDs and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.scaling import broadcast_if_small, with_pushdown_barrier
from flagwright.workspace import materialize


def unused_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_identity() -> Column:
    """Return the composite key that identifies a document: its nullable ID and a hash of its text.

    The key is cast to the type it would have in a stored table. Otherwise, joining with such a table would add a cast
    and another shuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id:long, variant:long>"
    )


def document_sort_key(doc_key: Column) -> Column:
    """Return a sort key that orders document keys by ID, nulls last. Its `doc` field holds the original key."""
    return F.struct(doc_key["doc_id"].isNull().alias("unnamed"), doc_key.alias("doc"))


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, evaluating it only once."""
    struct_col = unused_column_name(docs, "record")
    df = with_pushdown_barrier(docs, struct_col, struct_expr)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_lookup(docs: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table whose first column is a unique key matching `join_key`. Unmatched rows get nulls."""
    key_col, (lookup_key_col, *value_cols) = (
        unused_column_name(docs, "key"),
        lookup_df.columns,
    )
    keyed_docs = docs.withColumn(key_col, join_key).drop(*value_cols)
    return keyed_docs.join(
        lookup_df.withColumnRenamed(lookup_key_col, key_col), key_col, "left"
    ).drop(key_col)


def prepare_lookup(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a skewed join.

    Broadcast it if its measured size is small. Otherwise materialize it, because adaptive query execution can split
    hot keys in a join with a table, but not in a join with an aggregate.
    """
    lookup_df = broadcast_if_small(agg_df)
    return materialize(agg_df) if lookup_df is agg_df else lookup_df
