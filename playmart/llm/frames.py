"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arrays import to_large_string_array, iter_text_slices
from playmart.operators.joins import skewed_join
from playmart.operators.ranking import first_per_group


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key_col``, dropping null keys.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.where(F.col(key_col).isNotNull())
    if df.groupBy(key_col).count().where("count > 1").isEmpty():
        return df
    rank_col = unique_column_name(df)
    window = Window.partitionBy(key_col).orderBy(
        F.desc(order_col), F.to_json(F.struct("*"))
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    temp_col = unique_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def with_text_columns(
    docs: DataFrame,
    batch_fn: Callable[[pa.LargeStringArray], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``batch_fn`` to bounded batches of texts.

    ``batch_fn`` returns one array per column. Only the text is sent to Python, with no shuffle.
    """
    schema = ddl_to_arrow_schema(output_ddl)

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def compute_columns(batch: pa.Array) -> pa.Array:
        texts = to_large_string_array(batch)
        tables = [
            pa.table(list(batch_fn(texts[row_slice])), schema=schema)
            for row_slice in iter_text_slices(texts)
        ]
        return (
            pa.concat_tables([schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return with_struct_fields(
        docs, compute_columns.asNondeterministic()(valid_utf8_text()), schema.names
    )


def sample_balanced_by_label(
    docs: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``labels_df`` for training, as ``doc_id``, ``text`` and ``label``.

    Labels are represented about equally, provided they have enough rows. Sampling is deterministic
    by id and happens before any text is read.
    """
    labels_df = labels_df.select("doc_id", "label").dropna().distinct()
    with_counts_df = skewed_join(
        labels_df, labels_df.groupBy("label").count(), ["label"]
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double") * F.col(
        "count"
    )
    sampled_df = (
        with_counts_df.orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    texts_df = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    # Keep one text per id and label, so that duplicate ids can't exceed the row limit.
    return first_per_group(texts_df, ["doc_id", "label"], [F.desc("text")])
