"""Vector pooling by group. Each dimension is a scalar aggregate, allowing partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.vectors import as_doubles


def mean_vector(vector: ColumnOrName, dim: int) -> Column:
    """Aggregate non-null vectors into their element-wise mean in double precision, or zeros if there are none."""
    vector = as_column(vector)
    means = F.array(*(F.avg(vector[i]) for i in range(dim)))
    return F.when(F.count(vector) > 0, means).otherwise(F.array_repeat(F.lit(0.0), dim))


def pool_vectors(
    df: DataFrame,
    group_col: str,
    vector_col: str,
    dim: int,
    is_unmasked: Column,
    order_col: str,
) -> DataFrame:
    """Return each group's ``members`` count and ``mean_vector``, plus ``masked_mean`` and ``last_vector`` of unmasked rows.

    The last vector is aggregated separately because its array buffer would force the means into a sort-based aggregate.
    """
    vectors_df = df.select(
        group_col,
        order_col,
        vector_col,
        F.when(is_unmasked, F.col(vector_col)).alias("_unmasked"),
    )
    means_df = vectors_df.groupBy(group_col).agg(
        F.count("*").alias("members"),
        mean_vector(vector_col, dim).alias("mean_vector"),
        mean_vector("_unmasked", dim).alias("masked_mean"),
    )
    last_vectors_df = (
        df.filter(is_unmasked)
        .groupBy(group_col)
        .agg(as_doubles(F.max_by(vector_col, order_col)).alias("last_vector"))
    )
    return means_df.join(last_vectors_df, group_col, "left")
