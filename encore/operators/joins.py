"""Join building blocks that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_extend(df: DataFrame, right: DataFrame, key: str) -> DataFrame:
    extra = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in right.schema.fields if f.name != key]
    return df.selectExpr("*", *extra)


def left_join_skew_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` written so that no key lands in one task.

    Spark's adaptive skew handling splits only the left side of a left outer
    join, and every NULL key hashes to the same shuffle partition. Here the
    matched rows come from an inner join, whose skewed partitions adaptive
    execution splits on either side; unmatched rows come from an anti join
    against the right side's distinct keys (partially aggregated before the
    shuffle); rows with a NULL key skip the join entirely. The union has
    exactly the rows and multiplicities of the plain left join.
    """
    keyed = left.filter(F.col(key).isNotNull())
    matched = keyed.join(right, key, "inner")
    right_keys = right.select(key).filter(F.col(key).isNotNull()).distinct()
    unmatched = _null_extend(keyed.join(right_keys, key, "left_anti"), right, key)
    null_keys = _null_extend(left.filter(F.col(key).isNull()), right, key)
    cols = matched.columns
    return matched.unionByName(unmatched.select(*cols)).unionByName(null_keys.select(*cols))


def left_join_few_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join to a right side in which no key holds many rows, such as an aggregate or an artist's albums.

    Only left-side skew matters then, which adaptive execution splits. Rows
    with a NULL key match nothing; a second join column, from the first other
    column (an id, as a rule), spreads them over all tasks. So one join that reads
    each side once does the work of the three above.
    """
    spread, other = "_spread", next((c for c in left.columns if c != key), key)
    keyed = left.withColumn(spread, F.when(F.col(key).isNull(), F.xxhash64(other)).otherwise(0))
    # Not a plain 0, which the optimizer would turn into a filter.
    return keyed.join(right.withColumn(spread, F.when(F.col(key).isNotNull(), 0).cast("long")), [key, spread], "left").drop(spread)
