"""Join a large table with a lookup DataFrame that is usually small but unbounded in size.

A broadcast join avoids shuffling the large table, and with it any key skew. However, Spark
estimates the size of an aggregate from the size of its input. It therefore plans a shuffle join
even for a small result, such as the latest run per instance, and has already shuffled the large
side by the time runtime statistics are available. Measuring the lookup first avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncgauge.storage.scratch import save_step

MAX_BROADCAST_SETTING = "spark.syncgauge.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per row and per field, excluding string and binary data.
_ROW_BYTES, _FIELD_BYTES = 40, 16

# Maximum number of id ranges pushed down to a scan. They exclude the widest gaps between lookup ids.
_MAX_RANGES = 16

# Ids of larger lookups are summarised in log-scale bins of this relative width (about 11,000 at most).
_MAX_FETCHED_ROWS, _BIN_WIDTH = 10_000, 1 / 128


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` (flat schema only) if its size is within the session's limit.

    Larger DataFrames are prepared for a shuffle join in which Spark can split skewed partitions.
    Measuring the size evaluates `df`, so materialize it first if it is expensive. Measurement is
    skipped when Spark would broadcast it automatically.
    """
    query_execution = df._jdf.queryExecution()
    threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if query_execution.optimizedPlan().stats().sizeInBytes() <= threshold:
        return df
    return _prepare_for_join(df, df.agg(_estimate_size_bytes(df)).first()[0] or 0)


def join_by_id(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or semi join `df` to `lookup`; the last join key is an integer id `df` is clustered by.

    Adds a range filter covering the lookup's ids. The join already implies it, but the filter is
    pushed down to the scan, which can then skip files and row groups outside the ranges. A small
    lookup is evaluated only once.
    """
    id_col = F.col(keys[-1])
    lookup = lookup.filter(id_col.isNotNull())
    arrow_table = lookup.limit(_MAX_FETCHED_ROWS + 1).toArrow()
    if len(arrow_table) <= _MAX_FETCHED_ROWS:
        min_ids = max_ids = sorted(arrow_table[keys[-1]].unique().to_pylist()) or [0]
        size = arrow_table.nbytes + len(arrow_table) * (
            _ROW_BYTES + _FIELD_BYTES * arrow_table.num_columns
        )
        lookup = lookup.sparkSession.createDataFrame(arrow_table, lookup.schema)
    else:
        bin_id = F.signum(id_col) * F.floor(
            F.log1p(F.abs(id_col.cast("double"))) / _BIN_WIDTH
        )
        bins = (
            lookup.groupBy(bin_id)
            .agg(F.min(id_col), F.max(id_col), _estimate_size_bytes(lookup))
            .collect()
        )
        _, min_ids, max_ids, bin_sizes = zip(*sorted(bins))
        size = sum(bin_sizes)

    indices_by_gap = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(min_ids)]
    predicates = (
        f"`{keys[-1]}` BETWEEN {min_ids[start]} AND {max_ids[end - 1]}"
        for start, end in zip(splits, splits[1:])
    )
    pruned = df.filter(" OR ".join(predicates))
    return pruned.join(_prepare_for_join(lookup, size), list(keys), how)


def _estimate_size_bytes(df: DataFrame) -> Column:
    lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_overhead = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    return F.sum(sum(map(F.zeroifnull, lengths), row_overhead))


def _prepare_for_join(df: DataFrame, size: int) -> DataFrame:
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    if size <= int(max_bytes):
        return F.broadcast(df)
    # Spark splits a skewed key only if both join sides read directly from a shuffle. An aggregate
    # on the join key would share its shuffle with the join and sit between the two.
    has_exchange = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return save_step(df) if has_exchange else df
