"""Exact prefix filtering for texts that are similar but not near duplicates, such as thousands sharing a template.

With a group's shingles sorted rarest first, the overlap of two sets is bounded by the number of shingles
remaining in either from their first common shingle on (Xiao, Wang, Lin and Yu, 2008). That shingle must
therefore fall in the prefix of both sets, and the larger the other set, the shorter the prefix. Template
shingles sort last, so they yield a candidate pair only if they alone could meet the similarity threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, row_number, sort_array

from vitaweave.llm.arrays import Batches, flatten_bytes
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

_SHINGLE = ["group", "shingle"]
_MEMBER = ["group", "part", "key"]


def with_routes(percent: int, members: DataFrame) -> DataFrame:
    """Return the members that may be ``percent`` similar to a member in another ``part`` of their ``group``.

    ``members`` must be materialized and have ``key`` and ``shingles`` columns. Adds ``routes``, the parts
    containing candidates, and ``early``, the sorted prefix shingles, at least one of which every match shares.
    """
    schema = "group long, part long, key long, size long, shingle long"
    shingles_df = members.select(*_MEMBER, "shingles").mapInArrow(
        _explode_shingles, schema
    )
    shared_df = lookup_join(
        shingles_df,
        stage(shingles_df.groupBy(*_SHINGLE).count().filter("count > 1")),
        _SHINGLE,
    )
    frequency_window = Window.partitionBy(*_MEMBER).orderBy(desc("count"), "shingle")
    ranked_df = shared_df.withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    prefixes_df = stage(
        ranked_df.filter(100 * col("remaining") >= percent * col("size"))
    )

    can_match = (100 + percent) * col("remaining") >= percent * (
        col("size") + col("smallest")
    )
    min_size = F.min("size").alias("smallest")
    filtered_df = lookup_join(
        prefixes_df, prefixes_df.groupBy(*_SHINGLE).agg(min_size), _SHINGLE
    ).filter(can_match)
    pruned_prefixes_df = stage(filtered_df.drop("smallest"))
    part_min_sizes_df = pruned_prefixes_df.groupBy(
        *_SHINGLE, col("part").alias("route")
    ).agg(min_size)
    candidates_df = lookup_join(pruned_prefixes_df, part_min_sizes_df, _SHINGLE).filter(
        can_match & (col("route") != col("part"))
    )
    aggregations = collect_set("route").alias("routes"), sort_array(
        collect_set("shingle")
    ).alias("early")
    return stage(
        members.join(candidates_df.groupBy(*_MEMBER).agg(*aggregations), _MEMBER)
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["shingles"])
        sizes = np.diff(offsets) // 8
        member_columns = {
            name: batch[name].to_numpy().repeat(sizes) for name in _MEMBER
        }
        yield pa.record_batch(
            {
                **member_columns,
                "size": sizes.repeat(sizes),
                "shingle": data.view(np.int64),
            }
        )
