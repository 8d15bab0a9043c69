"""Compare each re-uploaded CV with its previous version."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from vitaweave.operators.ranking import with_running_aggregates
from vitaweave.operators.skew import lookup_join


class Items(NamedTuple):
    """Items of one kind: ``found`` has a ``cv_id, rule_id, item`` row per occurrence, ``examined`` the CVs checked."""

    found: DataFrame
    examined: DataFrame


def find_reuploads(files: DataFrame) -> DataFrame:
    """Return ``cv_id, previous_cv_id`` for every upload of a file path after the first."""
    order_cols = ["uploaded_at", "cv_id"]
    with_previous = with_running_aggregates(
        files.select("file_path", *order_cols),
        ["file_path"],
        order_cols,
        maxima={"last": struct(*order_cols)},
    )
    return with_previous.selectExpr("cv_id", "last.cv_id AS previous_cv_id").dropna()


def diff_items(pairs: DataFrame, **items_by_kind: Items) -> DataFrame:
    """Compare item counts between the version pairs from :func:`find_reuploads`.

    Returns ``cv_id, previous_cv_id, kind, rule_id, item, old_count, new_count, movement``.
    An item whose count changed is marked ``added`` or ``removed``. If either version was not examined
    for a kind, the pair gets a single ``unknown`` row, since all its items would otherwise appear changed.
    """
    return reduce(
        DataFrame.unionByName,
        (
            _diff_item_counts(pairs, kind, items)
            for kind, items in items_by_kind.items()
        ),
    )


def _diff_item_counts(pairs: DataFrame, kind: str, items: Items) -> DataFrame:
    pair_keys = ["cv_id", "previous_cv_id"]
    item_keys = ["rule_id", "item"]
    versions = pairs.selectExpr(
        *pair_keys, "stack(2, previous_cv_id, 0, cv_id, 1) AS (version, is_new)"
    )
    unexamined_pairs = (
        versions.join(
            items.examined.selectExpr("cv_id AS version"), "version", "left_anti"
        )
        .select(*pair_keys)
        .distinct()
    )
    item_counts = items.found.groupBy(col("cv_id").alias("version"), *item_keys).count()
    pair_counts = (
        lookup_join(
            item_counts,
            versions.join(unexamined_pairs, pair_keys, "left_anti"),
            "version",
        )
        .groupBy(*pair_keys, *item_keys)
        .agg(
            expr("sum(count * (1 - is_new)) AS old_count"),
            expr("sum(count * is_new) AS new_count"),
        )
    )
    changes = (
        pair_counts.filter("old_count != new_count")
        .unionByName(unexamined_pairs, allowMissingColumns=True)
        .fillna("")
    )
    old_count = col("old_count")
    new_count = col("new_count")
    change_type = (
        when(new_count > old_count, "added")
        .when(new_count < old_count, "removed")
        .otherwise("unknown")
    )
    return changes.select(
        *pair_keys,
        lit(kind).alias("kind"),
        *item_keys,
        old_count,
        new_count,
        change_type.alias("movement"),
    )
