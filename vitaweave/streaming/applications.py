"""Streaming job that scores applications and ranks the top applicants for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitaweave.operators.applications import (
    merge_top_applicants,
    resolve_applications,
    unscorable_applications,
    similarities,
)
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.operators.skew import anti_join_history, semi_join_batch
from vitaweave.plans.matching import MatchPlan, build_posting_index
from vitaweave.plans.texts import filter_tables_by_cvs
from vitaweave.session import materialize
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables
from vitaweave.streaming.runner import start


def start_applicant_leaders(
    applications: DataFrame,
    tables: Tables,
    store: Store,
    k: int = SHORTLIST_LENGTH,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each job's top ``k`` applicants and its applicant count in ``applicant_leaders``.

    Each (CV, job) pair is scored once and recorded in ``scored_pairs``. New pairs are ranked only
    against their job's current top ``k``, regardless of how many applied before. Each micro-batch reads
    the latest CVs and postings, and writes unscorable applications to ``set_aside_applications``.
    """
    scores, leaders, unscorable = map(
        store.table, ("scored_pairs", "applicant_leaders", "set_aside_applications")
    )
    index, indexed_files = build_posting_index(tables), set(
        tables["job_postings"].inputFiles()
    )

    def write_batch(batch_df: DataFrame, run: str) -> None:
        nonlocal index, indexed_files
        current_tables = tables.reopened()
        if (
            current_files := set(current_tables["job_postings"].inputFiles())
        ) != indexed_files:
            index, indexed_files = build_posting_index(current_tables), current_files
        plan = MatchPlan(filter_tables_by_cvs(current_tables, batch_df), index)
        unscored_df = anti_join_history(
            batch_df, scores.read_around(batch_df, "cv_id"), "cv_id", "job_id"
        )
        resolved_df = materialize(
            resolve_applications(unscored_df, plan.postings, plan.texts)
        )
        unscorable.append(unscorable_applications(resolved_df), run)
        models, postings = plan.sides
        new_scores_df = scores.append(
            similarities(
                resolved_df, models, semi_join_batch(postings, resolved_df, "row_pos")
            ),
            run,
        )
        current_leaders_df = leaders.read_or_empty(
            new_scores_df.selectExpr("*", "1 AS leader_rank", "0L AS applicants")
        )
        leaders.upsert(
            merge_top_applicants(current_leaders_df, new_scores_df, k), ["job_id"], run
        )

    return start(applications, store, "applicant_leaders", write_batch, every)
