"""Queries for the job catalog after applying the feed, and the downstream effects of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from vitaweave.plans.texts import with_texts
from vitaweave.queries.runs import split_by_sequence
from vitaweave.sources.schemas import LISTING_SCHEMA
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables
