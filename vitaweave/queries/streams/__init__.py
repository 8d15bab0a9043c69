"""Streaming jobs backfilled from stored tables. Each returns its output after processing all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from vitaweave.jobs.matching import fit_shared_model, vectorize_cvs
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables
from vitaweave.streaming import applications
