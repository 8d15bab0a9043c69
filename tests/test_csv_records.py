"""Test CSV record parsing across file splits against Python's CSV reader."""

from __future__ import annotations

import csv
import io
import random

import pytest
from vitaweave.session import session_settings
from vitaweave.sources import csv_records

HEADER = "title,description,requiredSkills"


@pytest.fixture
def small_splits(spark):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def random_csv_record(rng: random.Random) -> str:
    """Generate a three-field record. Quoted fields may look like records, and unquoted fields may contain quotes."""

    def random_field() -> str:
        if rng.random() < 0.4:
            return "x" + "".join(rng.choices('é "', k=rng.randrange(4)))
        fragments = rng.choices(
            ['""', ",", "\n", "\r\n", "\n\n", "a,b,c", ',""'],
            k=rng.choice([1, 4, 4, 4, 9, 200]),
        )
        return f'"{"".join(fragments)}"'

    return ",".join(random_field() for _ in range(3))


def test_unclosed_quote_raises_before_buffering_rest_of_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", 500)
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, 'Cook,"Cooks,Pans', *["a,b,c"] * 200])
    )
    with pytest.raises(ValueError, match="bad_quote.*Cook"):
        csv_records.read_records(spark, str(tmp_path))
