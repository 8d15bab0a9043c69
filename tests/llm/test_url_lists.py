"""Test the as-of join against a Python replay of the URL list history. All hosts are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns
from tests.rows import timestamp_at_day, physical_plan, collect_sorted_tuples
from vitaweave.llm import queries
from vitaweave.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    validity_intervals,
)


@pytest.fixture(scope="module")
def captures(frame):
    schema = "page_id long, url string, fetched_at timestamp"
    return lambda *rows: with_clashing_columns(
        frame(schema, *rows).withColumn("verdict", lit("old"))
    )


@pytest.fixture(scope="module")
def history(frame):
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return lambda *rows: with_clashing_columns(frame(schema, *rows))


def reference_url_status(changes, host: str, path: str, as_of) -> str:
    def sort_key(change) -> tuple:
        return change[3], ACTIONS.index(change[2]), change[4] or timestamp_at_day(999)

    active_rules = []
    for _, pattern, action, _, expires_at in {
        c[:2]: c for c in sorted(changes, key=sort_key) if c[3] <= as_of
    }.values():
        pattern_host, slash, pattern_path = pattern.partition("/")
        is_match = f".{host}".endswith(f".{pattern_host}") and f"{path}/".startswith(
            f"{slash}{pattern_path}/"
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or as_of < expires_at)
        ):
            active_rules.append((len(pattern_host), len(pattern_path), action))
    return max(active_rules, default=["unlisted"])[-1]


def test_verdicts_match_history_replay(captures, history, many_partitions):
    rng = random.Random(0)
    hosts = ["a.test", "www.a.test", "xa.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    changes = [
        (
            rng.choice("LM"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            timestamp_at_day(start_day),
            expires_at,
        )
        for start_day in rng.choices(range(30), k=120)
        for expires_at in [
            rng.choice([None, timestamp_at_day(start_day + rng.randint(-1, 5))])
        ]
    ]
    fetches = [
        (
            rng.choice([*hosts, "m.a.test"]),
            rng.choice(paths),
            timestamp_at_day(rng.randint(-2, 32)),
        )
        for _ in range(600)
    ]
    rows = [
        (n, f"https://{host}{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    classified_df = classify_captures(captures(*rows), history(*changes))
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (n, reference_url_status(changes, *fetch)) for n, fetch in enumerate(fetches)
    ]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan(classified_df)
    )


def test_validity_intervals_match_expected_values(history):
    changes = [
        ("block", timestamp_at_day(1)),
        ("block", timestamp_at_day(1)),
        ("remove", timestamp_at_day(3)),
        ("block", timestamp_at_day(5), timestamp_at_day(6)),
        ("allow", timestamp_at_day(8)),
    ]
    invalid_rows = [
        (),
        ("L", None, "block", timestamp_at_day(1)),
        ("L", "b.test", "ban", timestamp_at_day(1)),
        ("L", "b.test", "block", None),
    ]
    intervals_df = validity_intervals(
        history(*((None, "A.test/x/", *change) for change in changes), *invalid_rows)
    )
    expected = [
        ("allow", timestamp_at_day(8), None),
        ("block", timestamp_at_day(1), timestamp_at_day(3)),
        ("block", timestamp_at_day(5), timestamp_at_day(6)),
    ]
    assert collect_sorted_tuples(intervals_df) == [
        ("", "a.test", "/x", *interval) for interval in expected
    ]


def test_edge_case_captures(captures, history):
    verdict_by_url = {
        " HTTP://user:pw@Sub.A.Test.:8080/x/?q=1#top": "block",
        "a.test": "block",
        "//" + "x." * 50_000 + "a.test" + "/y" * 50_000: "block",
        "http://[::1]:80/": "block",
        "https://a.test@b.test/": "unlisted",
        "https://b.test/a.test?u=x@a.test": "unlisted",
        "": "no_host",
        None: "no_host",
    }
    rows = [
        *((n, url, timestamp_at_day(2)) for n, url in enumerate(verdict_by_url)),
        (1, "a.test", timestamp_at_day(2)),
        (None, "a.test", None),
    ]
    history_df = history(
        ("L", "a.test", "block", timestamp_at_day(2)),
        ("L", "[::1]", "block", timestamp_at_day(0)),
    )
    expected = sorted([*enumerate(verdict_by_url.values()), (1, "block")])
    assert collect_sorted_tuples(
        classify_captures(captures(*rows), history_df), "page_id", "verdict"
    ) == [(None, "undated"), *expected]
    assert collect_sorted_tuples(drop_blocked(captures(*rows), history_df)) == [
        (*row, "old", *CLASHING_COLUMNS) for row in (rows[-1], *rows[4:8])
    ]


def test_matching_normalizes_urls_and_respects_query_parameters(
    spark, captures, history, tmp_path
):
    patterns = [
        "a.test/bad",
        "bücher.test",
        "xn--caf-dma.test/%C3%A9",
        "a.test/watch?v=bad",
        "a.test?y=2&x=1",
    ]
    blocked = [
        *(
            f"a.test{path}"
            for path in (
                "/%62ad/x",
                "/ok/../bad/x",
                "//bad/x",
                "/./bad",
                "\\bad",
                "/../%2e%2E/bad/.",
            )
        ),
        *("xn--bcher-kva.test", "www.B%C3%9Ccher.test", "café.test/é/"),
        *("a.test/watch/?t=1&v=b%61d#x", "a.test/?x=1&y=2", "a.test/bad?100%"),
    ]
    unlisted = [
        *(
            f"a.test{path}"
            for path in (
                "/bad/..",
                "/.bad",
                "/bad+",
                "/%zzbad",
                "/watch?v=good",
                "/watch?v=badge",
            )
        ),
        *(
            "a.test/watch",
            "a.test/watch%3Fv=bad",
            "a.test/watch/x?v=bad",
            "a.test?x=1",
            "é" * 99 + ".test",
        ),
    ]
    rows = [
        (n, f"https://{url}", timestamp_at_day(1))
        for n, url in enumerate(blocked + unlisted)
    ]
    captures(*rows).write.parquet(str(tmp_path / "captures.parquet"))
    history(
        *(("L", pattern, "block", timestamp_at_day(0)) for pattern in patterns)
    ).write.parquet(str(tmp_path / "url_lists.parquet"))
    actual = dict(
        collect_sorted_tuples(
            queries.capture_verdicts(spark, str(tmp_path)), "url", "verdict"
        )
    )
    assert actual == {
        url: "block" if n < len(blocked) else "unlisted" for n, url, _ in rows
    }


def test_empty_tables(captures, history):
    assert (
        collect_sorted_tuples(
            classify_captures(
                captures(), history(("L", "a.test", "block", timestamp_at_day(0)))
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        classify_captures(captures((1, "a.test", timestamp_at_day(0))), history()),
        "verdict",
    ) == [("unlisted",)]
