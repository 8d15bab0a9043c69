"""Test incremental updates to the posting index against a full rebuild and against exact search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.rows import collect_sorted_tuples
from vitaweave.operators.dictionary import TermDictionary


def canonicalize_index(index, vectors_df) -> tuple[list, dict]:
    """Return a representation of the index that is independent of term ID assignment."""
    term_by_id = dict(
        collect_sorted_tuples(index.dictionary.entries, "term_id", "term")
    )
    rows = collect_sorted_tuples(
        vectors_df, "row_pos", "terms", "counts", "base_square"
    )
    assert all(list(term_ids) == sorted(set(term_ids)) for _, term_ids, _, _ in rows)
    vectors_by_row = {
        row_pos: (
            dict(zip(map(term_by_id.get, term_ids), counts)),
            round(base_square, 6),
        )
        for row_pos, term_ids, counts, base_square in rows
    }
    return (
        collect_sorted_tuples(index.dictionary.entries, "term", "total", "postings"),
        vectors_by_row,
    )


def test_dictionary_update_reassigns_term_ids_only_when_required(frame):
    rows = [
        ("fell", 1, 1),
        ("stays", 8, 2),
        ("rose", 9, 4),
        ("rare", 2, 7),
        ("new", 3, None),
        ("hit", 7, None),
    ]
    dictionary = TermDictionary.continued(
        frame("term string, total long, former_id int", *rows), 3, broadcast_terms=4
    )
    id_by_term = dict(collect_sorted_tuples(dictionary.entries, "term", "term_id"))
    assert (
        id_by_term == {"rose": 1, "stays": 2, "hit": 3, "rare": 7, "fell": 8, "new": 9}
        and dictionary.tail_total == 2
    )
