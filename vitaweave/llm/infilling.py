"""Build fill-in-the-middle training examples (Bavarian et al., 2022) by moving the middle of a text to its end.

Texts are split at unit boundaries, where a unit is a code point, word or line. For each block of texts, a task
stores the units' starting byte offsets in one :class:`BoundarySet`. Two rank queries count a text's units, and
two select queries map its sampled split points to byte offsets, so text is never decoded. All randomness comes
from a hash of ``doc_id``, so no shuffle is needed and the output is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from vitaweave.llm.arrays import Batches, to_binary_array, blocks, flatten_bytes
from vitaweave.llm.boundary_set import BoundarySet
from vitaweave.llm.corpus import texts

_PARTS = ("prefix", "middle", "suffix")
# Output order of the parts for each form.
_FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


# Predicates for whether a unit starts between two adjacent bytes. Words and lines include trailing whitespace.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda before, after: (after & 0xC0) != 0x80,
    "word": lambda before, after: _is_space(before) & ~_is_space(after),
    "line": lambda before, after: before == 0x0A,
}


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for transforming ``percent`` of the documents, with ``spm_percent`` of those in suffix-first order.

    ``sentinels`` mark the start of the prefix, middle and suffix. Changing ``seed`` changes the split points.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(
                f"The unit must be one of {', '.join(UNITS)}, not {self.unit!r}."
            )
        has_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels must not hold or overlap one another, or examples could be read in two ways."
            )

    def sentinel(self, part: str) -> str:
        """Return the sentinel that marks the start of ``part``."""
        return self.sentinels[_PARTS.index(part)]


def infilling_examples(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return one training example per document as ``doc_id, n, form, prefix_chars, middle_chars, text``.

    ``n`` is the number of units. Both split points are sampled from the ``n + 1`` unit boundaries, including
    both ends, so a part may be empty. ``form`` is ``psm`` or ``spm`` and gives the order of the parts in ``text``,
    each preceded by its sentinel. It is ``plain``, with unchanged text and null lengths, for documents that
    are not sampled, are null or empty, or contain a sentinel. Lengths are in code points.

    Rows with the same ``doc_id`` get the same random draws, as do all rows with a null ``doc_id``. See
    :mod:`vitaweave.llm.corpus` for other edge cases.
    """
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    first_draw, second_draw, sample_draw, form_draw = (
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_plain = reduce(
        or_,
        map(text.contains, config.sentinels),
        (sample_draw % 100 >= config.percent) | (text == ""),
    )
    form = (
        when(is_plain, "plain")
        .when(form_draw % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    draws_df = texts(docs).select(
        "doc_id",
        form.alias("form"),
        array(first_draw, second_draw).alias("draws"),
        "text",
    )
    schema = (
        "doc_id long, form string, n long, prefix string, middle string, suffix string"
    )
    split_df = draws_df.mapInArrow(partial(_split_text_blocks, config.unit), schema)

    example_text = when(col("form") == "plain", concat(*_PARTS))
    for name, parts in _FORMS.items():
        tagged_parts = (concat(lit(config.sentinel(part)), part) for part in parts)
        example_text = example_text.when(col("form") == name, concat(*tagged_parts))
    lengths = (
        when(col("form") != "plain", length(part).cast("long")).alias(f"{part}_chars")
        for part in _PARTS
    )
    return split_df.select(
        "doc_id", "n", "form", *lengths, example_text.alias("text")
    ).drop("suffix_chars")


def restore_original_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from an example's text and form."""
    restored = when(form == "plain", text)
    for name, part_order in _FORMS.items():
        parts, remaining = {}, text
        for part in reversed(part_order):
            parts[part], remaining = (
                substring_index(remaining, config.sentinel(part), side)
                for side in (-1, 1)
            )
        restored = restored.when(form == name, concat(*map(parts.get, _PARTS)))
    return restored


def _split_text_blocks(unit: str, batches: Batches) -> Batches:
    for block in blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = UNITS[unit](data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = BoundarySet(is_boundary)

        unit_offsets = boundaries.rank(offsets)
        unit_counts = np.diff(unit_offsets)
        split_points = np.sort(
            block["draws"].flatten().to_numpy().reshape(-1, 2)
            % (unit_counts[:, None] + 1)
        )
        split_offsets = boundaries.select(
            (unit_offsets[:-1, None] + split_points).ravel()
        ).reshape(-1, 2)
        segments = to_binary_array(
            data, np.append(np.column_stack([offsets[:-1], split_offsets]), len(data))
        ).view(pa.string())
        parts = {
            part: segments.take(np.arange(i, len(segments), 3))
            for i, part in enumerate(_PARTS)
        }
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "form": block["form"],
                "n": unit_counts,
                **parts,
            }
        )
