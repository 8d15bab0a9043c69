"""Run a user-supplied grammar checker, name tagger or CV parser over all CVs.

Such tools are slow to load and can rarely be pickled, so the caller passes a loader function, which
is called once per task. If the tool raises on a text, that row gets an ``error`` and a null result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitaweave.sources.schemas import TABLE_SCHEMAS, conform_to_schema, to_ddl

Finding = Mapping[str, Any]
# Takes a cleaned text and its language code or None; returns rows of ``cv_issues``, with offsets in code points.
Checker = Callable[[str, str | None], Iterable[Finding]]
# Takes a text; returns rows of ``cv_terms``.
Tagger = Callable[[str], Iterable[Finding]]
# Takes a text; returns any subset of the ``cv_fields`` fields.
Parser = Callable[[str], Finding]


def _finding_type(table: str) -> str:
    return f"struct<{to_ddl(TABLE_SCHEMAS[table], without=['cv_id', 'issue_no'])}>"


def _apply_tool(
    documents: DataFrame, load_tool: Callable[[], Callable], result_type: str
) -> DataFrame:
    """Call the tool with each row's columns after ``cv_id``, and return ``cv_id, result, error``."""
    schema = StructType.fromDDL(
        to_ddl({"cv_id": "bigint", "result": result_type, "error": "string"})
    )
    arrow_type = to_arrow_schema(schema).field("result").type
    container_type = list if pa.types.is_list(arrow_type) else dict

    def try_call_tool(tool: Callable, arguments: tuple) -> tuple[pa.Array, str | None]:
        try:
            return pa.array([container_type(tool(*arguments))], arrow_type), None
        except Exception as error:
            return pa.nulls(1, arrow_type), f"{type(error).__name__}: {error}"

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tool = load_tool()
        for batch in batches:
            inputs = zip(*(column.to_pylist() for column in batch.columns[1:]))
            results, errors = zip(
                *(try_call_tool(tool, arguments) for arguments in inputs)
            )
            columns = [
                batch["cv_id"],
                pa.concat_arrays(results),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(columns, schema.names)

    return documents.mapInArrow(process_partition, schema)


def check_grammar(
    cleaned_cvs: DataFrame, languages: DataFrame, load_checker: Callable[[], Checker]
) -> DataFrame:
    """Run a grammar checker over cleaned CVs. Store the output, then read it with :func:`extract_checker_issues`."""
    documents = cleaned_cvs.join(languages, "cv_id", "left").select(
        "cv_id", "clean_text", "lang"
    )
    return _apply_tool(documents, load_checker, f"array<{_finding_type('cv_issues')}>")


def tag_names(cvs: DataFrame, load_tagger: Callable[[], Tagger]) -> DataFrame:
    """Run a name tagger over CV texts. Store the output, then read it with :func:`tagged_terms`."""
    return _apply_tool(
        cvs.select("cv_id", "text"), load_tagger, f"array<{_finding_type('cv_terms')}>"
    )


def parse_cvs(cvs: DataFrame, load_parser: Callable[[], Parser]) -> DataFrame:
    """Run a CV parser over CV texts. Store the output, then read it with :func:`parsed_fields`."""
    return _apply_tool(
        cvs.select("cv_id", "text"), load_parser, _finding_type("cv_fields")
    )


def extract_checker_issues(tool_output: DataFrame) -> DataFrame:
    """Convert checker output to ``cv_issues`` rows, numbered in the order the checker reported them."""
    findings = tool_output.select(
        "cv_id", posexplode("result").alias("issue_no", "finding")
    )
    return conform_to_schema(
        findings.select("cv_id", "issue_no", "finding.*"), "cv_issues"
    ).fillna(0, "error_offset")


def tagged_terms(tool_output: DataFrame) -> DataFrame:
    """Convert tagger output to ``cv_terms`` rows."""
    return tool_output.select("cv_id", inline("result")).filter("term IS NOT NULL")


def parsed_fields(tool_output: DataFrame) -> DataFrame:
    """Convert parser output to ``cv_fields`` rows."""
    return tool_output.filter("error IS NULL").select("cv_id", "result.*")


def extract_tool_failures(tool_output: DataFrame, tool_name: str) -> DataFrame:
    """Return ``cv_id, tool, error`` for the texts on which a tool raised an exception."""
    return tool_output.filter("error IS NOT NULL").select(
        "cv_id", lit(tool_name).alias("tool"), "error"
    )
