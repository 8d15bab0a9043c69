"""Read CSV records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file can't know whether it is inside a quoted field. However, each line's effect on
the quote state depends only on that line: it preserves the state, toggles it (``flips``), or resets it to a
fixed value (``settles``), as a quote in an unquoted field can. A running count of toggles since the last
reset gives the state at any line. This prefix scan runs within each file split, and then across splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lag,
    last,
    left,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rtrim,
    sort_array,
    struct,
    when,
)

from vitaweave.functions.records import ends_inside_quotes
from vitaweave.session import stage

# A larger record is treated as an unclosed quote, which would otherwise merge the rest of the file into one row.
MOST_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ("file_path", "split")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, place, record`` for each non-blank record of a file or directory, without its terminator.

    ``place`` increases with the position in the file. Lines must end in LF or CRLF, or all in CR. Raises
    ``ValueError`` if a multiline record exceeds ``MOST_RECORD_BYTES``.
    """
    line_sep = _detect_line_separator(spark, path)
    lines = _assign_lines_to_records(
        stage(_scan_lines_per_split(spark.read.text(path, lineSep=line_sep)))
    )
    multiline_groups = lines.filter("NOT is_whole").groupBy("file_path", "place")
    record_sizes = multiline_groups.agg(
        F.sum(octet_length("line")).alias("size"),
        min_by(left("line", lit(200)), "own_place"),
    )
    if oversized_record := record_sizes.filter(col("size") > MOST_RECORD_BYTES).first():
        raise ValueError(
            f"{oversized_record.file_path} has a malformed record (bad_quote): {oversized_record[-1]!r}"
        )

    sorted_lines = sort_array(collect_list(struct("own_place", "line")))["line"]
    multiline_records = multiline_groups.agg(
        array_join(sorted_lines, line_sep).alias("line")
    )
    records = (
        lines.filter("is_whole")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return records.filter(col("line").rlike(r"\S")).select(
        "file_path", "place", rtrim("line", lit("\r")).alias("record")
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first line ends in a CR with no LF after it, else LF. Reads only the start of one file."""
    first_row = (
        spark.read.text(path)
        .select("_metadata.file_path", octet_length("value"))
        .first()
    )
    if not first_row:
        return "\n"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(first_row[0])
    )
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        trailing_bytes = bytes(stream.readNBytes(first_row[1] + 5)).removeprefix(
            b"\xef\xbb\xbf"
        )[first_row[1] :]
    finally:
        stream.close()
    return (
        "\r"
        if trailing_bytes.startswith(b"\r") and b"\n" not in trailing_bytes
        else "\n"
    )


def _accumulate_quote_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Convert the per-row quote state transitions ``flips`` and ``settles`` into cumulative ones over ``order``.

    The state after a row is ``(settles + flips) % 2``, where a null ``settles`` stands for the initial state.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    with_prior_flips = rows.withColumn(
        "earlier", F.sum("flips").over(running_window) - col("flips")
    )
    base_state = last(col("settles") - col("earlier"), ignorenulls=True).over(
        running_window
    )
    return with_prior_flips.withColumns(
        {"settles": base_state, "flips": col("earlier") + col("flips")}
    ).drop("earlier")


def _quote_state_after(start: Column | int) -> Column:
    """Return the quote state after a row, given the initial state ``start``: 1 inside quotes, 0 outside."""
    return pmod(coalesce("settles", lit(start)) + col("flips"), lit(2))


def _scan_lines_per_split(text: DataFrame) -> DataFrame:
    """Return each line with the cumulative quote state transition within its split.

    ``opens`` holds the line number where the line's record starts, for each possible initial state of the split.
    """
    line = make_valid_utf8("value")
    lines = text.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        ends_inside_quotes(line).cast("int").alias("from_outside"),
        ends_inside_quotes(concat(lit('"'), line)).cast("int").alias("from_inside"),
    )
    transitions = lines.selectExpr(
        *_SPLIT_KEY,
        "line_no",
        "line",
        "from_outside AS flips",
        "if(from_outside = from_inside, 0, NULL) AS settles",
    )
    order = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    record_starts = (
        when(lag(_quote_state_after(start), 1, start).over(order) == 0, col("line_no"))
        for start in (0, 1)
    )
    latest_starts = (
        F.max(col("starts")[start]).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        )
        for start in (0, 1)
    )
    return (
        _accumulate_quote_state(transitions, order)
        .withColumn("starts", array(*record_starts))
        .withColumn("opens", array(*latest_starts))
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Assign each line to its record, returning ``file_path, line, own_place, place, is_whole``.

    ``own_place`` is the line's position, ``place`` is its record's, and ``is_whole`` flags single-line records.
    """
    order = Window.partitionBy("file_path").orderBy("split")
    last_line_state = max_by(struct("flips", "settles", "opens"), "line_no").alias(
        "last"
    )
    splits = _accumulate_quote_state(
        lines.groupBy(*_SPLIT_KEY).agg(last_line_state).select(*_SPLIT_KEY, "last.*"),
        order,
    )
    start_line_no = get("opens", col("start").cast("int"))
    start_in_split = when(
        start_line_no.isNotNull(), struct("split", start_line_no.alias("line_no"))
    )
    inherited_start = (
        F.max(start_in_split)
        .over(order.rowsBetween(Window.unboundedPreceding, -1))
        .alias("inherited")
    )
    initial_states = splits.withColumn(
        "start", lag(_quote_state_after(0), 1, 0).over(order)
    ).select(*_SPLIT_KEY, "start", inherited_start)
    return lines.join(stage(initial_states), list(_SPLIT_KEY)).select(
        "file_path",
        "line",
        struct("split", "line_no").alias("own_place"),
        coalesce(start_in_split, "inherited").alias("place"),
        (
            start_line_no.eqNullSafe(col("line_no"))
            & (_quote_state_after(col("start")) == 0)
        ).alias("is_whole"),
    )
