"""Splittable reader for the Latin-1 CSV export that accounts for every record.

Quoted fields may contain newlines. Spark's multiline CSV reader handles that by reading each file
in a single task, and it silently skips empty records. The files are therefore read as text in
regular input splits instead:

1. ``read_lines`` reads the lines and tags each with its split.
2. ``data_records`` passes complete single-line records through without a shuffle. Only the other
   lines, called fragments, are shuffled and reassembled into records based on their quoting.
3. ``parse_valid_records`` parses the valid records with ``from_csv``, and ``get_rejected_records``
   returns the rest.

An unbalanced quote never causes valid records to be lost. If a later quote closes it, each line in
between is validated separately. If it is still open at EOF, the load fails and reports the file.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    expr,
    from_csv,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from quaymark.errors import DataCheckError
from quaymark.functions import alias_columns
from quaymark.operators.joins import lookup_join
from quaymark.session import cached, session_settings
from quaymark.sources import schemas

ENCODING = "ISO-8859-1"
# Files under an ``export=<name>`` folder are parts (volumes) of a single export with that name.
EXPORT_FOLDER = "export"

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_QUOTED_TEXT}"|[^",\n][^,\n]*+|)'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"
_ALL_FIELDS = rf"\A{_FIELD}(?:,{_FIELD}){{{len(schemas.RAW_SCHEMA) - 1}}}"
FULL_RECORD = rf"{_ALL_FIELDS}\z"
_FULL_LINE = rf"{_ALL_FIELDS}\r?\z"

# Unquoted empty fields are null and quoted ones are empty strings. Spark only distinguishes them
# if nullValue is non-empty, so use a sentinel character that Latin-1 cannot encode.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "␀", "emptyValue": ""}
# Let AQE coalesce the partitions of cached fragments by size. Otherwise each shuffle partition
# is written as a tiny file. Those small files inflate the split size of every later scan, until a
# single task reads all the large files.
_CACHE_AQE_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class Export(NamedTuple):
    """An export's data records (``file_name``, ``record``, ``is_full``) and their count."""

    records: DataFrame
    size: int


def read_lines(
    reader: DataFrameReader | DataStreamReader, source: str | list[str]
) -> DataFrame:
    """Read a source as text lines, each tagged with its file ``path`` and ``split`` offset.

    The lines are not decoded yet; quotes and commas are the same bytes in Latin-1 and UTF-8.
    """
    lines = reader.text(source, lineSep="\n", recursiveFileLookup=True)
    metadata = col("_metadata")
    return lines.select(
        *alias_columns(
            path=metadata.file_path, split=metadata.file_block_start, line="value"
        )
    )


@contextmanager
def data_records(lines: DataFrame) -> Iterator[Export]:
    """Yield the records, excluding file headers. Write them before leaving the ``with`` block.

    One scan finds the fragments and another reads the complete lines. Both must use the same
    splits, so the split count is pinned to keep it from changing with the number of executors.
    """
    spark = lines.sparkSession
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    lines = lines.withColumn("position", monotonically_increasing_id())
    with session_settings(
        spark, split_conf | _CACHE_AQE_CONF
    ), ExitStack() as cache_stack:
        is_complete, fragment_index, summary = _find_fragments(lines, cache_stack)
        if summary.unclosed:
            raise DataCheckError(f"a quote is never closed in {summary.unclosed}")

        fragments, owner_split = fragment_index.filter(isnotnull("position")), col(
            "split"
        )
        if summary.continued:
            continued_splits = _compute_split_states(fragment_index).filter(
                "starts_inside"
            )
            join_keys = ["path", "split"]
            fragments = lookup_join(
                fragments,
                continued_splits.select(*join_keys, "opened_in", "closed_at"),
                join_keys,
            )
            starts_in_split = isnull("opened_in") | (col("position") > col("closed_at"))
            owner_split = when(starts_in_split, owner_split).otherwise(col("opened_in"))
        reassembled = _reassemble_records(fragments.withColumn("owner", owner_split))

        # A file's header is either its first complete line or its first reassembled record.
        header_positions = dict(summary.whole_headers)
        complete_lines = lines.filter(
            is_complete & ~_isin_sql("position", header_positions.values())
        )
        reassembled = reassembled.filter(
            ~col("is_first") | _isin_sql("xxhash64(path)", header_positions)
        )
        reassembled = cache_stack.enter_context(cached(_to_records(reassembled)))
        records = (
            _to_records(complete_lines)
            .withColumn("is_full", lit(True))
            .union(reassembled)
        )
        yield Export(
            records, summary.whole_lines - len(header_positions) + reassembled.count()
        )


def classify_records(records: DataFrame) -> DataFrame:
    """Strip the trailing CR of a CRLF line ending and flag the records that have every field."""
    record = col("record")
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records.withColumn("record", stripped).withColumn(
        "is_full", record.rlike(FULL_RECORD)
    )


def is_null_field(column: str) -> Column:
    """Check whether a valid record's raw column is null, without parsing the other fields."""
    field_index = schemas.RAW_COLUMNS.index(column)
    return col("record").rlike(rf"\A(?:{_FIELD},){{{field_index}}}(?:,|\z)")


def parse_valid_records(
    records: DataFrame, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse valid records into raw columns by position, passing through the ``keep`` columns."""
    fields = from_csv("record", schemas.to_ddl(schemas.RAW_SCHEMA), _CSV_OPTIONS)
    return records.filter("is_full").select(*keep, inline(array(fields)))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the unparsed records that have the wrong field count or malformed quoting."""
    return records.filter(~col("is_full")).select(*schemas.REJECTED_SCHEMA)


def _find_fragments(
    lines: DataFrame, cache_stack: ExitStack
) -> tuple[Column, DataFrame, Row]:
    """Return the complete-line predicate, the cached fragment index and a summary of the splits.

    A line inside a quoted field can look like a complete record. When one is found, all lines in
    its split are treated as fragments and the files are rescanned. The collected lists hold at most
    one entry per split, which is less than Spark itself keeps to plan the scan.
    """
    split_id_expr = "xxhash64(path, split)"
    suspect_splits = []
    while True:
        is_complete = col("line").rlike(_FULL_LINE) & ~_isin_sql(
            split_id_expr, suspect_splits
        )
        fragment_index = cache_stack.enter_context(
            cached(_build_fragment_index(lines, is_complete))
        )
        header = when(col("has_whole_header"), struct(xxhash64("path"), "first"))
        aggregates = alias_columns(
            suspects=collect_list(when(col("hides_lines"), expr(split_id_expr))),
            unclosed=F.min(when(col("ends_file_inside"), col("path"))),
            continued=count_if("starts_inside"),
            whole_lines=zeroifnull(F.sum("whole_lines")),
            whole_headers=collect_list(header),
        )
        summary = _compute_split_states(fragment_index).agg(*aggregates).first()
        if not summary.suspects:
            return is_complete, fragment_index, summary
        suspect_splits += summary.suspects


def _isin_sql(expression: str, values: Collection[int]) -> Column:
    """Build ``isin`` as a SQL expression, which takes one JVM call instead of one per value."""
    return expr(
        f"{expression} IN ({', '.join(map(str, values))})" if values else "false"
    )


def _build_fragment_index(lines: DataFrame, is_complete: Column) -> DataFrame:
    """Return one row per fragment, plus one with null ``position`` for each split's complete lines."""
    fragment = when(~is_complete, struct("position", "line")).alias("fragment")
    aggregates = alias_columns(
        first=F.min("position"), last=F.max("position"), lines=F.count("*")
    )
    grouped = lines.groupBy("path", "split", fragment).agg(*aggregates)
    return _mark_quoting(grouped.select("*", "fragment.*").drop("fragment"))


def _mark_quoting(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes when starting outside (``opens``) or inside (``stays``)."""
    line = col("line")
    has_quote = line.contains('"')
    return lines.withColumns(
        {
            "opens": has_quote & line.rlike(_ENDS_INSIDE_QUOTES),
            "stays": ~has_quote | concat(lit('"'), line).rlike(_ENDS_INSIDE_QUOTES),
        }
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_inside`` to consecutive lines or splits that have ``opens`` and ``stays``.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. A row's starting
    state is the value of the last reset, inverted once for each toggle since then.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays = col("stays")
    flipped = col("flipped")
    toggle_count = count_if(opens & ~stays).over(preceding_rows)
    base_state = last(when(opens == stays, opens != flipped), ignorenulls=True).over(
        preceding_rows
    )
    starts_inside = coalesce(base_state, lit(False)) != flipped
    return df.withColumn("flipped", toggle_count % 2 == 1).withColumn(
        "starts_inside", starts_inside
    )


def _compute_split_states(fragment_index: DataFrame) -> DataFrame:
    """Determine whether each split starts mid-record, and where that record opens and closes."""
    split = col("split")
    position = col("position")
    starts_inside = col("starts_inside")

    def fold_fragments(starts_in_quotes: bool) -> Column:
        """Fold the fragments from an initial quote state, flagging complete lines inside quotes."""

        def update_state(state: Column, line: Column) -> Column:
            has_false_positive = state.hides | state.inside & (
                line.position > state.next
            )
            in_quotes = when(state.inside, line.stays).otherwise(line.opens)
            return struct(
                *alias_columns(
                    inside=in_quotes, next=line.position + 1, hides=has_false_positive
                )
            )

        initial_state = struct(
            *alias_columns(inside=lit(starts_in_quotes), next="first", hides=lit(False))
        )
        sentinel = struct(
            *alias_columns(position=col("last") + 1, opens=lit(False), stays=lit(True))
        )
        return aggregate(concat("turns", array(sentinel)), initial_state, update_state)

    transition = when(position.isNotNull(), struct("position", "opens", "stays"))
    splits = (
        fragment_index.groupBy("path", "split")
        .agg(
            *alias_columns(first=F.min("first"), last=F.max("last")),
            sort_array(collect_list(transition)).alias("turns"),
            F.min(when(~col("stays"), position)).alias("closed_at"),
            F.sum(when(position.isNull(), col("lines"))).alias("whole_lines"),
            ((split == 0) & ~F.min("first").eqNullSafe(F.min(position))).alias(
                "has_whole_header"
            ),
        )
        .withColumns({"outer": fold_fragments(False), "inner": fold_fragments(True)})
        .withColumns({"opens": col("outer.inside"), "stays": col("inner.inside")})
        .drop("turns")
    )
    file_window = Window.partitionBy("path").orderBy("split")
    preceding_rows = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_state = when(starts_inside, col("inner")).otherwise(col("outer"))
    can_begin_record = ~starts_inside | isnotnull("closed_at")
    return _with_quote_state(splits, file_window).withColumns(
        {
            "opened_in": F.max(when(can_begin_record, split)).over(preceding_rows),
            "hides_lines": end_state.hides,
            "ends_file_inside": end_state.inside
            & lead(split).over(file_window).isNull(),
        }
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments into records. The windows and groupBy share one shuffle by owner split.

    If a record has malformed quoting, its lines are kept as separate rows.
    """
    split_window = Window.partitionBy("owner", "path").orderBy("split", "position")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_inside = col("starts_inside")
    line_no = col("place")
    ends_inside = when(starts_inside, col("stays")).otherwise(col("opens"))
    balanced_line = concat_ws(
        "", when(starts_inside, '"'), "line", when(ends_inside, '"')
    )
    record_window = Window.partitionBy("owner", "path", "record_no")
    ordered_lines = sort_array(collect_list(struct("place", "line"))).line
    counters = {"record_no": count_if(~starts_inside), "place": F.count("*")}
    return (
        _with_quote_state(fragments, split_window)
        .withColumns(
            {name: count.over(running_window) for name, count in counters.items()}
        )
        .withColumn(
            "is_sound",
            bool_and(balanced_line.rlike(WELL_FORMED_RECORD)).over(record_window),
        )
        .groupBy("owner", "path", "record_no", when(~col("is_sound"), line_no))
        .agg(
            array_join(ordered_lines, "\n").alias("line"),
            ((col("owner") == 0) & (F.min(line_no) == 1)).alias("is_first"),
        )
    )


def _to_records(lines: DataFrame) -> DataFrame:
    record = decode(col("line").cast("binary"), ENCODING)
    return classify_records(
        lines.select(
            *alias_columns(file_name=_extract_export_name(col("path")), record=record)
        )
    )


def _extract_export_name(path: Column) -> Column:
    """Extract the export folder's name from a file URI, falling back to the file name.

    A folder name is percent-encoded by its writer, by Spark's partitioning and by the URI.
    """
    folder = regexp_extract(path, f".*/{EXPORT_FOLDER}=([^/]+)/", 1)
    file_name = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    is_volume = path.contains(f"/{EXPORT_FOLDER}=")
    encoded = when(is_volume, regexp_replace(folder, "%25(25)?", "%")).otherwise(
        file_name
    )
    return url_decode(encoded)
