"""Parse raw landing lines into change records.

A well-formed line has nine unquoted fields, delimited by its feed's separator. It is parsed in up to two passes:

1. by position: split on every separator and repair the payload, which handles payloads with unquoted field names;
2. by braces: extract the whole payload, which handles valid JSON, even if it contains separators.

Both passes are columns of one projection, so every line is read once and nothing is joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns, filter_without_pushdown
from quayside.functions.json_values import is_json_object
from quayside.functions.paths import dir_name, normalize_file_name
from quayside.functions.payloads import (
    clean_payload,
    escape_quotes,
    quote_field_names,
    apply_replacements,
)
from quayside.functions.sql import let, literal, matches, is_in
from quayside.functions.times import parse_compact_timestamp, parse_source_timestamp
from quayside.model import RECORD_FIELDS
from quayside.objects import ObjectConfig
from quayside.operators.ranking import Ranking
from quayside.operators.sizing import repartition_for_parsing
from quayside.operators.skew import skew_join

LINE_KEY = ("file_path", "line_number")

_FEED_TYPE = "STRUCT<feed_name: STRING, feed_object: STRING, separator: STRING, separator_pattern: STRING>"
_LINES_PER_CHUNK = 256
_LEADING_FIELDS = RECORD_FIELDS[:5]
_STARTS_WITH_FEED_OBJECT = "startswith(string_prefix, feed_object)"
_HAS_DELETED_FLAG = "(left(string_suffix, 1) IN ('N', 'Y'))"
_ENDS_WITH_UNPROCESSED = matches("string_suffix", r"(?i)unprocessed\z")

# These expressions require the columns added by `split_lines`.
WELL_FORMED = f"(({_STARTS_WITH_FEED_OBJECT} AND has_payload AND {_HAS_DELETED_FLAG} AND {_ENDS_WITH_UNPROCESSED}) IS TRUE)"


def prefix_field(position: int) -> str:
    """Return SQL for the prefix field at a 1-based position: empty if out of range, null if the line has no prefix."""
    return _field_expr("prefix_fields", position)


def _suffix_field(position: int) -> str:
    return _field_expr("suffix_fields", position)


def _field_expr(fields: str, position: int) -> str:
    return f"CASE WHEN {fields} IS NOT NULL THEN coalesce(get({fields}, {position - 1}), '') END"


def _folder_expr(lines: DataFrame) -> str:
    """Return SQL for a line's landing folder. Lines extracted from an archive provide it in a `folder` column."""
    return "folder" if "folder" in lines.columns else dir_name("file_path")


def with_feed_metadata(lines: DataFrame, object_config: ObjectConfig) -> DataFrame:
    """Add `file_name` and the feed metadata for each line's folder. `feed_name` is null for unknown folders."""
    map_entries = []
    for feed in object_config.feeds:
        pattern = feed.separator if feed.separator.isalnum() else "\\" + feed.separator
        values = ", ".join(
            map(literal, (feed.name, feed.object_name, feed.separator, pattern))
        )
        map_entries += [literal(feed.folder), f"struct({values})"]
    feed_map = f"CAST(map({', '.join(map_entries)}) AS MAP<STRING, {_FEED_TYPE}>)"
    # `let` puts the scan and the parsing in separate generated methods. A single method would be too large for the JIT.
    feed_expr = let("own_folder", _folder_expr(lines), f"{feed_map}[own_folder]")
    enriched_df = with_columns(
        lines, file_name=normalize_file_name("file_path"), _feed=feed_expr
    )
    return enriched_df.selectExpr("*", "_feed.*").drop("_feed")


def filter_feed_lines(lines: DataFrame, object_config: ObjectConfig) -> DataFrame:
    """Filter to the configured feed folders and apply `with_feed_metadata`. The steps below expect this as input."""
    in_feed_folder = is_in(
        _folder_expr(lines), [feed.folder for feed in object_config.feeds]
    )
    return with_feed_metadata(lines.filter(in_feed_folder), object_config)


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines evenly across cores, regardless of file size. Adjacent lines stay together to compress well."""
    return repartition_for_parsing(
        lines, "file_path", f"line_number DIV {_LINES_PER_CHUNK}"
    )


def split_lines(lines: DataFrame, payload_if: str = "true") -> DataFrame:
    """Split lines at the outermost braces into `string_prefix`, a cleaned `string_payload` and `string_suffix`.

    `has_payload` is computed for every line, but the payload is only extracted where `payload_if` is true.
    """
    open_delimiter = "concat(separator, '{')"
    close_delimiter = "concat('}', separator)"
    indexed_df = with_columns(
        lines, _prefix_length=f"nullif(instr(full_string, {open_delimiter}), 0)"
    )
    remainder_df = with_columns(
        indexed_df, _rest="substr(full_string, _prefix_length + 1)"
    )
    payload = f"left(_rest, length(_rest) - length(substring_index(_rest, {close_delimiter}, -1)) - 1)"
    split_df = with_columns(
        remainder_df,
        string_prefix="left(full_string, _prefix_length)",
        has_payload=f"contains(_rest, {close_delimiter})",
        string_payload=f"CASE WHEN {payload_if} AND contains(_rest, {close_delimiter}) THEN {clean_payload(payload)} END",
        string_suffix="CASE WHEN contains(full_string, '}') THEN substr(substring_index(full_string, '}', -1), 2) END",
    )
    return with_columns(
        split_df.drop("_prefix_length", "_rest"),
        prefix_fields="split(string_prefix, separator_pattern, 7)",
        suffix_fields="split(string_suffix, separator_pattern, 3)",
    )


def repair_payloads(lines: DataFrame, only_if: str = "true") -> DataFrame:
    """Split lines into `fields` and repair the seventh as `repaired_payload`. `is_repaired` flags valid JSON objects."""
    split_df = with_columns(lines, fields="split(full_string, separator_pattern, 10)")
    quoted_df = with_columns(
        split_df,
        repaired_payload=f"CASE WHEN {only_if} THEN {quote_field_names('get(fields, 6)')} END",
    )
    escaped_df = with_columns(
        quoted_df, repaired_payload=escape_quotes("repaired_payload")
    )
    return with_columns(escaped_df, is_repaired=is_json_object("repaired_payload"))


def _parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse the nine record fields by position. `_by_position` flags the lines that the first pass accepts."""
    # Repair would double the opening quote of an already quoted field name, so such payloads are left to the second pass.
    needs_repair = "NOT " + matches("left(get(fields, 6), 3)", r'^\{"\w')
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(RECORD_FIELDS)
    }
    conversions = {
        "source_ts": parse_source_timestamp(field_exprs["source_ts"]),
        "payload_json": "repaired_payload",
    }
    parsed_df = with_columns(
        repair_payloads(lines, only_if=needs_repair), **field_exprs | conversions
    )
    validated_df = with_columns(
        parsed_df, _by_position="is_repaired AND source_ts IS NOT NULL"
    )
    return validated_df.drop("fields", "repaired_payload", "is_repaired")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the nine record fields and either the `load_pass` that accepts the line or its `reject_reason`."""
    validated_df = with_columns(
        split_lines(_parse_by_position(lines), payload_if="NOT _by_position"),
        reject_reason=f"""CASE
            WHEN _by_position THEN NULL
            WHEN feed_name IS NULL THEN 'unknown_folder'
            WHEN coalesce(trim(full_string), '') = '' THEN 'blank'
            WHEN string_payload IS NULL THEN 'no_payload'
            WHEN NOT {_STARTS_WITH_FEED_OBJECT} THEN 'wrong_object'
            WHEN string_payload = '{{}}' THEN 'empty_payload'
            WHEN NOT {is_json_object("string_payload")} THEN 'bad_json'
            WHEN NOT {_HAS_DELETED_FLAG} THEN 'bad_flag'
            WHEN NOT {_ENDS_WITH_UNPROCESSED} THEN 'bad_status'
            WHEN source_ts IS NULL OR size(prefix_fields) < 7 THEN 'bad_time'
        END""",
    )
    # If the prefix includes the timestamp, its fields match the positional split up to that point and can be reused.
    return with_columns(
        validated_df,
        load_pass="CASE WHEN _by_position THEN 1 WHEN reject_reason IS NULL THEN 2 END",
        payload_json="if(_by_position, payload_json, string_payload)",
        deleted=f"if(_by_position, deleted, {_suffix_field(1)})",
        status=f"if(_by_position, status, {_suffix_field(2)})",
    ).drop("_by_position")


def filter_first_pass_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that the first pass accepts, with their record fields."""
    return filter_without_pushdown(_parse_by_position(lines), "_by_position")


def parse_first_pass(lines: DataFrame) -> DataFrame:
    """Return the records that can be parsed by position."""
    return filter_first_pass_lines(lines).selectExpr(
        *LINE_KEY, "file_name", *RECORD_FIELDS
    )


def parse_second_pass(lines: DataFrame) -> DataFrame:
    """Return the records skipped by the first pass and recovered by splitting at the braces."""
    return filter_without_pushdown(parse_lines(lines), "load_pass = 2").selectExpr(
        *LINE_KEY, "file_name", *RECORD_FIELDS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by both passes, each with its first validation failure."""
    rejected_df = filter_without_pushdown(parsed_df, "reject_reason IS NOT NULL")
    return rejected_df.selectExpr(
        *LINE_KEY, "reject_reason AS category", "full_string AS rejected_record"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines missing a payload or the trailing status. This detects truncation without parsing any JSON."""
    is_malformed = f"(has_payload AND {_ENDS_WITH_UNPROCESSED}) IS NOT TRUE"
    return filter_without_pushdown(split_lines(lines), is_malformed).selectExpr(
        *LINE_KEY, "file_name", "full_string"
    )


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Parse non-deleted records, leaving the timestamp and payload as unvalidated text to debug conversion failures."""
    is_eligible = (
        f"{WELL_FORMED} AND string_payload <> '{{}}' AND startswith(string_suffix, 'N')"
    )
    return filter_without_pushdown(split_lines(lines), is_eligible).selectExpr(
        *LINE_KEY,
        "file_name",
        *(
            f"{prefix_field(position)} AS {name}"
            for position, name in enumerate((*_LEADING_FIELDS, "source_ts_text"), 1)
        ),
        "string_payload AS payload_text",
        f"{_suffix_field(1)} AS deleted",
        f"{_suffix_field(2)} AS status",
    )


def apply_text_replacements(
    records: DataFrame, object_config: ObjectConfig, object_column: str
) -> DataFrame:
    """Apply the replacements for the object in `object_column` to `payload_json`, and flag modified rows as `changed`."""
    replaced_df = with_columns(
        records,
        _replaced=apply_replacements(
            "payload_json", object_column, object_config.replacements
        ),
    )
    return with_columns(
        replaced_df, payload_json="_replaced", changed="NOT _replaced <=> payload_json"
    ).drop("_replaced")


def list_files(lines: DataFrame, object_config: ObjectConfig) -> DataFrame:
    """Return one row per file in the configured feed folders, with its line count and line number range."""
    agg_exprs = {
        "lines": "count(*)",
        "first_line": "min(line_number)",
        "last_line": "max(line_number)",
    }
    files = aggregate(
        lines,
        [name for name in ("file_path", "folder") if name in lines.columns],
        **agg_exprs,
    )
    # The feed is looked up once per file, not for every line.
    feed_files = filter_without_pushdown(
        with_feed_metadata(files, object_config), "feed_name IS NOT NULL"
    )
    return feed_files.selectExpr("file_path", "feed_object AS object_name", *agg_exprs)


class LineSequence:
    """Assigns sequence ids that increase with file path and line number, without sorting the lines.

    Only the result of `list_files` is ranked: each file reserves a block of ids the size of its line number range.
    """

    def __init__(self, files: DataFrame):
        self._blocks = Ranking(
            files,
            "file_path",
            weight="last_line - first_line + 1",
            carry=["first_line"],
        )
        self.length = self._blocks.total

    def number(self, lines: DataFrame, last_sequence_id: int) -> DataFrame:
        """The lines of the listed files, each with a `record_sequence_id` above `after` by at most `length`."""
        offsets = self._blocks.values().selectExpr(
            "value AS file_path", "before - first_line + 1 AS _offset"
        )
        joined_df = skew_join(lines, offsets, ["file_path"], "inner")
        return with_columns(
            joined_df,
            record_sequence_id=f"{last_sequence_id}L + (_offset + line_number)",
        ).drop("_offset")


def parse_manifests(lines: DataFrame) -> DataFrame:
    """Parse `archive|member|yyyyMMddHHmmss` lines. Incomplete lines are kept, with nulls for the missing fields."""
    split_df = with_columns(
        lines.filter("full_string <> ''"), fields=r"split(full_string, '\\|', 4)"
    )
    return split_df.selectExpr(
        *LINE_KEY,
        f"{parse_compact_timestamp('get(fields, 2)')} AS packed_at",
        "nullif(fields[0], '') AS archive_name",
        "nullif(get(fields, 1), '') AS member_name",
    )
