"""Landed JSON lines: typed reading, quarantine and field-kind profiling.

Each line is parsed once into Spark's variant type. Fields are then read by
JSON kind against the declared record schema: a quoted id or a text time
gives null for that field only, and a line that is not a complete JSON
object gives a row whose fields are all null (``corrupt``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokeline.functions import jsonkinds as J
from spokeline.schema import RECORD_FIELDS
from spokeline.session import read_table, spread

# A line of nothing but (Unicode) white space carries no record.
BLANK_LINE = r"(?U)^\s*$"

_STRING_FIELDS = ["type", "title", "description", "location_type", "location_description"]
_TIME_FIELDS = ["occurred_at", "updated_at"]


def is_blank(line: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(BLANK_LINE)


def parse_fields(lines: DataFrame, line_col: str, keep: list[str], names: list[str]) -> DataFrame:
    """``keep`` columns and ``_record``, a struct of the named top-level fields as variants; null unless the line is a complete JSON object.

    Each step is a selection of its own: what one expression uses twice would otherwise be computed twice.
    """
    enclosed = lines.select("*", J.enclose(line_col).alias("_enclosed"))
    values = enclosed.select(*keep, J.enclosed_value("_enclosed", line_col).alias("_value"))
    return values.select(*keep, J.fields("_value", names).alias("_record"))


def record_columns(record: str) -> list[Column]:
    """Declared-schema incident fields read from a struct of variants."""
    def of(name: str) -> Column:
        return F.col(f"{record}.{name}")

    return [
        J.bigint_value(of("id")).alias("id"),
        *[J.string_value(of(f)).alias(f) for f in _STRING_FIELDS],
        F.when(J.is_object(of("media")), F.struct(
            J.string_field(of("media"), "image_url").alias("image_url"))).alias("media"),
        *[J.bigint_value(of(f)).alias(f) for f in _TIME_FIELDS],
        J.object_text(of("type_properties")).alias("type_properties"),
    ]


def read_records(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines as typed incident rows; never drops a non-blank line.

    Output: ``keep`` columns, ``corrupt`` and the declared record fields
    (``media`` as a struct). ``keep`` defaults to every other input column.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parsed = parse_fields(spread(lines.where(~is_blank(line_col))), line_col, keep, RECORD_FIELDS)
    return parsed.select(*keep, F.col("_record").isNull().alias("corrupt"), *record_columns("_record"))


def json_scan(lines: DataFrame) -> DataFrame:
    """Landed lines read into typed incident columns (photo link lifted out of ``media``)."""
    rows = read_records(lines, keep=["file_path", "line_no", "batch_date"])
    return rows.select("file_path", "line_no", "batch_date", "corrupt", "id", "type", "title",
                       "description", "location_type", "location_description",
                       F.col("media.image_url").alias("image_url"), "occurred_at", "updated_at",
                       "type_properties")


def _mistyped(f: Column) -> Column:
    return f.isNotNull() & ~F.is_variant_null(f) & ~F.coalesce(J.is_whole_number(f), F.lit(False))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line with the first ``reason`` why it cannot be read as an incident record, null for a good one.

    ``blank`` (empty or white space), ``malformed`` (not a complete JSON
    object) or ``bad_type`` (id, occurred_at or updated_at holding a
    non-null value that is not a JSON integer).
    """
    numbers = ["id", *_TIME_FIELDS]
    parsed = parse_fields(spread(lines), "line", ["file_path", "line_no", "batch_date", "line"], numbers)
    reason = (F.when(is_blank("line"), "blank")
              .when(F.col("_record").isNull(), "malformed")
              .when(reduce(or_, [_mistyped(F.col(f"_record.{name}")) for name in numbers]), "bad_type"))
    return parsed.select("file_path", "line_no", "batch_date", reason.alias("reason"), "line")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as incident records, with the reason.

    A line gives one row for each reason found, that is one or none. A filter
    on the reason would be moved below the parser, and would then parse a line
    again for every look at one of its fields.
    """
    judged = judge_lines(lines)
    return judged.withColumn("reason", F.explode(F.array_compact(F.array("reason"))))


def quarantine_counts(bad: DataFrame) -> DataFrame:
    """Bad lines per batch day and reason."""
    return bad.groupBy("batch_date", "reason").agg(F.count(F.lit(1)).alias("lines"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per batch day, the top-level fields of complete JSON objects and their JSON kinds."""
    parsed = spread(lines).select("batch_date", J.parse("line").alias("_v")).where(J.is_object(F.col("_v")))
    fields = parsed.select("batch_date", F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "value"))
    return (fields.groupBy("batch_date", "field", J.kind(F.col("value")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def run_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landed line as typed incident columns."""
    return json_scan(_lines(spark, tables_dir))


def run_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field kinds carried by each batch day's landed lines."""
    return schema_drift(_lines(spark, tables_dir))


_KIND_SQL = """CASE json_type(line, '$."' || k || '"')
            WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""

# Reference SQL (DuckDB) for the line operators above.
SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT batch_date, k AS field, {_KIND_SQL} AS kind, count(*) AS lines
FROM (SELECT batch_date, line, unnest(json_keys(line)) AS k FROM landed_lines
      WHERE json_valid(line) AND json_type(line) = 'OBJECT')
GROUP BY ALL
"""

JSON_SCAN_SQL = """
WITH l AS (SELECT file_path, line_no, batch_date, line,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
           FROM landed_lines WHERE NOT regexp_matches(line, '^\\s*$')),
t AS (SELECT *, CASE WHEN ok THEN line END AS j FROM l)
SELECT file_path, line_no, batch_date, NOT ok AS corrupt,
  CASE WHEN ok AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
  CASE WHEN ok AND json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN ok AND json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
  CASE WHEN ok AND json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
  CASE WHEN ok AND json_type(j, '$.location_type') = 'VARCHAR' THEN json_extract_string(j, '$.location_type') END AS location_type,
  CASE WHEN ok AND json_type(j, '$.location_description') = 'VARCHAR' THEN json_extract_string(j, '$.location_description') END AS location_description,
  CASE WHEN ok AND json_type(j, '$.media') = 'OBJECT' AND json_type(j, '$.media.image_url') = 'VARCHAR' THEN json_extract_string(j, '$.media.image_url') END AS image_url,
  CASE WHEN ok AND json_type(j, '$.occurred_at') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.occurred_at') AS BIGINT) END AS occurred_at,
  CASE WHEN ok AND json_type(j, '$.updated_at') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.updated_at') AS BIGINT) END AS updated_at,
  CASE WHEN ok AND json_type(j, '$.type_properties') = 'OBJECT' THEN CAST(json_extract(j, '$.type_properties') AS VARCHAR) END AS type_properties
FROM t
"""

QUARANTINE_BAD_LINES_SQL = """
WITH l AS (SELECT *, regexp_matches(line, '^\\s*$') AS blank,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
           FROM landed_lines),
t AS (SELECT *, CASE WHEN obj THEN line END AS j FROM l)
SELECT file_path, line_no, batch_date,
       CASE WHEN blank THEN 'blank' WHEN NOT obj THEN 'malformed' ELSE 'bad_type' END AS reason, line
FROM t
WHERE blank OR NOT obj
   OR coalesce(json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
   OR coalesce(json_type(j, '$.occurred_at') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
   OR coalesce(json_type(j, '$.updated_at') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
"""
