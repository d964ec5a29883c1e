"""DuckDB reference queries for the jobs in ``ingest``."""

from latecast.columns import EXPORT_TYPES, FEATURES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

_CSV_LINES_CTES = f"""
WITH texts AS (
    SELECT file_id, regexp_replace(coalesce(csv_text, ''), '^\\x{{FEFF}}', '') AS text
    FROM trip_files
), numbered AS (
    SELECT file_id, text = '' AS is_empty, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(text, '\\r?\\n') AS lines FROM texts)
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM numbered
), headers AS (
    SELECT file_id, is_empty, line AS header_line, coalesce(fields, []) AS header
    FROM parsed WHERE line_no = 1
), data_lines AS (
    SELECT file_id, line_no, header, fields,
           coalesce(len(fields) = len(header), false) AS well_formed,
           coalesce(fields[list_position(header, 'delayed')] IN ('0', '1'), false) AS labelled
    FROM parsed JOIN headers USING (file_id) WHERE line_no > 1 AND line != ''
)"""


def _cast_column_sql(name: str, data_type: str) -> str:
    field_sql = f"fields[list_position(header, '{name}')]"
    if data_type == "string":
        return f"nullif({field_sql}, '') AS {name}"
    numeric_sql = f"CASE WHEN regexp_full_match({field_sql}, '{_DECIMAL_PATTERN}') THEN {field_sql} END"
    return f"({numeric_sql})::{data_type} AS {name}"


INGESTED_TRIPS = f"""{_CSV_LINES_CTES}
SELECT file_id, line_no, {", ".join(_cast_column_sql(*column) for column in EXPORT_TYPES.items())}
FROM data_lines WHERE well_formed AND labelled
"""

FILE_CHECKS = f"""{_CSV_LINES_CTES}
SELECT file_id,
       CASE WHEN is_empty THEN 'empty'
            WHEN list_contains(headers.header, 'delayed') THEN 'ok' ELSE 'no_target' END AS status,
       [name FOR name IN {list(FEATURES)} IF NOT list_contains(headers.header, name)]
           AS missing_features,
       count(line_no) AS data_lines,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed AND NOT labelled) AS bad_label_lines,
       count(*) FILTER (well_formed AND labelled) AS good_lines
FROM headers LEFT JOIN data_lines USING (file_id)
GROUP BY file_id, is_empty, headers.header
"""

COLUMN_KINDS = f"""{_CSV_LINES_CTES}, names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_pos, unnest(header) AS column_name
    FROM headers WHERE header_line != ''
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_pos, unnest(fields) AS field
    FROM data_lines WHERE well_formed
)
SELECT file_id, column_pos, column_name,
       count(*) FILTER (regexp_full_match(field, '{_DECIMAL_PATTERN}')) AS number_count,
       count(*) FILTER (field IN ('', 'nan', 'n/a')) AS missing_count,
       count(field) - number_count - missing_count AS text_count,
       CASE WHEN text_count = 0 THEN 'numeric' ELSE 'categorical' END AS column_kind
FROM names LEFT JOIN cells USING (file_id, column_pos)
GROUP BY file_id, column_pos, column_name
"""
