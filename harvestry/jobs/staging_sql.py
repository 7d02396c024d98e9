"""DuckDB reference queries for the staging jobs."""

# Matches a hex-encoded UTF-8 sequence (complete or truncated), or any other single byte.
_BYTE_SEQUENCE = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}"
    "|.."
)
_TEXT = f"""coalesce(try(decode(raw_line)), array_to_string(list_transform(
    regexp_extract_all(hex(raw_line), '{_BYTE_SEQUENCE}'),
    lambda bytes: coalesce(try(decode(unhex(bytes))), '?')), ''))"""

# Maps each type name to its validation regex and SQL cast template.
_TYPES = {
    "int": ("-?[0-9]+", "TRY_CAST({} AS INT)"),
    "bigint": ("-?[0-9]+", "TRY_CAST({} AS BIGINT)"),
    "double": (
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
        "CASE WHEN isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END",
    ),
    "iso_date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "try_strptime({}, '%Y-%m-%d')::DATE"),
    "day_first_date": (
        "[0-9]{2}/[0-9]{2}/[0-9]{4}",
        "try_strptime({}, '%d/%m/%Y')::DATE",
    ),
    "time": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[-+][0-9]{2}:[0-9]{2})?",
        """TRY_CAST(({0})[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(({0})[20] || '1' AS INT)
            * (TRY_CAST(({0})[21:22] AS INT) * 60 + TRY_CAST(({0})[24:25] AS INT)), 0))""",
    ),
}


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts a string expression to the given type, or to null if it is invalid."""
    if type_name == "text":
        return expr
    pattern, cast_template = _TYPES[type_name]
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_template.format(expr)} END"


def _parse_lines_query(
    table: str, columns: dict[str, str], delimiter: str = ",", header: int = 1
) -> str:
    field_pattern = f'("(?:[^"]|"")*"|[^"{delimiter}][^{delimiter}]*|)'
    line_pattern = f"[{delimiter}]".join([field_pattern] * len(columns))
    casts = [
        try_cast_sql(f"fields[{i}]", dtype)
        for i, dtype in enumerate(columns.values(), 1)
    ]
    error_cases = (
        f"WHEN fields[{i}] <> '' AND {name} IS NULL THEN '{name}'"
        for i, name in enumerate(columns, 1)
    )
    return f"""(
        WITH decoded AS (SELECT *, {_TEXT} AS text FROM {table} WHERE line_no > {header}),
        split AS (
            SELECT *, CASE WHEN regexp_full_match(text, '{line_pattern}') THEN list_transform(
                regexp_extract_all(text || '{delimiter}', '{field_pattern}[{delimiter}]', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
                END AS fields
            FROM decoded),
        converted AS (
            SELECT *, {", ".join(f"{expr} AS {name}" for expr, name in zip(casts, columns))}
            FROM split)
        SELECT *, CASE {" ".join(error_cases)} END AS column_name,
               CASE WHEN fields IS NULL THEN 'layout'
                    WHEN column_name IS NOT NULL THEN 'value' END AS reason
        FROM converted)"""


_CROP_COLUMNS = {
    "area_code": "bigint",
    "area": "text",
    "item_code": "bigint",
    "item": "text",
    "element_code": "bigint",
    "element": "text",
    "year_code": "int",
    "year": "int",
    "unit": "text",
    "value": "double",
    "flag_code": "text",
    "note": "text",
}
_TEMPERATURE_COLUMNS = {
    "dt": "iso_date",
    "average_temperature": "double",
    "average_temperature_uncertainty": "double",
    "country": "text",
}
_CROP_LINES = _parse_lines_query("crop_lines", _CROP_COLUMNS)
_TEMPERATURE_LINES = _parse_lines_query("temperature_lines", _TEMPERATURE_COLUMNS)
_ARCHIVE_LINES = _parse_lines_query(
    "temperature_alt_lines",
    {**_TEMPERATURE_COLUMNS, "dt": "day_first_date"},
    "|",
    header=0,
)
_FLAG_LINES = _parse_lines_query(
    "flag_lines", {"flag_code": "text", "flag_description": "text"}
)

STAGED_CROPS = (
    f"SELECT {', '.join(_CROP_COLUMNS)} FROM {_CROP_LINES} WHERE reason IS NULL"
)

STAGED_CROP_LINES = f"""
SELECT line_id, file_name, {", ".join(_CROP_COLUMNS)} FROM {_CROP_LINES} WHERE reason IS NULL"""

STAGED_TEMPERATURES = f"""
SELECT {", ".join(_TEMPERATURE_COLUMNS)} FROM {_TEMPERATURE_LINES} WHERE reason IS NULL"""

STAGED_ARCHIVE = f"""
SELECT {", ".join(_TEMPERATURE_COLUMNS)} FROM {_ARCHIVE_LINES} WHERE reason IS NULL"""

STAGED_FLAGS = (
    f"SELECT flag_code, flag_description FROM {_FLAG_LINES} WHERE reason IS NULL"
)

FILE_REPORT = f"""
SELECT file_name, count(line_id) AS data_lines, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
       count(line_id) FILTER (try(decode(raw_line)) IS NULL) AS repaired_lines,
       CASE WHEN bad_lines = 0 THEN data_lines ELSE 0 END AS loaded_rows
FROM (SELECT DISTINCT file_name FROM crop_lines) LEFT JOIN {_CROP_LINES} USING (file_name)
GROUP BY file_name"""

LOAD_ERRORS = f"""
SELECT source_table, line_id, file_name, line_no, reason, column_name FROM (
    SELECT 'crop_lines' AS source_table, * FROM {_CROP_LINES}
    UNION ALL BY NAME SELECT 'temperature_lines' AS source_table, * FROM {_TEMPERATURE_LINES}
    UNION ALL BY NAME SELECT 'flag_lines' AS source_table, * FROM {_FLAG_LINES})
WHERE reason IS NOT NULL"""

APPENDED_CROPS = f"""
SELECT * FROM crop_records UNION ALL SELECT {", ".join(_CROP_COLUMNS)} FROM crop_revisions"""

RECORDS = """(
    SELECT line_id,
           CASE WHEN try(json_type(raw_line)) = 'OBJECT' THEN raw_line END::JSON AS record
    FROM series_lines)"""

WELL_FORMED_PAIRS = f"""(
    WITH pairs AS (
        SELECT line_id, record, unnest(data) AS pair, generate_subscripts(data, 1)::INT AS pair_no
        FROM (SELECT *, json_extract(record, '$.data[*]') AS data FROM {RECORDS}))
    SELECT line_id, record, pair_no, (pair ->> 0) AS period, TRY_CAST(period[1:4] AS INT) AS year,
           {try_cast_sql("(pair ->> 1)", "double")} AS value
    FROM pairs
    WHERE regexp_full_match(period, '[0-9]{{4}}(Q[1-4]|0[1-9]|1[0-2])?')
      AND json_array_length(pair) >= 2 AND ((pair ->> 1) IS NULL OR value IS NOT NULL))"""

INDEX_EXTRACT = f"""
SELECT coalesce(record ->> 'series_id', '') AS series_id, record ->> 'name' AS name,
       coalesce(record ->> 'units', '') AS units, coalesce(record ->> 'f', '') AS f,
       coalesce(record ->> 'copyright', '') AS copyright,
       coalesce(record ->> 'source', '') AS source,
       coalesce(record ->> 'geography', '') AS geography,
       coalesce(record ->> 'start', '') AS start_year, coalesce(record ->> 'end', '') AS end_year,
       coalesce(record ->> 'last_historical_period', '') AS last_historical_period,
       coalesce(record ->> 'last_updated', '') AS last_updated, year, value
FROM {WELL_FORMED_PAIRS}
WHERE (record ->> 'name') = 'Agricultural Chemicals Production Index, Annual'
  AND length(period) = 4"""

STAGED_INDEX = f"""
SELECT * REPLACE (
    {try_cast_sql("start_year", "int")} AS start_year, {try_cast_sql("end_year", "int")} AS end_year,
    {try_cast_sql("last_historical_period", "int")} AS last_historical_period,
    {try_cast_sql("last_updated", "time")} AS last_updated)
FROM ({INDEX_EXTRACT})"""
