"""DuckDB SQL equivalents of the queries in `ratewood.plans.loading`."""

from ratewood.functions.csv_fields import NULL_TOKENS
from ratewood.plans.shared_sql import LATEST_POLICIES_CTES, POLICY_COLUMNS_SQL
from ratewood.schema import POLICY_SCHEMA, RECORD_KEYS, RECORD_SCHEMA

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_DECLARED_COLUMNS_SQL = ", ".join(
    f"({index}, '{field.name}', '{field.dataType.simpleString()}')"
    for index, field in enumerate(POLICY_SCHEMA)
)


def _typed_casts_sql(source: str) -> str:
    """Return a subquery that adds ``as_string``, ``as_double`` and ``as_bigint`` casts of ``text``."""
    return f"""(
    SELECT *, text AS as_string,
           if(regexp_full_match(text, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(text AS DOUBLE)),
              TRY_CAST(text AS DOUBLE), NULL) AS as_double,
           if(as_double = floor(as_double), TRY_CAST(trim(text) AS BIGINT), NULL) AS as_bigint
    FROM {source})"""


_POLICY_VALUES = ", ".join(
    f"any_value(as_{field.dataType.simpleString()}) FILTER (name = '{field.name}') AS {field.name}"
    for field in POLICY_SCHEMA
)

PARSED_LINES = rf"""
trimmed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_replace(if(is_header, regexp_replace(line, '^\x{{FEFF}}', ''), line), '\r$', '')
               AS body
    FROM policy_csv_lines),
split AS (
    SELECT file_name, line_no, line, is_header,
           if(regexp_full_match(body || ',', '({_CSV_FIELD_PATTERN},)*'),
              [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(body || ',', '{_CSV_FIELD_PATTERN},', 1)], NULL) AS fields
    FROM trimmed WHERE is_header OR trim(body, ' ') <> ''),
header AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS place,
           unnest(fields) AS column_name
    FROM split WHERE is_header),
texts AS (
    SELECT file_name, line_no, place,
           if(list_contains({list(NULL_TOKENS)}, fields[place]), NULL, fields[place]) AS text
    FROM split JOIN header USING (file_name) WHERE NOT is_header AND len(fields) <= width),
field_values AS {_typed_casts_sql("texts")},
matched AS (
    SELECT file_name, no, name, kind, min(place) AS place, min(width) AS width
    FROM header JOIN (VALUES {_DECLARED_COLUMNS_SQL}) AS declared(no, name, kind) ON lower(column_name) = name
    GROUP BY ALL),
typed AS (
    SELECT file_name, line_no, {_POLICY_VALUES},
           arg_min(name, no) FILTER (text IS NOT NULL AND (kind = 'bigint' AND as_bigint IS NULL
                                     OR kind = 'double' AND as_double IS NULL)) AS refused
    FROM field_values JOIN matched USING (file_name, place) GROUP BY file_name, line_no),
parsed AS (
    SELECT *, CASE WHEN width IS NULL THEN 'bad_header'
                   WHEN fields IS NULL THEN 'broken_quoting'
                   WHEN len(fields) > width THEN 'surplus_fields'
                   WHEN refused IS NOT NULL THEN 'bad_number' END AS reason
    FROM split
    LEFT JOIN (SELECT file_name, width FROM matched GROUP BY file_name, width HAVING count(*) = 12)
        USING (file_name)
    LEFT JOIN typed USING (file_name, line_no)
    WHERE NOT is_header)"""

INFERRED_COLUMN_TYPES = rf"""
WITH {PARSED_LINES}
SELECT file_name, CAST(place - 1 AS INTEGER) AS column_no, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(as_bigint) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) = count(line_no)
                THEN 'bigint'
            WHEN count(as_double) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS n_rows, count(line_no) - count(text) AS n_nulls
FROM header LEFT JOIN field_values USING (file_name, place)
GROUP BY file_name, place, column_name
"""

INFERRED_VALUES = f"""
WITH {PARSED_LINES}
SELECT file_name, dense_rank() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_index,
       column_no, column_name, inferred_type AS stored_type,
       if(inferred_type = 'bigint', as_bigint, NULL) AS bigint_value,
       if(inferred_type = 'double', as_double, NULL) AS double_value,
       if(inferred_type = 'string', as_string, NULL) AS string_value
FROM field_values JOIN (SELECT *, column_no + 1 AS place FROM ({INFERRED_COLUMN_TYPES}))
USING (file_name, place)
"""

REJECTED_LINES = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, reason, if(reason = 'bad_number', refused, NULL) AS bad_column, line
FROM parsed WHERE reason IS NOT NULL
"""

INGESTED_POLICIES = f"""
WITH {PARSED_LINES}
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_no, {POLICY_COLUMNS_SQL}
FROM parsed WHERE reason IS NULL
"""

_COLUMN_DIFFS_SQL = ", ".join(
    f"if(d.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in POLICY_SCHEMA.names[1:]
)

DELIVERY_CHANGES = f"""
WITH {PARSED_LINES}, {LATEST_POLICIES_CTES},
delivered AS (
    SELECT * FROM parsed WHERE reason IS NULL AND idpol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY file_name DESC, line_no DESC) = 1),
comparable AS (
    SELECT * REPLACE (if(isnan(exposure), NULL, exposure) AS exposure,
                      if(isnan(density), NULL, density) AS density)
    FROM stored)
SELECT idpol, file_name, line_no,
       CASE WHEN is_new THEN 'new' WHEN differences = '' THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', differences, NULL) AS changed_columns
FROM (SELECT d.idpol, file_name, line_no, s.idpol IS NULL AS is_new,
             concat_ws(',', {_COLUMN_DIFFS_SQL}) AS differences
      FROM delivered AS d LEFT JOIN comparable AS s ON d.idpol = s.idpol)
"""

PARSED_MESSAGES = """
messages AS (
    SELECT message_id, if(json_valid(payload), payload, 'null') AS body,
           json_type(body) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(body, '$[*]')) AS is_good
    FROM request_messages),
records AS (
    SELECT message_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS record_no,
           unnest(items) AS record
    FROM (SELECT message_id, json_extract(body, '$[*]') AS items FROM messages WHERE is_good)),
members AS (
    SELECT message_id, record_no, member.key, member.type, member.value ->> '$' AS text
    FROM records, json_each(record) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, record_no, key ORDER BY id DESC) = 1)"""

_RECORD_VALUES = ", ".join(
    f"any_value(as_{field.dataType.simpleString()}) FILTER (key = '{key}' AND "
    f"(type = 'VARCHAR') = {field.dataType.simpleString() == 'string'}) AS {field.name}"
    for key, field in zip(RECORD_KEYS, RECORD_SCHEMA, strict=True)
)
_NON_NULL_COUNT_EXPR = " + ".join(
    f"CAST({name} IS NOT NULL AS INTEGER)" for name in RECORD_SCHEMA.names
)

TYPED_RECORDS = f"""
WITH {PARSED_MESSAGES}
SELECT * EXCLUDE (n_given), CAST(n_given - ({_NON_NULL_COUNT_EXPR}) AS INTEGER) AS n_mistyped
FROM (SELECT message_id, record_no, {_RECORD_VALUES},
             count(*) FILTER (list_contains({list(RECORD_KEYS)}, key) AND type <> 'NULL') AS n_given
      FROM records LEFT JOIN {_typed_casts_sql("members")} USING (message_id, record_no)
      GROUP BY message_id, record_no)
"""

_TABLE_STATS_SQL = """count(*) AS n_rows, count(DISTINCT idpol) AS n_policies,
    CAST(coalesce(sum(claimnb), 0) AS BIGINT) AS claims"""

WRITE_ATTEMPTS = f"""
SELECT 1 AS attempt, 'created' AS outcome, {_TABLE_STATS_SQL} FROM policies
UNION ALL SELECT 2, 'refused', {_TABLE_STATS_SQL} FROM policies
UNION ALL SELECT 3, 'replaced', {_TABLE_STATS_SQL} FROM policy_updates
"""

DATABASE_POLICIES = f"""
SELECT * REPLACE (if(isfinite(exposure), exposure, NULL) AS exposure,
                  if(isfinite(density), density, NULL) AS density)
FROM (SELECT {POLICY_COLUMNS_SQL} FROM policies)
"""

FIRST_POLICIES = (
    f"SELECT row_no, {POLICY_COLUMNS_SQL} FROM policies ORDER BY row_no LIMIT 10"
)

MERGED_POLICIES = f"WITH {LATEST_POLICIES_CTES} SELECT * FROM merged"
