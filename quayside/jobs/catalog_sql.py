"""DuckDB reference queries for the catalog jobs."""

_CLEANED_COLUMNS = r"""
SELECT *, regexp_replace(
              regexp_replace(regexp_replace(raw_name, '[<>*#,.%&;:\\+?/]', '', 'g'),
                             '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
              '[ -]', '_', 'g') AS clean_name
FROM feed_columns
"""

CLEAN_NAMES = f"""
SELECT column_id, feed_id, raw_name, clean_name, clean_name <> raw_name AS renamed,
       CASE WHEN clean_name = '' THEN 'empty'
            WHEN count(*) OVER (PARTITION BY feed_id, lower(clean_name)) > 1 THEN 'collision'
       END AS problem
FROM ({_CLEANED_COLUMNS})
"""

FEED_KEYS = f"""
SELECT feed_id,
       CASE WHEN bool_or(is_key) THEN 'declared' WHEN bool_or(in_key) THEN 'default' ELSE 'none' END
           AS key_source,
       coalesce(list(raw_name ORDER BY ordinal, column_id) FILTER (in_key), []) AS key_names,
       string_agg('data.' || raw_name || ' = newData.' || raw_name, ' and '
                  ORDER BY ordinal, column_id) FILTER (in_key) AS match_condition,
       bool_or(in_key AND clean_name <> raw_name) AS key_renamed
FROM (
    SELECT *, if(bool_or(is_key) OVER (PARTITION BY feed_id), is_key,
                 NOT starts_with(raw_name, '_')) AS in_key
    FROM ({_CLEANED_COLUMNS})
)
GROUP BY feed_id
"""

VIEW_DEFINITIONS = f"""
SELECT feed_id,
       'with(' || string_agg(clean_name || ' ' || coalesce(sql_type, 'VARCHAR(1000)'), ', '
                             ORDER BY ordinal, column_id) || ')' AS view_schema,
       count(*) AS n_columns, count(*) - count(sql_type) AS n_fallback
FROM (
    SELECT *, CASE type_name WHEN 'double' THEN 'FLOAT' WHEN 'string' THEN 'VARCHAR(1000)'
                             WHEN 'int' THEN 'INT' WHEN 'timestamp' THEN 'DATETIME2(3)'
                             WHEN 'datetime' THEN 'DATETIME2(3)' WHEN 'date' THEN 'DATE'
                             WHEN 'time' THEN 'TIME(7)' END AS sql_type
    FROM ({_CLEANED_COLUMNS})
)
GROUP BY feed_id
"""
