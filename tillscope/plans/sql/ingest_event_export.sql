WITH fields AS (
    SELECT line_id, [nullif(field, '\N') FOR field IN string_split(raw_line, chr(9))] AS f
    FROM event_export
), checked AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS id, CASE
        WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
        WHEN len([x FOR x IN [f[1], f[2], f[3], f[5]]
                IF NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)
                AND x IS NOT NULL]) > 0
            OR f[6] < '1000'
            OR f[6] IS DISTINCT FROM strftime(try_strptime(f[6], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            OR length(f[6]) <> 19
            THEN 'bad_value'
        WHEN f[1] IS NULL THEN 'null_key'
        WHEN length(f[4]) > 50 THEN 'too_long'
    END AS fault
    FROM fields
), screened AS (
    SELECT *, fault IS NULL AND row_number() OVER (PARTITION BY id, fault ORDER BY line_id) = 1 AS ok
    FROM checked
)
SELECT line_id, coalesce(fault, if(ok, 'loaded', 'duplicate_key')) AS outcome,
    CASE WHEN ok THEN id END AS event_id,
    CASE WHEN ok THEN f[2]::BIGINT END AS session_id,
    CASE WHEN ok THEN f[3]::BIGINT END AS user_id,
    CASE WHEN ok THEN f[4] END AS event_type,
    CASE WHEN ok THEN f[5]::BIGINT END AS product_id,
    CASE WHEN ok THEN f[6]::TIMESTAMP END AS event_timestamp
FROM screened
