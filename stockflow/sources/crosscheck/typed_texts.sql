-- Every hand-typed text of the budget and the report files, read as a month and as a number.
WITH texts AS (
    SELECT month_text AS text FROM budget_rows
    UNION SELECT qty_text FROM budget_rows
    UNION SELECT unnest(regexp_split_to_array(body, '\t|\r?\n')) FROM report_files
),
days AS (
    SELECT text, trim(text, ' ') AS t, trim(text, E' \t\n\f\r' || chr(11)) AS n,
        CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d?') THEN try_strptime(t, '%Y-%m')
            WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d')
            WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
            WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN
                try_strptime(t[1:10] || ' ' || t[12:19], '%Y-%m-%d %H:%M:%S')
                - to_minutes(CASE WHEN regexp_full_match(t, '.*[+-]\d\d:\d\d') THEN
                    if(t[-6] = '-', -1, 1) * (TRY_CAST(t[-5:-4] AS INT) * 60 + TRY_CAST(t[-2:] AS INT)) ELSE 0 END)
        END AS moment
    FROM texts
)
SELECT text,
    CAST(date_trunc('month', moment) AS DATE) AS month,
    CASE WHEN regexp_full_match(lower(n), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
        THEN TRY_CAST(n AS DOUBLE) END AS number
FROM days
