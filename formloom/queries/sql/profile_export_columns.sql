WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM adult_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_blank,
    coalesce(sum(n) FILTER (value <> ''), 0)::BIGINT AS n_filled,
    count(*) FILTER (value <> '') AS n_distinct,
    (max(length(value)) FILTER (value <> ''))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE adult_export)) LEFT JOIN frequencies USING (column_name)
GROUP BY ALL
