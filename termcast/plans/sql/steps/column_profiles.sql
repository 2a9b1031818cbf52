-- Missing values, distinct values and numeric range of each column.
WITH cells AS (
    UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM $rows)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
), cleaned AS (
    SELECT column_name,
           CASE WHEN cell.kind <> 'DOUBLE' OR isfinite(try_cast(cell.text AS DOUBLE)) THEN cell.text END AS content,
           CASE WHEN cell.kind IN ('INTEGER', 'DOUBLE') THEN content::DOUBLE END AS number
    FROM cells
)
SELECT column_name, count(*) AS n_rows, count(*) - count(content) AS n_missing,
       count(DISTINCT number) + count(DISTINCT content) FILTER (number IS NULL) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cleaned
GROUP BY column_name
