-- Rows with the year, number and standard label of their hoc_ky; all null if the label isn't valid.
WITH parts AS (
    SELECT *,
           regexp_extract(
               regexp_replace(trim(hoc_ky, ' '), '^([0-9]{4}-[0-9]{4})-([1-9])$', 'HK\2 \1'),
               '^HK([1-9])(?: +|_)([0-9]{4})-([0-9]{4})$', ['n', 'y', 'z']) AS part
    FROM $rows
), checked AS (
    SELECT *, try_cast(part.z AS INT) = try_cast(part.y AS INT) + 1 AS is_valid FROM parts
)
SELECT * EXCLUDE (part, is_valid),
       CASE WHEN is_valid THEN try_cast(part.y AS INT) END AS start_year,
       CASE WHEN is_valid THEN try_cast(part.n AS INT) END AS term_no,
       CASE WHEN is_valid THEN 'HK' || part.n || ' ' || part.y || '-' || part.z END AS standard_label
FROM checked
