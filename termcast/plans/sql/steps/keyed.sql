-- Rows with a key of their own.
SELECT *, row_number() OVER () AS row_key FROM $rows
