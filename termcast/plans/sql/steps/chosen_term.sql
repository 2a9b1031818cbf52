-- The default snapshot and holdout term if the history has it, else its latest term.
SELECT hoc_ky, start_year, term_no
FROM current_records
ORDER BY hoc_ky = 'HK2 2023-2024' DESC, start_year DESC, term_no DESC
LIMIT 1
