-- The postings that aren't current records, with the reason.
SELECT p.record_id, p.ma_so_sv, p.hoc_ky,
       CASE WHEN coalesce(p.ma_so_sv, '') = '' THEN 'no_student'
            WHEN coalesce(trim(p.hoc_ky, ' '), '') = '' THEN 'no_term'
            WHEN p.standard_label IS NULL THEN 'bad_term'
            ELSE 'superseded' END AS reason,
       kept.record_id AS kept_record_id,
       count(*) AS deliveries
FROM terms_of_academic_records p
LEFT JOIN current_records kept ON kept.ma_so_sv = p.ma_so_sv AND kept.hoc_ky = p.standard_label
WHERE p.record_id IS DISTINCT FROM kept.record_id
GROUP BY ALL
