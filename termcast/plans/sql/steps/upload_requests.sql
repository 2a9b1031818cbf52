-- The requests in accepted uploads, with an id and their upload's settings.
SELECT r.*, row_number() OVER () AS request_id, resolved_term AS snapshot_term,
       least(greatest(coalesce(top_k, 8), 3), 20) AS top_k
FROM upload_rows r JOIN uploads USING (upload_id) JOIN resolve_term USING (upload_id)
