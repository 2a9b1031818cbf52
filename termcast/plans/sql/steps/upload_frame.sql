-- The requests in accepted uploads as model-ready rows.
SELECT * FROM snapshot_features_of_upload_requests
