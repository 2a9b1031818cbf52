-- Each request's features from the snapshot term.
SELECT * FROM snapshot_features_of_snapshot_requests
