-- One row per model-ready row and feature.
WITH cells AS (
    UNPIVOT (SELECT row_key, try_cast(COLUMNS(* EXCLUDE row_key) AS DOUBLE) FROM keyed_of_$rows)
    ON COLUMNS(* EXCLUDE row_key) INTO NAME name VALUE feature_value
)
SELECT row_key, feature, place, feature_value FROM cells JOIN feature_order ON feature = upper(name)
