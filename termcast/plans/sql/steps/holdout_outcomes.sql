-- The live model's holdout forecasts that can be judged in credits.
SELECT * FROM forecasts_of_holdout WHERE tc_dangky > 0 AND tc_hoanthanh IS NOT NULL
