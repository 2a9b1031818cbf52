-- Both saved models' raw rates for the whole history.
SELECT ma_so_sv, hoc_ky,
       sum(output) FILTER (model_name = 'live') AS live_rate,
       sum(output) FILTER (model_name = 'candidate') AS candidate_rate
FROM keyed_of_training_matrix JOIN tree_outputs_of_training_matrix USING (row_key)
GROUP BY ma_so_sv, hoc_ky
