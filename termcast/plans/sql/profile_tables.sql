-- The column profiles of the three raw deliveries.
SELECT 'academic_records' AS table_name, * FROM column_profiles_of_academic_records
UNION ALL
SELECT 'admission', * FROM column_profiles_of_admission
UNION ALL
SELECT 'forecast_requests', * FROM column_profiles_of_forecast_requests
