-- uses: log_values
SELECT entry_id, column_name, raw_text, state, number_value, time_value
FROM log_values
WHERE verb IN ('insert', 'update') AND kind IS NOT NULL
