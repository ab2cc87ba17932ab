-- uses: log_entries, log_values
-- Each desk entry with its payload as maps of texts, numbers and times by column name.
SELECT e.*, texts, numbers, times, coalesce(map_keys(texts), []) AS named,
       NOT readable OR coalesce(has_unreadable_value, false) AS unreadable
FROM log_entries e
LEFT JOIN (
    SELECT entry_id,
           map_from_entries(list((column_name, nullif(raw_text, '')))) AS texts,
           map_from_entries(list((column_name, number_value))) AS numbers,
           map_from_entries(list((column_name, time_value))) AS times,
           bool_or(state = 'unreadable') AS has_unreadable_value
    FROM log_values GROUP BY entry_id
) USING (entry_id)
