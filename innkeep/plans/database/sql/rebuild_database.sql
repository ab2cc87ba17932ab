-- uses: load_outcomes
SELECT table_name, outcome, count(*) AS row_count FROM load_outcomes GROUP BY ALL
