SELECT check_name, actual_count, if(actual_count = 0, 'PASS', 'FAIL') AS status
FROM bank_fact_counts
WHERE source = 'monthly'
