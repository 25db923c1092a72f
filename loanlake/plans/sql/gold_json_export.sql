SELECT * REPLACE (report_date::VARCHAR AS report_date) FROM manager_branch_summary
