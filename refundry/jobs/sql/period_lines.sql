-- Every kept ticket twice: under its month and under its quarter.
SELECT 'month' AS grain, month AS period, * FROM kept_lines
UNION ALL
SELECT 'quarter', quarter, * FROM kept_lines
