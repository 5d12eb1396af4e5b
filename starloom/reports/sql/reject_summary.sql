SELECT reject_reason, reject_severity, count(*) AS records,
    row_number() OVER (ORDER BY count(*) DESC, reject_reason, reject_severity) AS position
FROM rejected_rows GROUP BY reject_reason, reject_severity
