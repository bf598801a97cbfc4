-- with: parsed_price_lines
SELECT file_name, count(*) FILTER (skipped) AS skipped_lines, count(*) FILTER (good) AS good_lines,
       count(*) FILTER (bad) AS bad_lines, min(line_no) FILTER (bad) AS first_bad_line,
       min(date) AS first_date, max(date) AS last_date
FROM parsed_price_lines
GROUP BY 1
