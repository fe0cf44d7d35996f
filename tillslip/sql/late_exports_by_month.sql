, lines AS (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS scan_month,
         epoch_us(exported_at) - epoch_us(dateScanned) AS delay
  FROM clean_receipts_x WHERE dateScanned IS NOT NULL)
SELECT scan_month, count(*) AS lines,
       count(*) FILTER (WHERE delay > 7 * CAST(86400000000 AS BIGINT)) AS late_lines,
       CAST(floor(max(delay) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM lines
GROUP BY 1
