SELECT source_file, min("timestamp") AS start_time, max("timestamp") AS end_time,
    count(*) AS n_documents, sum(total_amount)::DECIMAL(28, 2) AS amount_sum
FROM (
    SELECT *, count(*) FILTER (gap >= 5) OVER (PARTITION BY source_file ORDER BY place) AS episode
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY source_file ORDER BY place) AS gap FROM timeline)
    WHERE t IS NOT NULL
)
GROUP BY source_file, episode
HAVING count(*) >= 4
