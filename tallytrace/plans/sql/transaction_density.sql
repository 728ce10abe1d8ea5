SELECT *,
    round(
        0.6::DOUBLE * density_1min / greatest(max(density_1min) OVER (), 1)
        + 0.4::DOUBLE * density_5min / greatest(max(density_5min) OVER (), 1),
        4
    ) AS density_score,
    density_1min >= 15 AS high_density
FROM (
    SELECT a.doc_id,
        count(*) FILTER (b.t - a.t <= 60) AS density_1min,
        count(*) FILTER (b.t - a.t <= 300) AS density_5min
    FROM (SELECT *, place + unnest(range(1, 21)) AS later FROM timeline) AS a
    LEFT JOIN timeline AS b ON b.source_file = a.source_file AND b.place = a.later
    GROUP BY a.doc_id
)
