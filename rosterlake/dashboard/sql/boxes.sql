-- uses: box_points
SELECT
    metric, box, n,
    list_min(sorted) AS min_value,
    q[1] AS q1,
    q[2] AS median,
    q[3] AS q3,
    list_max(sorted) AS max_value,
    list_min(inside) AS lower_whisker,
    list_max(inside) AS upper_whisker,
    n - len(inside) AS outliers
FROM (
    SELECT *, [
        v FOR v IN sorted
        IF v >= q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND v <= q[3] + 1.5 * (q[3] - q[1]) + 1e-9
    ] AS inside
    FROM (
        SELECT *, [
            sorted[floor(h)::INT] + (h - floor(h)) * (sorted[ceil(h)::INT] - sorted[floor(h)::INT])
            FOR h IN [least(greatest(n * p + 0.5, 1), n) FOR p IN [0.25, 0.5, 0.75]]
        ] AS q
        FROM (
            SELECT metric, box, count(*) AS n, list(value ORDER BY value) AS sorted
            FROM box_points
            GROUP BY metric, box
        )
    )
)
