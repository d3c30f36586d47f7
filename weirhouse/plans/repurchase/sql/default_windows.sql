WITH shifts AS (
    SELECT 'train' AS p_ds, DATE '2016-06-30' - days::INTEGER AS y_end FROM range(0, 90, 3) back(days)
    UNION ALL SELECT 'test', DATE '2016-10-01'
)
SELECT p_ds, y_end - 61 AS y_start, y_end, span, y_end - 93 - span AS x_start, y_end - 93 AS x_end
FROM (SELECT *, unnest([3, 6, 13, 20, 27, 29, 59]) AS span FROM shifts)
