-- uses: merge_customer_events
SELECT used_feature_x, churned, observed, 1e0 * in_row * in_column / total AS expected
FROM (SELECT cell[1] AS used_feature_x, cell[2] AS churned, count(*) AS total,
             count(*) FILTER (m.used_feature_x = cell[1]) AS in_row, count(*) FILTER (m.churned = cell[2]) AS in_column,
             count(*) FILTER ([m.used_feature_x, m.churned] = cell) AS observed
      FROM (SELECT used_feature_x, churned, unnest([[false, false], [false, true], [true, false], [true, true]]) AS cell
            FROM merge_customer_events) m
      GROUP BY cell)
WHERE in_row > 0 AND in_column > 0
