-- How often each label follows each other one.
WITH steps AS (
    SELECT grain, label AS from_label, period,
        lead(label) OVER (PARTITION BY area_id, grain ORDER BY period) AS to_label
    FROM movement_labels
), pairs AS (
    SELECT grain, from_label, to_label
    FROM period_grains, unnest([0, 1, 2]) AS a(from_label), unnest([0, 1, 2]) AS b(to_label)
), counts AS (
    SELECT grain, from_label, to_label, count(period) AS n
    FROM pairs LEFT JOIN steps USING (grain, from_label, to_label)
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY grain, from_label), 0) AS share FROM counts
