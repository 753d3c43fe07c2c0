-- The features that each grain uses, scaled over all areas.
WITH scaled AS (
    SELECT area_id, grain, period, coalesce(
        (COLUMNS('mean|change|lag') - min(COLUMNS('mean|change|lag')) OVER own) / nullif(
            max(COLUMNS('mean|change|lag')) OVER own - min(COLUMNS('mean|change|lag')) OVER own, 0),
        0), label
    FROM model_features
    WINDOW own AS (PARTITION BY grain)
)
SELECT * REPLACE (
    CASE WHEN grain = 'hour' THEN price_change END AS price_change,
    CASE WHEN grain = 'hour' THEN lag_1 END AS lag_1)
FROM scaled
