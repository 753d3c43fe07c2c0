-- Each grain's length, and how far its label lies from its start.
SELECT * FROM (VALUES
    ('hour', INTERVAL 1 HOUR, INTERVAL 0 DAY),
    ('day', INTERVAL 1 DAY, INTERVAL 0 DAY),
    ('week', INTERVAL 7 DAY, INTERVAL 6 DAY)) AS grains(grain, step, label_shift)
