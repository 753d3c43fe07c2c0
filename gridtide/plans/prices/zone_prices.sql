-- One row per price row and zone, nulls included.
SELECT * FROM typed_day_ahead_prices UNPIVOT INCLUDE NULLS (price FOR zone IN (
    germany, belgium, france, netherlands, switzerland, austria,
    denmark, norway, sweden, poland, czechia, hungary))
