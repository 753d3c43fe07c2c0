-- The class of every period's move.
SELECT area_id, grain, period, basket, label FROM basket_moves
