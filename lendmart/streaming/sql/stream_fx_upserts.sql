-- The stream ends in the same table as a full load.
SELECT * FROM stage_fx_rates
