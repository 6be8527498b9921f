-- The records on which the warehouse is built. Definitions that start from documents read others in their place.
SELECT * FROM standing_deliveries
