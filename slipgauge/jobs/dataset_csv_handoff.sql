-- The round trip changes nothing.
SELECT * FROM ${analytical_dataset}
