SELECT * EXCLUDE (positions)
FROM ${indicators_by_grain}
WHERE grain <> 'employee'
