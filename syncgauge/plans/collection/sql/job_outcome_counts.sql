WITH clock AS (SELECT TIMESTAMP '2024-01-31' AS as_of)
SELECT * FROM ({{outcomes_at_clock}})
