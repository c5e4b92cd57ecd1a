-- Distinct non-NULL descriptions found in either ledger.
SELECT item FROM ingresos WHERE item IS NOT NULL UNION SELECT item FROM salidas WHERE item IS NOT NULL
