-- Distinct stored item codes of the issues ledger, NULL kept.
SELECT DISTINCT codigo FROM salidas
