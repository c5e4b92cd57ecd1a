"""Readers and writers: warehouse tables, workbook rows, JDBC, reports, ledgers."""
