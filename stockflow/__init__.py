"""stockflow: warehouse stock-movement analytics on Apache Spark.

The library turns spreadsheet exports of stock receipts (``ingresos``) and
issues (``salidas``) into ledgers and answers the questions a spare-parts
warehouse asks of them: dashboard totals and shares, item rotation, mean time
between issues, projected annual demand, Pareto/ABC rankings, safety stock,
purchase quantities and reorder points, plus work-order enrichment and
keyword search.

Layout:

* ``functions`` - column expressions (parsing dirty text, cleaning, labels,
  exact rounding). They build JVM-side expressions; nothing runs per row in
  Python except Unicode NFKC normalisation.
* ``sources`` - readers and writers: Parquet ledgers, raw workbook rows,
  ``.xlsx`` files, JDBC, report files and ledger appends.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - complete jobs ``(spark, data_dir) -> DataFrame`` that read the
  warehouse tables from a folder and run one analysis end to end.
* ``streaming`` - Structured Streaming jobs for incremental import and
  continuously refreshed aggregates.
"""

__version__ = "0.1.0"
