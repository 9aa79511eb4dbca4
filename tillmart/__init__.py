"""A retail order data mart on Spark: from raw invoice files to a validated warehouse and reports.

Packages, in data flow order:

sources    read raw CSV files and publish processed tables
feed       clean invoice lines, model them into four tables, and audit the feed
quality    run the data quality gate and audit on the four tables
warehouse  load the tables incrementally into Parquet or a SQL database, and amend them
analytics  build reports and analyses from the warehouse
learning   train machine learning models on warehouse data

``plans`` chains these steps into jobs, and ``streaming`` runs them as data arrives. ``functions`` and
``operators`` provide the shared column expressions and generic DataFrame operators.
"""

__version__ = "0.1.0"
