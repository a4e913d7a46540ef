"""ratewise: usage-based billing analytics on Apache Spark.

Rates telecom usage into monthly invoices, flags billing anomalies and alerts on
them, reconciles billed revenue with ERP records, reports on platform cost and
job reliability, applies confirmed agent write commands with an audit trail,
searches billing FAQ text and keeps running charge estimates with Structured
Streaming.  Every operator is a DataFrame-to-DataFrame function; jobs under
``ratewise.plans`` wire them to Parquet tables.
"""

__version__ = "0.1.0"
