"""clinicmart: appointment analytics on Spark.

Turns a clinic booking-system export into an enriched appointment log and a
BI star schema (appointment fact, patient/clinic/treatment dimensions,
monthly funnel, cohort retention) plus profiles and KPI reports.  Every job is
a DataFrame plan built from Spark's native expressions, so the same code runs
on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
