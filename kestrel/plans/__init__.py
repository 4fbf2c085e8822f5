"""End-to-end jobs.  Each public job takes (spark, folder) where `folder` holds the input tables,
and returns a DataFrame; churn and project specifics live only here."""
