"""Jobs over the workload tables. Each job is a function of (spark, root), where root is the
folder holding the tables, and returns a DataFrame. Reference SQL beside a job states in plain
SQL what the job returns, for tests against an independent engine."""
