"""Batch jobs that read paths and tables, run the plans and write the results. All are safe to rerun."""
