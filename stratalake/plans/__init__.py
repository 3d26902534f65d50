"""Pipelines and reports.  Functions named ``run_*`` take (spark, tables_dir)
and return the job's result DataFrame; the others are DataFrame-level steps."""
