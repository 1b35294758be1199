"""Jobs over a data folder: each takes ``(spark, data_dir)`` plus parameters,
reads the tables it needs, composes operators and returns a DataFrame (and,
where the job's purpose is a stored table, writes it first)."""
