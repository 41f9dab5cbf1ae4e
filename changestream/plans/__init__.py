"""Ready-made jobs.  Each takes a SparkSession and the folder holding the
feed's Parquet tables and returns a DataFrame; jobs with side effects (saved
reports, replaced tables) perform them before returning."""
