"""End-to-end jobs.

Each module holds DataFrame-level functions (inputs in, result out) and job
functions ``*_job(spark, data_dir, ...)`` that load the input tables from a
folder of Parquet files, run the plan and perform any writes the job makes.
Where a job's result can be stated in SQL, the module also holds that SQL as a
constant, used by the tests to check the Spark plan against DuckDB.
"""
