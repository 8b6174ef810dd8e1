"""Ready-made queries. Each is a function of a session and a data folder and returns a DataFrame.

They only wire input tables to operators and jobs, with default parameters. Queries that run a job
send its output to scratch space; call the job itself to keep it.
"""
