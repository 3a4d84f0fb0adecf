"""DataFrame -> DataFrame operators of the job-market analytics."""
