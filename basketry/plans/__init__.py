"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
input tables (plus its own parameters) and returns the result DataFrame; jobs
that publish files write them under the shared folder from :mod:`basketry.config`
unless given an explicit output location."""
