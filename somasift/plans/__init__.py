"""End-to-end jobs. Each takes a SparkSession and the input location and returns a DataFrame.

Jobs that write results also take `out_dir`. If it is omitted, they write to the run's scratch
directory, which is deleted when the application ends.
"""
