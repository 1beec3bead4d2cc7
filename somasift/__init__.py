"""Find somatic mutations in tumor RNA variant calls, without a matched normal, on Spark."""

__version__ = "0.1.0"
