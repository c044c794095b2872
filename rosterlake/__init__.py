"""A Spark warehouse for the nurse staffing and quality data of care facilities."""

__version__ = "0.1.0"
