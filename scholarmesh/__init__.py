"""scholarmesh: link a roster of researchers to bibliographic author profiles on Spark.

The library is a set of lazy DataFrame operators (``operators``), column
functions (``functions``), readers and writers (``sources``), end-to-end jobs
(``plans``) and incremental streaming variants (``streaming``).  Every job reads
snapshot tables and returns a DataFrame; nothing is collected to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
