"""PySpark jobs for cleaning, exploring and reporting on messy tables.

The package is organised in layers, each building on the previous ones:

* ``functions``: column expressions that parse numbers, timestamps, addresses and words from strings.
* ``sources``: explicit schemas, CSV and JSON readers, and result table storage.
* ``operators``: generic DataFrame transformations that tolerate key skew.
* ``plans``: queries and batch jobs for each domain.
* ``streaming``: jobs that update stored results as new files arrive.
"""

__version__ = "0.1.0"
