"""ledgerflow: a PySpark engine that cleans banking data into a validated warehouse.

Sub-packages:

- ``functions``: column-level cleansing rules (dates, times, amounts, codes).
- ``sources``: input tables, the CSV drop-file reader and JDBC access.
- ``operators``: DataFrame operators (mappings, de-duplication, integrity
  checks, profiles, keys, schema conformance).
- ``plans``: the jobs of the warehouse: loads, reports, audit, models.
- ``streaming``: Structured Streaming versions of the file-feed jobs.
"""

__version__ = "0.1.0"
