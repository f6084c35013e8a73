"""Service analytics for a rental motorbike fleet, built on PySpark.

Package layers, from lowest to highest:

* ``functions``: column expressions that parse and clean manually entered values.
* ``operators``: generic DataFrame operators that tolerate key skew.
* ``sources``: declared schemas, versioned tables, CSV and JDBC.
* ``plans``: business rules, implemented as DataFrame transformations.
* ``models``: mileage, tire life and complaint label models, fitted by aggregation.
* ``jobs`` and ``streaming``: restartable jobs that read from and write to a warehouse.
* ``queries``: predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
