"""Jobs that chain the operators into layers, and report queries that take a
Spark session and a folder of tables. Reference SQL for the queries lives in
``sql/`` and is loaded by :mod:`layerkit.plans.oracle`."""
