"""cityzones: classify a city's grid cells by telecom activity and report air quality per zone.

The library is a set of DataFrame functions for PySpark:

* ``sources``   declared schemas and readers for the raw day files, the GeoJSON grid,
  the sensor legend and reading files, and the zone datasets;
* ``functions`` column expressions (local time, calendar, number parsing);
* ``operators`` DataFrame-to-DataFrame steps (shares, classes, spatial joins, reports);
* ``plans``     end-to-end jobs that read a folder of tables and return a DataFrame;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
