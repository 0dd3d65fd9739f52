"""fwlens: firewall-log analytics on Spark.

Parses router syslog CSV exports into a typed packet table, loads them
incrementally into an activity table partitioned by export, keeps a
source-address -> country table resolved against recorded registry answers,
and produces the chart reports (top countries, ports, host names, rule
usage, unresolved sources) for the newest export and for all history.

Subpackages:

* ``functions`` - column expressions (CSV fields, clock, packet fields, IPv4, labels);
* ``sources`` - input tables, delivery selection, stored tables and sinks;
* ``operators`` - DataFrame -> DataFrame steps (parse, legacy import, lookup,
  registry, reports);
* ``plans`` - whole jobs: reports, the incremental run, and one function per query;
* ``streaming`` - the same ingest as Structured Streaming jobs.
"""
