"""threatlake: honeypot log analytics on Spark.

Raw SSH/Telnet honeypot log lines become deduplicated tables of attackers,
sessions, login attempts and commands; addresses are enriched with
countries; attackers are scored and clustered; hourly attack volume is
forecast; and dashboard reports are answered, all as DataFrame functions.

Layout:

* ``functions``  column expressions (time parsing, IP addresses, rounding)
* ``sources``    log files, stored tables, snapshots and exports
* ``operators``  DataFrame -> DataFrame transforms
* ``plans``      whole jobs that read stored tables and write results
* ``streaming``  Structured Streaming ingest
"""

__version__ = "0.1.0"
