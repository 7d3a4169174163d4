"""patrolstat: Spark jobs over city incident records.

The library reads incident, police-station, income and reverse-geocoding
tables (as Parquet, CSV files or raw CSV lines), cleans and combines them,
and answers reporting questions with DataFrame and SQL plans: busiest months,
parts of the day, distances from stations, data-quality audits and more.

Every job is a function returning a lazy DataFrame; nothing is collected to
the driver except bounded metadata such as a file's header line.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
