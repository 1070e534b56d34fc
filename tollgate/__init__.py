"""tollgate: a Spark-native data-quality flow for tabular feeds.

Rows move from a relational source through a landing zone (delimited text), a raw
zone (Avro) and a master zone (Parquet).  At each hop a rule tags every row,
failures are quarantined, repairs readmit what they can, the rest is kept as a
dead letter, and the counts are published as metrics messages.

Packages:
  functions  column expressions: rules, repairs, line codec, message texts
  sources    readers and writers: landing text, zones, JDBC, metrics topics
  operators  DataFrame -> DataFrame transformations: gates, profiles, metrics analysis
  plans      the jobs and the chain that wire operators to storage
  streaming  Structured Streaming versions of the landing and metrics jobs
"""
