"""Structured Streaming versions of the build and the landing summary.

Landed files arrive in a folder. ``raw`` turns each micro-batch of arriving
files into raw rows under their own layouts and adds them to the feed's raw
table; ``trips`` reads the raw tables as row streams to keep the fact table,
the hourly mart, the monthly averages and the cleaning funnel current;
``landing`` keeps the landing summary current as copy-log rows arrive.
Progress and aggregation state live in each query's checkpoint folder.
"""

# By default a file stream skips files dated a week or more before the newest one it has
# seen. Copies keep their old dates, so no file may be too old.
NEVER_TOO_OLD = "36500d"
