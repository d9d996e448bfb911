"""Value-cache jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import cache as ops
from railpulse.sources.tables import read_table


def fresh_value_lookup(spark: SparkSession, base_dir: str, ttl: str = "5 minutes") -> DataFrame:
    """Each cache read answered with the latest fresh written value."""
    return ops.fresh_value_lookup(read_table(spark, base_dir, "cache_ops"), ttl)


# Reference SQL (DuckDB) over the tables registered as views under their names.

FRESH_VALUE_LOOKUP_SQL = """
WITH o AS (
  SELECT seq, key, op, ts,
         last_value(CASE WHEN op = 'set' THEN struct_pack(s_ts := ts, s_seq := seq, s_value := value) END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM cache_ops
)
SELECT seq, key, ts,
       CASE WHEN c IS NOT NULL AND epoch_us(ts) - epoch_us(c.s_ts) < 300000000 THEN c.s_value END AS value,
       CASE WHEN c IS NOT NULL AND epoch_us(ts) - epoch_us(c.s_ts) < 300000000 THEN c.s_seq END AS set_seq
FROM o WHERE op = 'get'
"""
