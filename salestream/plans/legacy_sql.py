"""Reference SQL for the legacy-store queries, used to test the DataFrame plans.

Each statement reads the stored tables as views named after them and states what the
query of the same name returns; it runs on Spark SQL and DuckDB alike.
"""

# Sightings of batches 0 to 99, from every launch of the old job.
QUERY_NEW_PRODUCTS_SQL = """
SELECT doc_id, batch_id, product_name, first_seen_at
FROM legacy_new_products
WHERE batch_id BETWEEN 0 AND 99
"""

# The statistics row written last: whole seconds of created_at, then its fraction padded
# to nine digits (fraction lengths vary, so text order is not time order), then doc_id.
QUERY_LATEST_STATS_SQL = """
SELECT doc_id, batch_id, unique_products_approx, top10_products_approx, created_at
FROM legacy_stats
ORDER BY CAST(regexp_replace(created_at, '[.][0-9]*', '') AS TIMESTAMP) DESC,
         rpad(regexp_extract(created_at, '[.]([0-9]+)', 1), 9, '0') DESC,
         doc_id DESC
LIMIT 1
"""

# One row per product name: its earliest announcement as an instant (whole seconds, then
# the fraction padded to nine digits, then doc_id) and the number of announcements.
LEGACY_FIRST_SIGHTINGS_SQL = """
SELECT product_name, first_seen_at, doc_id AS first_doc_id, announcements
FROM (
  SELECT product_name, first_seen_at, doc_id,
         COUNT(*) OVER (PARTITION BY product_name) AS announcements,
         ROW_NUMBER() OVER (
           PARTITION BY product_name
           ORDER BY CAST(regexp_replace(first_seen_at, '[.][0-9]*', '') AS TIMESTAMP),
                    rpad(regexp_extract(first_seen_at, '[.]([0-9]+)', 1), 9, '0'), doc_id) AS rn
  FROM legacy_new_products
) AS ranked
WHERE rn = 1
"""

# Launches of the old job: rows in instant order; a launch starts at the first row and
# wherever the batch id does not increase. Batch ids rise within a launch, so the last
# row holds the largest one.
LEGACY_RUN_SEGMENTS_SQL = """
WITH ordered AS (
  SELECT batch_id, created_at,
         ROW_NUMBER() OVER w AS idx,
         LAG(batch_id) OVER w AS prev_batch
  FROM legacy_stats
  WINDOW w AS (ORDER BY CAST(regexp_replace(created_at, '[.][0-9]*', '') AS TIMESTAMP),
                        rpad(regexp_extract(created_at, '[.]([0-9]+)', 1), 9, '0'), doc_id)
), flagged AS (
  SELECT *, SUM(CASE WHEN prev_batch IS NULL OR batch_id <= prev_batch THEN 1 ELSE 0 END)
              OVER (ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS launch_no
  FROM ordered
)
SELECT CAST(launch_no AS INT) AS launch_no,
       CAST(min_by(created_at, idx) AS TIMESTAMP) AS started_at,
       CAST(max_by(created_at, idx) AS TIMESTAMP) AS ended_at,
       COUNT(*) AS batches,
       MAX(batch_id) AS max_batch_id,
       MAX(batch_id) + 1 - COUNT(*) AS skipped_batches
FROM flagged
GROUP BY launch_no
"""
