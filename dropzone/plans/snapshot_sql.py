"""DuckDB statements that state what the snapshot reports return.

They run over the snapshot tables registered as views under their own names
and serve as independent checks of the Spark plans in ``snapshot.py``. The
landing and archive directories are the parents of the top-level entries.
"""

# Files directly in the landing directory (the shallowest folder of the snapshot).
_LISTED = """
WITH roots AS (
  SELECT min(regexp_replace(path, '/[^/]*$', '')) AS root
  FROM landing_files
  WHERE length(path) - length(replace(path, '/', '')) =
        (SELECT min(length(path) - length(replace(path, '/', ''))) FROM landing_files)
),
listed AS (
  SELECT l.* FROM landing_files l, roots
  WHERE NOT l.is_dir AND regexp_replace(l.path, '/[^/]*$', '') = roots.root
)
"""

_CHECKED = _LISTED + """,
checked AS (
  SELECT path, name, length, modification_time, landed_at,
         md5(coalesce(content, ''::BLOB)) AS checksum
  FROM listed
),
classified AS (
  SELECT c.*,
         c.name IN (SELECT name FROM destination_entries) AS name_taken,
         c.checksum IN (SELECT "Cheksum" FROM trace_ledger WHERE "Cheksum" IS NOT NULL) AS checksum_seen
  FROM checked c
)
"""

FILE_STEMS = """
SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', '') AS stem
FROM landing_files
"""

INVENTORY_BY_EXTENSION = _LISTED + """
SELECT CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS extension,
       count(*)::BIGINT AS n_files, sum(length)::BIGINT AS n_bytes,
       count(*) FILTER (WHERE length = 0)::BIGINT AS n_empty
FROM listed GROUP BY 1
"""

LATE_DELIVERIES = _LISTED + """
SELECT name, modification_time, landed_at,
       (epoch_us(landed_at) - epoch_us(modification_time)) / 3600000000.0 AS lag_hours
FROM listed
WHERE landed_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(modification_time) > 86400000000
"""

STEM_COLLISIONS = _LISTED + """
SELECT regexp_replace(name, '\\.[^.]*$', '') AS stem, count(*)::BIGINT AS n_files,
       list_sort(list(name)) AS names
FROM listed GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_CONTENT_GROUPS = _CHECKED + """
SELECT checksum, count(*)::BIGINT AS n_files, min(length)::BIGINT AS length,
       list_sort(list(name)) AS names
FROM checked GROUP BY 1 HAVING count(*) >= 2
"""

CLASSIFY_FILES = _CHECKED + """
SELECT name, checksum, name_taken, checksum_seen,
       CASE WHEN NOT name_taken AND NOT checksum_seen THEN 'MOVE SUCCESS: File''s Name  dosen''t exist yet !'
            WHEN name_taken AND NOT checksum_seen THEN 'MOVE FAILED: File''s Name Already Exists'
            ELSE 'MOVE FAILED' END AS "State",
       CASE WHEN NOT name_taken AND NOT checksum_seen THEN 'Cheksum dosen''t exist yet !'
            WHEN name_taken AND NOT checksum_seen THEN ''
            WHEN NOT name_taken THEN 'Cheksum Exists Already !'
            ELSE 'Cheksum AND Name Exists Already !' END AS "Message",
       NOT name_taken AND NOT checksum_seen AS admitted
FROM classified
"""

FLAG_NAME_TAKEN = _CHECKED + "SELECT name, name_taken FROM classified"

FLAG_CHECKSUM_SEEN = _CHECKED + "SELECT name, checksum, checksum_seen FROM classified"

ADMISSION_OUTCOME_COUNTS = _CHECKED + """
, cells AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) t(name_taken, checksum_seen))
SELECT cells.name_taken, cells.checksum_seen,
       count(c.name)::BIGINT AS n_files, coalesce(sum(c.length), 0)::BIGINT AS n_bytes,
       count(DISTINCT c.checksum)::BIGINT AS n_distinct_checksums
FROM cells LEFT JOIN classified c
  ON c.name_taken = cells.name_taken AND c.checksum_seen = cells.checksum_seen
GROUP BY 1, 2
"""

ADMITTED_TWINS = _CHECKED + """
SELECT checksum, count(*)::BIGINT AS n_admitted, list_sort(list(name)) AS names
FROM classified WHERE NOT name_taken AND NOT checksum_seen
GROUP BY 1 HAVING count(*) >= 2
"""

RENAMED_RESENDS = _CHECKED + """
SELECT c.name, c.checksum,
       list_sort(list(DISTINCT t."File") FILTER (WHERE t."File" <> c.name)) AS previous_names,
       count(*)::BIGINT AS n_ledger_rows
FROM checked c JOIN trace_ledger t ON t."Cheksum" = c.checksum
GROUP BY c.name, c.checksum
HAVING count(*) FILTER (WHERE t."File" <> c.name) > 0
"""

LEDGER_CHECKSUMS = 'SELECT DISTINCT "Cheksum" AS checksum FROM trace_ledger WHERE "Cheksum" IS NOT NULL'

LEDGER_OUTCOME_COUNTS = """
SELECT "State", "Message", count(*)::BIGINT AS n_rows, count(DISTINCT "File")::BIGINT AS n_files,
       count(DISTINCT "Cheksum")::BIGINT AS n_checksums
FROM trace_ledger GROUP BY 1, 2
"""

LEDGER_REPEAT_REJECTIONS = """
SELECT "File", "Cheksum", count(*)::BIGINT AS n_rejections,
       count(*) FILTER (WHERE "State" = 'MOVE FAILED: File''s Name Already Exists'
                        OR "Message" = 'Cheksum AND Name Exists Already !')::BIGINT AS name_taken_rows
FROM trace_ledger WHERE starts_with("State", 'MOVE FAILED')
GROUP BY 1, 2 HAVING count(*) >= 2
"""

LEDGER_DUPLICATE_ROWS = """
SELECT "File", "Source", "Destination", "State", "Cheksum", "Message", "Size", "LastModifiedDate",
       count(*)::BIGINT AS n_copies
FROM trace_ledger GROUP BY ALL HAVING count(*) >= 2
"""

LEDGER_MONTHLY_OUTCOMES = """
SELECT date_trunc('month', try_strptime("LastModifiedDate", '%d/%m/%Y %H:%M:%S'))::DATE AS month,
       count(*) FILTER (WHERE starts_with("State", 'MOVE SUCCESS'))::BIGINT AS n_moved,
       count(*) FILTER (WHERE starts_with("State", 'MOVE FAILED'))::BIGINT AS n_rejected,
       sum(CASE WHEN starts_with("State", 'MOVE SUCCESS') AND regexp_full_match("Size", '[0-9]+')
                THEN "Size"::BIGINT END)::BIGINT AS n_bytes_moved
FROM trace_ledger GROUP BY 1
"""

CHECKSUM_HISTORY = """
SELECT "Cheksum", count(*)::BIGINT AS n_rows, count(DISTINCT "File")::BIGINT AS n_names,
       bool_or("State" = 'MOVE SUCCESS: File''s Name  dosen''t exist yet !') AS ever_moved,
       max(try_strptime("LastModifiedDate", '%d/%m/%Y %H:%M:%S')) AS last_modified
FROM trace_ledger GROUP BY 1
"""

LEDGER_SUCCESS_MISSING_IN_ARCHIVE = """
SELECT "File", "Cheksum", count(*)::BIGINT AS n_rows
FROM trace_ledger
WHERE "State" = 'MOVE SUCCESS: File''s Name  dosen''t exist yet !'
  AND "File" NOT IN (SELECT name FROM destination_entries WHERE NOT is_dir)
GROUP BY 1, 2
"""

DESTINATION_ORPHANS = """
SELECT name, length, modification_time FROM destination_entries
WHERE NOT is_dir AND name NOT IN (
  SELECT "File" FROM trace_ledger WHERE "State" = 'MOVE SUCCESS: File''s Name  dosen''t exist yet !')
"""
