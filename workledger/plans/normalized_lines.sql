-- Accepted log lines in the seven-column import form, written independently
-- of the Spark parse (DuckDB dialect, log_lines registered as a view).
WITH base AS (
  SELECT file_name, line,
    CASE WHEN file_name LIKE 'ogrng%' THEN 'ogrng' WHEN file_name LIKE 'ogr%' THEN 'ogr'
         WHEN file_name LIKE 'rc572%' THEN 'rc572' WHEN file_name LIKE 'rc564%' THEN 'rc564' END AS feed,
    string_split(line, ',') AS f
  FROM log_lines),
b2 AS (
  SELECT *, len(f) AS n, f[1] AS ts,
    regexp_extract(f[1], '^([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', ['m','d','y','hh','mi','ss']) AS mdy,
    regexp_extract(f[1], '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', ['y','m','d','hh','mi','ss']) AS ymd
  FROM base),
b3 AS (
  SELECT *,
    CASE WHEN mdy.y <> '' THEN TRY_CAST(mdy.y AS INT) WHEN ymd.y <> '' THEN TRY_CAST(ymd.y AS INT) END AS y0,
    CASE WHEN mdy.y <> '' THEN TRY_CAST(mdy.m AS INT) ELSE TRY_CAST(ymd.m AS INT) END AS mo,
    CASE WHEN mdy.y <> '' THEN TRY_CAST(mdy.d AS INT) ELSE TRY_CAST(ymd.d AS INT) END AS dd,
    CASE feed WHEN 'rc564' THEN n = 8 WHEN 'rc572' THEN n IN (9, 12) ELSE n = 9 END AS right_width,
    CASE feed WHEN 'rc564' THEN 4 WHEN 'rc572' THEN 5 WHEN 'ogr' THEN 5 END AS tn
  FROM b2),
b4 AS (
  SELECT *,
    CASE WHEN y0 < 97 THEN y0 + 2000 WHEN y0 < 1900 THEN y0 + 1900 ELSE y0 END AS yr
  FROM b3),
b5 AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', yr, mo, dd) AS DATE) AS dt,
    -- recovery of ragged lines
    (NOT right_width AND feed <> 'ogrng' AND n >= tn + 4
      AND list_bool_and(list_transform(f[n - tn + 1:], lambda x: regexp_full_match(x, '[0-9]+')))) AS rec
  FROM b4),
b6 AS (
  SELECT *,
    CASE WHEN right_width THEN f[3] WHEN rec THEN array_to_string(f[3:n - tn - 1], '.') END AS email,
    CASE WHEN right_width THEN f[4] WHEN rec THEN f[n - tn] END AS unit,
    CASE WHEN right_width THEN f[5] WHEN rec THEN f[n - tn + 1] END AS s_size,
    CASE WHEN right_width THEN f[6] WHEN rec THEN f[n - tn + 2] END AS s_os,
    CASE WHEN right_width THEN f[7] WHEN rec THEN f[n - tn + 3] END AS s_cpu,
    CASE WHEN right_width THEN f[8] WHEN rec THEN f[n - tn + 4] END AS s_ver,
    CASE WHEN feed IN ('ogr','ogrng') AND right_width THEN f[9] WHEN feed = 'ogr' AND rec THEN f[n] END AS s_status,
    CASE WHEN feed = 'rc572' AND right_width THEN f[9] WHEN feed = 'rc572' AND rec THEN f[n] END AS s_core,
    CASE WHEN feed = 'rc572' AND right_width AND n = 12 THEN f[11] END AS s_cmc_count,
    CASE WHEN feed = 'rc572' AND right_width AND n = 12 THEN f[12] END AS s_cmc_ok
  FROM b5),
b7 AS (
  SELECT *,
    TRY_CAST(s_size AS BIGINT) AS size, TRY_CAST(s_os AS INT) AS os, TRY_CAST(s_cpu AS INT) AS cpu,
    TRY_CAST(s_ver AS INT) AS ver, TRY_CAST(s_status AS INT) AS status, TRY_CAST(s_cmc_ok AS INT) AS cmc_ok,
    ((s_size IS NULL OR TRY_CAST(s_size AS BIGINT) IS NOT NULL AND regexp_full_match(s_size, '-?[0-9]+'))
     AND (s_os IS NULL OR TRY_CAST(s_os AS INT) IS NOT NULL AND regexp_full_match(s_os, '-?[0-9]+'))
     AND (s_cpu IS NULL OR TRY_CAST(s_cpu AS INT) IS NOT NULL AND regexp_full_match(s_cpu, '-?[0-9]+'))
     AND (s_ver IS NULL OR TRY_CAST(s_ver AS INT) IS NOT NULL AND regexp_full_match(s_ver, '-?[0-9]+'))
     AND (s_status IS NULL OR TRY_CAST(s_status AS INT) IS NOT NULL AND regexp_full_match(s_status, '-?[0-9]+'))
     AND (s_core IS NULL OR TRY_CAST(s_core AS INT) IS NOT NULL AND regexp_full_match(s_core, '-?[0-9]+'))
     AND (s_cmc_count IS NULL OR TRY_CAST(s_cmc_count AS INT) IS NOT NULL AND regexp_full_match(s_cmc_count, '-?[0-9]+'))
     AND (s_cmc_ok IS NULL OR TRY_CAST(s_cmc_ok AS INT) IS NOT NULL AND regexp_full_match(s_cmc_ok, '-?[0-9]+'))) AS nums_ok
  FROM b6),
b8 AS (
  SELECT *,
    CASE feed WHEN 'ogr' THEN status BETWEEN 0 AND 2 WHEN 'ogrng' THEN status >= -1
              WHEN 'rc572' THEN cmc_ok IS NULL OR cmc_ok IN (0, 1) ELSE TRUE END AS status_ok
  FROM b7),
accepted AS (
  SELECT * FROM b8
  WHERE dt IS NOT NULL AND (right_width OR rec) AND coalesce(unit, '') <> '' AND nums_ok
    AND coalesce(status_ok, FALSE))
SELECT file_name, dt AS time_stamp, email,
  CAST(CASE feed WHEN 'rc564' THEN 205 WHEN 'rc572' THEN 8
       WHEN 'ogr' THEN CASE WHEN TRY_CAST(left(unit, 2) AS INT) = 26 THEN 25 ELSE TRY_CAST(left(unit, 2) AS INT) END
       ELSE TRY_CAST(left(unit, 2) AS INT) END AS INT) AS project_id,
  CAST(size AS DECIMAL(22,0)) AS work_units,
  CASE WHEN os = 43 THEN 27 ELSE os END AS os, cpu,
  CASE WHEN ver >= 90010477 AND ver < 99000000 THEN ver // 10000 ELSE ver END AS ver
FROM accepted
