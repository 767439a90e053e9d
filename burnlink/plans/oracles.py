"""Reference SQL (DuckDB dialect) stating what the registered queries return.

Each constant is a complete query over the input tables registered as views
under their own names.  The tests run it next to the Spark job and compare
the two results; the SQL is written row by row, the plain way, so that it
checks the pre-aggregated, partitioned Spark plans.
"""

WINDOW = "gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'"
RUN_DATE = "DATE '2020-01-31'"
DECIMAL_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

MAPPING_CTE = """
mapping AS (
  SELECT lp.location_id, p.plant_code
  FROM location_plants lp JOIN plants p ON lp.plant_id = p.plant_id)"""

STAR_CTE = f"""
star AS (
  SELECT n.gas_day, CAST(date_trunc('month', n.gas_day) AS DATE) AS month, n.location_role_id,
         lr.location_id, lr.role_id, r.sign, p.plant_id, p.plant_code, n.scheduled, n.no_notice,
         -n.scheduled * r.sign AS signed_scheduled,
         -(n.scheduled + n.no_notice) * r.sign AS signed_total
  FROM nominations n
  JOIN location_roles lr ON n.location_role_id = lr.location_role_id
  JOIN roles r ON lr.role_id = r.role_id
  JOIN location_plants lp ON lr.location_id = lp.location_id
  JOIN plants p ON lp.plant_id = p.plant_id
  WHERE n.{WINDOW})"""

MASTER_CTE = STAR_CTE + """,
master AS (
  SELECT month, location_id, plant_code, CAST(SUM(signed_total) AS BIGINT) AS nominated
  FROM star GROUP BY month, location_id, plant_code)"""

MONTHLY_CTE = MASTER_CTE + """,
monthly AS (
  SELECT plant_code, month, CAST(SUM(nominated) AS BIGINT) AS nominated, CAST(COUNT(*) AS INTEGER) AS n_locations
  FROM master GROUP BY plant_code, month)"""

REPORTED_CTE = f"""
latest AS (
  SELECT plant_code, arg_max(body, fetched_at) AS body FROM plant_series_docs GROUP BY plant_code),
cleaned AS (
  SELECT plant_code, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM latest),
readable AS (
  SELECT plant_code, body FROM cleaned
  WHERE json_valid(body) AND json_type(body, '$.series') = 'ARRAY' AND json_array_length(body, '$.series') > 0),
elements AS (
  SELECT plant_code,
         unnest(CAST(json_extract(body, '$.series[0].data') AS JSON[])) AS elem,
         generate_subscripts(CAST(json_extract(body, '$.series[0].data') AS JSON[]), 1) AS pos
  FROM readable WHERE json_type(body, '$.series[0].data') = 'ARRAY'),
points AS (
  SELECT plant_code, pos,
         CAST(try_strptime(substr(json_extract_string(elem, '$[0]'), 1, 6), '%Y%m') AS DATE) AS month,
         CASE WHEN regexp_matches(trim(json_extract_string(elem, '$[1]')), {DECIMAL_RE})
              THEN TRY_CAST(trim(json_extract_string(elem, '$[1]')) AS DOUBLE) END AS reported
  FROM elements),
reported AS (
  SELECT plant_code, month, reported FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_code, month ORDER BY pos) AS rn
    FROM points WHERE month IS NOT NULL) WHERE rn = 1)"""

ALIGNED_CTE = """
aligned AS (
  SELECT m.plant_code, m.month, r.reported, m.nominated
  FROM monthly m JOIN reported r ON m.plant_code = r.plant_code AND m.month = r.month
  WHERE m.nominated IS NOT NULL)"""


def score_cte(name: str, source: str, keys: str, universe: str, value: str = "nominated") -> str:
    """Guarded R-squared per group of `keys` of `source`, left-joined onto `universe`."""
    return f"""
{name}_agg AS (
  SELECT {keys}, COUNT(*) AS n, COUNT(*) FILTER (WHERE reported IS NULL OR isnan(reported)) AS bad,
         MIN(reported) AS mnx, MAX(reported) AS mxx, MIN({value}) AS mny, MAX({value}) AS mxy,
         regr_r2(CAST({value} AS DOUBLE), reported) AS r2raw
  FROM {source} GROUP BY {keys}),
{name} AS (
  SELECT u.*, CAST(COALESCE(a.n, 0) AS INTEGER) AS n_months,
         CASE WHEN a.n IS NULL THEN NULL WHEN a.bad > 0 THEN NULL
              WHEN a.mnx = a.mxx OR a.mny = a.mxy THEN 0.0 ELSE a.r2raw END AS r2,
         COALESCE(a.bad > 0, false) AS unscored
  FROM {universe} u LEFT JOIN {name}_agg a USING ({keys}))"""


STATUS = """CASE WHEN r2 IS NOT NULL AND round(r2, 12) >= 0.5 THEN 'good' WHEN r2 IS NOT NULL THEN 'bad'
            WHEN unscored THEN 'unscored' ELSE 'N/A' END"""

LOCSETS_CTE = """
locsets AS (
  SELECT plant_code, array_to_string(list_sort(list_distinct(list(location_id))), ';') AS location_ids,
         CAST(COUNT(DISTINCT location_id) AS INTEGER) AS n_locations
  FROM master GROUP BY plant_code)"""

PLANTS_SCORED_CTE = (
    MONTHLY_CTE + "," + REPORTED_CTE + "," + ALIGNED_CTE + ",\nplant_list AS (SELECT DISTINCT plant_code FROM master),"
    + score_cte("scores", "aligned", "plant_code", "plant_list") + "," + LOCSETS_CTE
)

PARSED_CTE = f"""
split_lines AS (
  SELECT log_name, line_no, string_split(regexp_replace(line, '\\s+$', ''), '|') AS f FROM attribution_log),
fields AS (
  SELECT log_name, line_no, len(f) AS nf,
         trim(regexp_extract(f[1], '(?s)^[^:]*:(.*)$', 1)) AS loc_id,
         trim(regexp_extract(f[2], '(?s)^[^:]*:(.*)$', 1)) AS plant_text,
         trim(regexp_extract(f[3], '(?s)^[^:]*:(.*)$', 1)) AS r2_text,
         trim(regexp_extract(f[4], '(?s)^[^:]*:(.*)$', 1)) AS date_text
  FROM split_lines),
typed AS (
  SELECT *,
         CASE WHEN regexp_matches(plant_text, '^[+-]?[0-9]+$') THEN TRY_CAST(plant_text AS BIGINT) END AS pc,
         CAST(try_strptime(regexp_extract(date_text, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS rd
  FROM fields),
parsed AS (
  SELECT log_name, line_no, (nf >= 4 AND pc IS NOT NULL AND rd IS NOT NULL) AS valid, loc_id, pc AS plant_code,
         r2_text, CASE WHEN regexp_matches(r2_text, {DECIMAL_RE}) THEN TRY_CAST(r2_text AS DOUBLE) END AS r2,
         rd AS run_date
  FROM typed),
valid_lines AS (
  SELECT *, CASE WHEN r2 IS NULL OR isnan(r2) THEN 'N/A' WHEN r2 >= 0.5 THEN 'good' ELSE 'bad' END AS status,
         CASE log_name WHEN 'confirmed' THEN 0 WHEN 'issues' THEN 1 WHEN 'undefined' THEN 2 ELSE 3 END AS log_rank
  FROM parsed WHERE valid)"""

LATEST_PRIOR_CTE = """
latest_prior AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_code ORDER BY run_date DESC, log_rank DESC, line_no DESC) AS rn
    FROM valid_lines) WHERE rn = 1)"""

OWNERS_CTE = """
owners AS (
  SELECT l.location_id, o.analyst, l.pipeline_id, replace(l.name, ',', ' ') AS location_name,
         l.facility_id, l.county, l.state
  FROM locations l
  JOIN (SELECT pipeline_id, MIN(value) AS analyst FROM pipeline_attributes
        WHERE value IN ('analyst_01','analyst_02','analyst_03','analyst_04','analyst_05',
                        'analyst_06','analyst_07','analyst_08','analyst_09')
        GROUP BY pipeline_id) o ON l.pipeline_id = o.pipeline_id
  WHERE l.name IS NOT NULL)"""

WORKLIST_CTE = """
worklist AS (
  SELECT COALESCE(o.analyst, 'NA') AS analyst,
         CASE WHEN o.location_id IS NULL THEN 'NA' ELSE COALESCE(CAST(o.pipeline_id AS VARCHAR), 'NA') END AS pipeline_id,
         CASE WHEN o.location_id IS NULL THEN 'NA' ELSE COALESCE(o.location_name, 'NA') END AS location_name,
         v.loc_id AS location_ids,
         CASE WHEN o.location_id IS NULL THEN 'NA' ELSE COALESCE(CAST(o.facility_id AS VARCHAR), 'NA') END AS facility_id,
         CASE WHEN o.location_id IS NULL THEN 'NA' ELSE COALESCE(o.county, 'NA') END AS county,
         CASE WHEN o.location_id IS NULL THEN 'NA' ELSE COALESCE(o.state, 'NA') END AS state,
         v.plant_code, v.r2_text AS r2, v.status, v.log_name,
         CASE WHEN regexp_matches(trim(string_split(trim(v.loc_id), ';')[1]), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(string_split(trim(v.loc_id), ';')[1]) AS BIGINT) END AS primary_id
  FROM valid_lines v
  LEFT JOIN owners o ON o.location_id =
       CASE WHEN regexp_matches(trim(string_split(trim(v.loc_id), ';')[1]), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(string_split(trim(v.loc_id), ';')[1]) AS BIGINT) END)"""

ROLE_CTE = f"""
role_rows AS (
  SELECT n.gas_day, CAST(date_trunc('month', n.gas_day) AS DATE) AS month, n.location_role_id, lr.location_id,
         r.sign, n.scheduled, n.no_notice, n.scheduled + n.no_notice AS volume
  FROM nominations n
  JOIN location_roles lr ON n.location_role_id = lr.location_role_id
  JOIN roles r ON lr.role_id = r.role_id
  WHERE n.{WINDOW})"""

BUILD_MASTER_SQL = f"WITH {MASTER_CTE}\nSELECT month, location_id, plant_code, nominated FROM master"

LOCATION_PLANT_MAP_SQL = f"WITH {MAPPING_CTE}\nSELECT location_id, plant_code FROM mapping"

NOMINATION_STAR_JOIN_SQL = f"WITH {STAR_CTE}\nSELECT * FROM star"

PLANT_MONTHLY_SCHEDULED_SQL = f"""WITH {STAR_CTE}
SELECT plant_code, month, CAST(SUM(signed_scheduled) AS BIGINT) AS scheduled_net FROM star GROUP BY plant_code, month"""

PLANT_MONTHLY_NOMINATED_SQL = f"WITH {MONTHLY_CTE}\nSELECT plant_code, month, nominated, n_locations FROM monthly"

LOCATION_SETS_SQL = f"WITH {MASTER_CTE}, {LOCSETS_CTE}\nSELECT plant_code, location_ids, n_locations FROM locsets"

MASTER_COUNTS_SQL = f"""WITH {MASTER_CTE}, {MAPPING_CTE}
SELECT (SELECT COUNT(DISTINCT plant_code) FROM master) AS n_plants,
       (SELECT COUNT(DISTINCT location_id) FROM master) AS n_locations,
       (SELECT COUNT(*) FROM master) AS n_master_rows,
       (SELECT COUNT(*) FROM mapping) AS n_mapping_rows"""

ORDERED_MASTER_EXPORT_SQL = f"""WITH {MASTER_CTE}
SELECT plant_code, CAST(row_number() OVER (PARTITION BY plant_code ORDER BY location_id, month) AS INTEGER) AS seq,
       location_id, month, nominated FROM master"""

LOCATION_CONTRIBUTION_SHARE_SQL = f"""WITH {MONTHLY_CTE}
SELECT m.month, m.location_id, m.plant_code, m.nominated, t.nominated AS plant_nominated,
       CASE WHEN t.nominated <> 0 THEN m.nominated / t.nominated END AS share
FROM master m JOIN monthly t ON m.plant_code = t.plant_code AND m.month = t.month"""

SHARED_LOCATIONS_SQL = f"""WITH {MAPPING_CTE}
SELECT location_id, list_sort(list_distinct(list(plant_code))) AS plant_codes, COUNT(*) AS n_bridge_rows
FROM mapping GROUP BY location_id HAVING COUNT(DISTINCT plant_code) >= 2"""

LOAD_SERIES_DOCS_SQL = f"WITH {REPORTED_CTE}\nSELECT plant_code, month, reported FROM reported"

ALIGNED_SERIES_SQL = f"WITH {MONTHLY_CTE}, {REPORTED_CTE}, {ALIGNED_CTE}\nSELECT plant_code, month, reported, nominated FROM aligned"

PLANT_R2_SCORES_SQL = f"""WITH {PLANTS_SCORED_CTE}
SELECT plant_code, n_months, r2, n_months <= 5 AS short_overlap FROM scores"""

ATTRIBUTE_PLANTS_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}
SELECT s.plant_code, l.location_ids, s.n_months, s.r2, {STATUS} AS status, {RUN_DATE} AS run_date
FROM scores s JOIN locsets l USING (plant_code)
WHERE s.plant_code NOT IN (SELECT plant_code FROM valid_lines)"""

ATTRIBUTE_PAIRS_SQL = f"""WITH {STAR_CTE}, {MAPPING_CTE}, {REPORTED_CTE},
monthly AS (SELECT plant_code, month, CAST(SUM(signed_scheduled) AS BIGINT) AS nominated FROM star GROUP BY 1, 2),
{ALIGNED_CTE.strip()},
plant_list AS (SELECT DISTINCT plant_code FROM mapping),
{score_cte("scores", "aligned", "plant_code", "plant_list").strip()}
SELECT m.location_id, m.plant_code, s.n_months, s.r2, {STATUS} AS status, {RUN_DATE} AS run_date
FROM mapping m JOIN scores s USING (plant_code)"""

COMPARISON_SERIES_SQL = f"""WITH {PLANTS_SCORED_CTE}
SELECT a.plant_code, a.month, 'reported' AS series, a.reported AS value, l.location_ids, s.n_months, s.r2
FROM aligned a JOIN scores s USING (plant_code) JOIN locsets l USING (plant_code)
UNION ALL
SELECT a.plant_code, a.month, 'nominated', CAST(a.nominated AS DOUBLE), l.location_ids, s.n_months, s.r2
FROM aligned a JOIN scores s USING (plant_code) JOIN locsets l USING (plant_code)"""

UNDEFINED_PLANTS_SQL = f"""WITH {PLANTS_SCORED_CTE}
SELECT s.plant_code,
       CASE WHEN s.plant_code NOT IN (SELECT plant_code FROM reported) THEN 'no_series'
            WHEN (SELECT COUNT(nominated) FROM monthly m WHERE m.plant_code = s.plant_code) = 0 THEN 'no_nominations'
            ELSE 'no_common_month' END AS reason,
       l.location_ids
FROM scores s JOIN locsets l USING (plant_code) WHERE s.n_months = 0"""

LOCATION_R2_SCORES_SQL = f"""WITH {MASTER_CTE}, {REPORTED_CTE},
loc_aligned AS (
  SELECT m.plant_code, m.location_id, m.month, r.reported, m.nominated
  FROM master m JOIN reported r ON m.plant_code = r.plant_code AND m.month = r.month WHERE m.nominated IS NOT NULL),
pairs AS (SELECT DISTINCT plant_code, location_id FROM master),
{score_cte("scores", "loc_aligned", "plant_code, location_id", "pairs").strip()}
SELECT plant_code, location_id, n_months, r2 FROM scores"""

LAGGED_R2_SQL = f"""WITH {MONTHLY_CTE}, {REPORTED_CTE},
lags AS (SELECT * FROM (VALUES (-1), (0), (1)) t(lag)),
lag_aligned AS (
  SELECT m.plant_code, l.lag, m.month, r.reported, m.nominated
  FROM monthly m CROSS JOIN lags l
  JOIN reported r ON r.plant_code = m.plant_code AND r.month = CAST(m.month + l.lag * INTERVAL 1 MONTH AS DATE)
  WHERE m.nominated IS NOT NULL),
universe AS (SELECT DISTINCT m.plant_code, l.lag FROM master m CROSS JOIN lags l),
{score_cte("scores", "lag_aligned", "plant_code, lag", "universe").strip()}
SELECT plant_code, CAST(lag AS INTEGER) AS lag, n_months, r2 FROM scores"""

SCORE_DISTRIBUTION_SQL = f"""WITH {PLANTS_SCORED_CTE}
SELECT {STATUS} AS status, CASE WHEN r2 IS NOT NULL THEN CAST(least(floor(r2 * 10), 9) / 10.0 AS DOUBLE) END AS bin, COUNT(*) AS n_plants
FROM scores GROUP BY 1, 2"""

THRESHOLD_SENSITIVITY_SQL = f"""WITH {PLANTS_SCORED_CTE},
th AS (SELECT round(0.30 + 0.05 * i, 2) AS threshold FROM range(11) t(i))
SELECT CAST(th.threshold AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE round(s.r2, 12) >= th.threshold) AS n_good,
       COUNT(*) FILTER (WHERE round(s.r2, 12) < th.threshold) AS n_bad
FROM th CROSS JOIN (SELECT * FROM scores WHERE r2 IS NOT NULL) s GROUP BY th.threshold"""

PARSE_ATTRIBUTION_LOG_SQL = f"""WITH {PARSED_CTE}
SELECT log_name, line_no, valid,
       CASE WHEN valid THEN list_transform(string_split(loc_id, ';'),
            lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(x) AS BIGINT) END) END AS location_ids,
       CASE WHEN valid THEN plant_code END AS plant_code, CASE WHEN valid THEN r2_text END AS r2_text,
       CASE WHEN valid THEN r2 END AS r2, CASE WHEN valid THEN run_date END AS run_date
FROM parsed"""

CONSOLIDATE_RESULTS_SQL = f"""WITH {PARSED_CTE}
SELECT log_name, line_no, run_date AS date_attr, plant_code, loc_id, r2_text AS r2, status FROM valid_lines"""

ANALYZED_PLANTS_SQL = f"""WITH {PARSED_CTE}
SELECT plant_code, COUNT(*) AS n_lines, list_sort(list_distinct(list(log_name))) AS logs
FROM valid_lines GROUP BY plant_code"""

PENDING_PLANTS_SQL = f"""WITH {MASTER_CTE}, {PARSED_CTE}
SELECT DISTINCT plant_code FROM master WHERE plant_code NOT IN (SELECT plant_code FROM valid_lines)"""

STATUS_CHANGES_BETWEEN_RUNS_SQL = f"""WITH {PARSED_CTE},
ordered AS (
  SELECT *, row_number() OVER w AS rn_first, row_number() OVER (PARTITION BY plant_code
            ORDER BY run_date DESC, log_rank DESC, line_no DESC) AS rn_last, COUNT(*) OVER (PARTITION BY plant_code) AS n
  FROM valid_lines WINDOW w AS (PARTITION BY plant_code ORDER BY run_date, log_rank, line_no))
SELECT f.plant_code, f.run_date AS first_run_date, f.status AS first_status, l.run_date AS last_run_date,
       l.status AS last_status, f.n AS n_lines
FROM ordered f JOIN ordered l ON f.plant_code = l.plant_code AND f.rn_first = 1 AND l.rn_last = 1
WHERE f.n >= 2 AND f.status <> l.status"""

DUPLICATE_LEDGER_ENTRIES_SQL = f"""WITH {PARSED_CTE}
SELECT plant_code, COUNT(*) AS n_lines, list_sort(list_distinct(list(run_date))) AS run_dates,
       list_sort(list_distinct(list(status))) AS statuses
FROM valid_lines GROUP BY plant_code HAVING COUNT(*) >= 2"""

LEDGER_UPSERT_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}, {LATEST_PRIOR_CTE},
new AS (
  SELECT s.plant_code, l.location_ids, s.r2, {STATUS} AS status, {RUN_DATE} AS run_date, 'new' AS source
  FROM scores s JOIN locsets l USING (plant_code)
  WHERE s.plant_code NOT IN (SELECT plant_code FROM valid_lines))
SELECT * FROM new WHERE status IN ('good', 'bad', 'N/A')
UNION ALL
SELECT plant_code, loc_id, CASE WHEN isnan(r2) THEN NULL ELSE r2 END, status, run_date, 'prior'
FROM latest_prior WHERE plant_code NOT IN (SELECT plant_code FROM new WHERE status IN ('good', 'bad', 'N/A'))"""

RETRY_UNDEFINED_PLANTS_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}
SELECT s.plant_code, l.location_ids, s.n_months, s.r2, {STATUS} AS status, {RUN_DATE} AS run_date
FROM scores s JOIN locsets l USING (plant_code)
WHERE s.plant_code IN (SELECT plant_code FROM valid_lines GROUP BY plant_code HAVING bool_and(status = 'N/A'))"""

MAPPING_CHANGES_SQL = f"""WITH {MASTER_CTE}, {PARSED_CTE}, {LATEST_PRIOR_CTE},
prior AS (
  SELECT plant_code, list_sort(list_distinct(list_transform(string_split(loc_id, ';'),
         lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(x) AS BIGINT) END))) AS p
  FROM latest_prior),
cur AS (SELECT plant_code, list_sort(list_distinct(list(location_id))) AS c FROM master GROUP BY plant_code)
SELECT prior.plant_code,
       list_sort(list_filter(COALESCE(c, []), lambda x: NOT list_contains(p, x))) AS added,
       list_sort(list_filter(p, lambda x: NOT list_contains(COALESCE(c, []), x))) AS removed,
       len(COALESCE(c, [])) > 0 AS in_master
FROM prior LEFT JOIN cur USING (plant_code)
WHERE p IS DISTINCT FROM COALESCE(c, [])"""

LOCATION_OWNERS_SQL = f"WITH {OWNERS_CTE}\nSELECT * FROM owners"

ANALYST_WORKLIST_SQL = f"""WITH {PARSED_CTE}, {OWNERS_CTE}, {WORKLIST_CTE}
SELECT analyst, pipeline_id, location_name, location_ids, facility_id, county, state, plant_code, r2 FROM worklist"""

WORKLIST_RESUME_SQL = f"""WITH {PARSED_CTE}, {OWNERS_CTE}, {WORKLIST_CTE}
SELECT analyst, pipeline_id, location_name, location_ids, facility_id, county, state, plant_code, r2
FROM worklist w
WHERE NOT EXISTS (SELECT 1 FROM worklist e WHERE e.log_name = 'confirmed'
                  AND e.plant_code = w.plant_code AND e.primary_id IS NOT DISTINCT FROM w.primary_id)"""

ANALYST_WORKLOAD_SQL = f"""WITH {PARSED_CTE}, {OWNERS_CTE}, {WORKLIST_CTE}
SELECT analyst, status, COUNT(*) AS n_rows, COUNT(DISTINCT plant_code) AS n_plants FROM worklist GROUP BY 1, 2"""

NOMINATION_QUALITY_REPORT_SQL = """WITH t AS (
  SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month, *,
         epoch(posted_at) >= epoch(gas_day) + 86400 AS late,
         location_role_id NOT IN (SELECT location_role_id FROM location_roles) AS unknown
  FROM nominations),
d AS (SELECT month, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM t) GROUP BY month)
SELECT t.month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE scheduled IS NULL) AS n_null_scheduled,
       COUNT(*) FILTER (WHERE no_notice IS NULL) AS n_null_no_notice,
       COUNT(*) FILTER (WHERE scheduled < 0) AS n_negative, COUNT(*) - ANY_VALUE(d.n_distinct) AS n_repeated,
       COUNT(*) FILTER (WHERE late) AS n_late, COUNT(*) FILTER (WHERE unknown) AS n_unknown_role
FROM t JOIN d USING (month) GROUP BY t.month"""

DUPLICATE_NOMINATIONS_SQL = """SELECT gas_day, location_role_id, scheduled, no_notice, posted_at, COUNT(*) AS n_copies
FROM nominations GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_NOMINATIONS_SQL = """SELECT CAST(date_trunc('month', gas_day) AS DATE) AS month, location_role_id, COUNT(*) AS n_late,
       CAST(SUM(scheduled) AS BIGINT) AS late_scheduled,
       CAST(MAX(CAST(floor(epoch(posted_at) / 86400) AS BIGINT) - CAST(epoch(gas_day) / 86400 AS BIGINT)) AS INTEGER)
         AS max_delay_days
FROM nominations WHERE epoch(posted_at) >= epoch(gas_day) + 86400 GROUP BY 1, 2"""

PIPE_MONTHLY_NET_SQL = f"""WITH {ROLE_CTE}
SELECT l.pipeline_id, month, CAST(SUM(volume) FILTER (WHERE sign = 1) AS BIGINT) AS receipts,
       CAST(SUM(volume) FILTER (WHERE sign = -1) AS BIGINT) AS deliveries, CAST(SUM(-volume * sign) AS BIGINT) AS net
FROM role_rows JOIN locations l USING (location_id) GROUP BY 1, 2"""

UNMAPPED_VOLUME_SQL = f"""WITH {ROLE_CTE}
SELECT month, l.pipeline_id, CAST(SUM(-volume * sign) AS BIGINT) AS net, COUNT(*) AS n_rows,
       COUNT(DISTINCT location_id) AS n_locations
FROM role_rows JOIN locations l USING (location_id)
WHERE location_id NOT IN (SELECT location_id FROM location_plants) GROUP BY 1, 2"""

MAPPING_COVERAGE_BY_PIPE_SQL = f"""WITH {MAPPING_CTE},
rows_per_loc AS (
  SELECT lr.location_id, COUNT(*) AS n FROM nominations n
  JOIN location_roles lr ON n.location_role_id = lr.location_role_id WHERE n.{WINDOW} GROUP BY 1)
SELECT l.pipeline_id, COUNT(*) AS n_locations,
       COUNT(*) FILTER (WHERE l.location_id IN (SELECT location_id FROM mapping)) AS n_mapped_locations,
       (SELECT COUNT(DISTINCT m.plant_code) FROM mapping m JOIN locations l2 USING (location_id)
        WHERE l2.pipeline_id = l.pipeline_id) AS n_plants,
       COALESCE(SUM(r.n), 0) AS n_rows,
       COALESCE(SUM(r.n) FILTER (WHERE l.location_id IN (SELECT location_id FROM mapping)), 0) AS n_mapped_rows
FROM locations l LEFT JOIN rows_per_loc r USING (location_id) GROUP BY l.pipeline_id"""

TOP_LOCATIONS_BY_MONTH_SQL = f"""WITH {ROLE_CTE},
d AS (SELECT month, location_id, CAST(SUM(volume) AS BIGINT) AS delivered FROM role_rows WHERE sign = -1 GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY delivered DESC) AS INTEGER) AS rank
      FROM d WHERE delivered IS NOT NULL)
SELECT month, location_id, delivered, rank FROM r WHERE rank <= 10"""

STATE_COUNTY_ROLLUP_SQL = f"""WITH {ROLE_CTE}
SELECT upper(trim(l.state)) AS state_key, regexp_replace(upper(trim(l.county)), ' COUNTY$', '') AS county_key, month,
       CAST(SUM(volume) AS BIGINT) AS delivered, COUNT(DISTINCT location_id) AS n_locations
FROM role_rows JOIN locations l USING (location_id) WHERE sign = -1 GROUP BY 1, 2, 3"""

PLANT_REGRESSION_FIT_SQL = f"""WITH {PLANTS_SCORED_CTE},
fit AS (SELECT plant_code, regr_slope(CAST(nominated AS DOUBLE), reported) AS slope,
               regr_intercept(CAST(nominated AS DOUBLE), reported) AS intercept,
               MIN(reported) AS mnx, MAX(reported) AS mxx FROM aligned GROUP BY plant_code)
SELECT s.plant_code, s.n_months, f.slope, f.intercept, s.r2
FROM scores s JOIN fit f USING (plant_code) WHERE s.r2 IS NOT NULL AND s.n_months >= 2 AND f.mnx < f.mxx"""

SERIES_METADATA_SQL = f"""WITH {REPORTED_CTE}
SELECT plant_code,
       CASE WHEN regexp_matches(trim(json_extract_string(body, '$.series[0].lat')), {DECIMAL_RE})
            THEN TRY_CAST(trim(json_extract_string(body, '$.series[0].lat')) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(trim(json_extract_string(body, '$.series[0].lon')), {DECIMAL_RE})
            THEN TRY_CAST(trim(json_extract_string(body, '$.series[0].lon')) AS DOUBLE) END AS lon,
       json_extract_string(body, '$.series[0].start') AS start_period,
       json_extract_string(body, '$.series[0].end') AS end_period,
       CAST(COALESCE(json_array_length(body, '$.series[0].data'), 0) AS INTEGER) AS n_points
FROM readable"""

STREAM_MASTER_MONTHLY_SQL = BUILD_MASTER_SQL

STREAM_LATE_ADJUSTMENTS_SQL = f"""WITH {STAR_CTE.replace("n.scheduled, n.no_notice,", "n.scheduled, n.no_notice, n.posted_at,")}
SELECT month, location_id, plant_code,
       CAST(SUM(signed_total) FILTER (WHERE NOT late) AS BIGINT) AS on_time,
       CAST(SUM(signed_total) FILTER (WHERE late) AS BIGINT) AS late,
       COUNT(*) FILTER (WHERE late) AS n_late
FROM (SELECT *, epoch(posted_at) >= epoch(CAST(month + INTERVAL 1 MONTH AS DATE)) AS late FROM star)
GROUP BY month, location_id, plant_code"""

STREAM_DAILY_LOCATION_VOLUME_SQL = """SELECT n.gas_day, lr.location_id,
       CAST(SUM(-(n.scheduled + n.no_notice) * r.sign) AS BIGINT) AS net, COUNT(*) AS n_rows
FROM nominations n JOIN location_roles lr ON n.location_role_id = lr.location_role_id
JOIN roles r ON lr.role_id = r.role_id
WHERE epoch(n.posted_at) < epoch(n.gas_day) + 8 * 86400
GROUP BY n.gas_day, lr.location_id"""

STREAM_ATTRIBUTION_UPDATES_SQL = f"""WITH {PLANTS_SCORED_CTE}
SELECT plant_code, n_months, r2, {STATUS} AS status FROM scores"""

STREAM_LEDGER_STATUS_SQL = f"""WITH {PARSED_CTE}, {LATEST_PRIOR_CTE}
SELECT plant_code, loc_id AS location_ids, CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2, status, run_date
FROM latest_prior"""

DOC_STATES_CTE = f"""
distinct_docs AS (
  SELECT plant_code, fetched_at, ANY_VALUE(body) AS raw, COUNT(*) AS n_copies
  FROM plant_series_docs GROUP BY plant_code, fetched_at),
doc_states AS (
  SELECT plant_code, fetched_at, n_copies, starts_with(raw, chr(65279)) AS has_bom,
         CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END AS body
  FROM distinct_docs),
classified AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body, '$.series') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.series') = 0
                 THEN 'no_series' ELSE 'ok' END AS state
  FROM doc_states)"""

SERIES_DOC_QUALITY_SQL = f"""WITH {DOC_STATES_CTE},
points AS (
  SELECT plant_code, fetched_at,
         COUNT(*) FILTER (WHERE NOT COALESCE(regexp_matches(trim(json_extract_string(e, '$[1]')), {DECIMAL_RE}), false)) AS bad
  FROM (SELECT plant_code, fetched_at, unnest(CAST(json_extract(body, '$.series[0].data') AS JSON[])) AS e
        FROM classified WHERE state = 'ok' AND json_type(body, '$.series[0].data') = 'ARRAY')
  GROUP BY plant_code, fetched_at)
SELECT c.plant_code, c.fetched_at, c.n_copies, c.has_bom, c.state,
       CASE WHEN c.state = 'ok' THEN CAST(json_array_length(c.body, '$.series') AS INTEGER) END AS n_series,
       CASE WHEN c.state = 'ok' THEN CAST(COALESCE(json_array_length(c.body, '$.series[0].data'), 0) AS INTEGER) END AS n_points,
       CASE WHEN c.state = 'ok' THEN CAST(COALESCE(p.bad, 0) AS INTEGER) END AS n_non_numeric,
       c.fetched_at = MAX(c.fetched_at) OVER (PARTITION BY c.plant_code) AS chosen
FROM classified c LEFT JOIN points p USING (plant_code, fetched_at)"""

SERIES_REVISIONS_SQL = f"""WITH {DOC_STATES_CTE},
ok AS (SELECT * FROM classified WHERE state = 'ok'),
ends AS (
  SELECT *, CASE WHEN fetched_at = MIN(fetched_at) OVER (PARTITION BY plant_code) THEN 'old' ELSE 'new' END AS version
  FROM ok QUALIFY COUNT(*) OVER (PARTITION BY plant_code) >= 2
           AND (fetched_at = MIN(fetched_at) OVER (PARTITION BY plant_code)
                OR fetched_at = MAX(fetched_at) OVER (PARTITION BY plant_code))),
elements AS (
  SELECT plant_code, version,
         unnest(CAST(json_extract(body, '$.series[0].data') AS JSON[])) AS elem,
         generate_subscripts(CAST(json_extract(body, '$.series[0].data') AS JSON[]), 1) AS pos
  FROM ends WHERE json_type(body, '$.series[0].data') = 'ARRAY'),
points AS (
  SELECT plant_code, version, pos,
         CAST(try_strptime(substr(json_extract_string(elem, '$[0]'), 1, 6), '%Y%m') AS DATE) AS month,
         CASE WHEN regexp_matches(trim(json_extract_string(elem, '$[1]')), {DECIMAL_RE})
              THEN TRY_CAST(trim(json_extract_string(elem, '$[1]')) AS DOUBLE) END AS v
  FROM elements),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_code, version, month ORDER BY pos) AS rn
                 FROM points WHERE month IS NOT NULL) WHERE rn = 1),
wide AS (
  SELECT plant_code, month, MAX(v) FILTER (WHERE version = 'old') AS old_value,
         MAX(v) FILTER (WHERE version = 'new') AS new_value
  FROM firsts GROUP BY plant_code, month)
SELECT * FROM wide WHERE old_value IS DISTINCT FROM new_value"""

PLANT_SERIES_GAPS_SQL = f"""WITH {REPORTED_CTE},
window_months AS (
  SELECT CAST(m AS DATE) AS month FROM range(DATE '2014-01-01', DATE '2018-06-01', INTERVAL 1 MONTH) t(m)),
grid AS (
  SELECT p.plant_code, w.month, r.month IS NULL AS missing, r.month IS NOT NULL AND r.reported IS NULL AS is_null
  FROM (SELECT DISTINCT plant_code FROM reported) p CROSS JOIN window_months w
  LEFT JOIN reported r ON r.plant_code = p.plant_code AND r.month = w.month)
SELECT plant_code, CAST(COUNT(*) FILTER (WHERE missing) AS INTEGER) AS n_missing,
       CAST(COUNT(*) FILTER (WHERE is_null) AS INTEGER) AS n_null,
       MIN(month) FILTER (WHERE missing OR is_null) AS first_gap
FROM grid GROUP BY plant_code"""

LEDGER_TEXT_LINES_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE},
outcomes AS (
  SELECT s.plant_code, l.location_ids, s.r2, {STATUS} AS status
  FROM scores s JOIN locsets l USING (plant_code)
  WHERE s.plant_code NOT IN (SELECT plant_code FROM valid_lines))
SELECT plant_code,
       CASE status WHEN 'good' THEN 'confirmed' WHEN 'bad' THEN 'issues' ELSE 'undefined' END AS log_name,
       'loc_id : ' || location_ids || ' | plant_code : ' || CAST(plant_code AS VARCHAR) || ' | R2 : ' ||
       COALESCE(printf('%.4f', r2), 'undefined') || ' | date_att: 2020-01-31' AS line
FROM outcomes WHERE status IN ('good', 'bad', 'N/A')"""

LEAVE_ONE_OUT_R2_SQL = f"""WITH {PLANTS_SCORED_CTE},
plant_locs AS (SELECT DISTINCT plant_code, location_id FROM master),
multi AS (SELECT plant_code FROM plant_locs GROUP BY plant_code HAVING COUNT(*) >= 2),
dropped AS (SELECT p.plant_code, p.location_id AS dropped_location_id FROM plant_locs p JOIN multi USING (plant_code)),
rest AS (
  SELECT d.plant_code, d.dropped_location_id, m.month, CAST(SUM(m.nominated) AS BIGINT) AS nominated
  FROM dropped d JOIN master m ON m.plant_code = d.plant_code AND m.location_id <> d.dropped_location_id
  GROUP BY 1, 2, 3),
rest_aligned AS (
  SELECT x.plant_code, x.dropped_location_id, x.month, r.reported, x.nominated
  FROM rest x JOIN reported r ON r.plant_code = x.plant_code AND r.month = x.month WHERE x.nominated IS NOT NULL),
{score_cte("loo", "rest_aligned", "plant_code, dropped_location_id", "dropped").strip()}
SELECT l.plant_code, l.dropped_location_id, l.n_months, l.r2, s.r2 AS r2_all
FROM loo l JOIN scores s USING (plant_code)"""

RESCORE_CHANGED_MAPPINGS_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}, {LATEST_PRIOR_CTE},
prior AS (
  SELECT plant_code, loc_id, list_sort(list_distinct(list_transform(string_split(loc_id, ';'),
         lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(x) AS BIGINT) END))) AS p
  FROM latest_prior),
cur AS (SELECT plant_code, list_sort(list_distinct(list(location_id))) AS c FROM master GROUP BY plant_code)
SELECT s.plant_code, prior.loc_id AS prior_location_ids, l.location_ids, s.n_months, s.r2, {STATUS} AS status,
       {RUN_DATE} AS run_date
FROM prior JOIN cur USING (plant_code) JOIN scores s USING (plant_code) JOIN locsets l USING (plant_code)
WHERE prior.p IS DISTINCT FROM cur.c"""

LEDGER_SCORE_DRIFT_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}, {LATEST_PRIOR_CTE},
cur AS (SELECT plant_code, r2 AS current_r2, {STATUS} AS current_status FROM scores)
SELECT p.plant_code, p.r2 AS prior_r2, p.status AS prior_status, c.current_r2, c.current_status,
       c.current_r2 - p.r2 AS delta, p.status <> c.current_status AS changed
FROM latest_prior p JOIN cur c USING (plant_code)"""

CANDIDATE_LOCATION_SEARCH_SQL = f"""WITH {MASTER_CTE}, {REPORTED_CTE},
loc_series AS (
  SELECT lr.location_id, CAST(date_trunc('month', n.gas_day) AS DATE) AS month,
         SUM(-(n.scheduled + n.no_notice) * r.sign) AS value
  FROM nominations n JOIN location_roles lr ON n.location_role_id = lr.location_role_id
  JOIN roles r ON lr.role_id = r.role_id WHERE n.{WINDOW} GROUP BY 1, 2),
own AS (SELECT DISTINCT plant_code, location_id FROM master),
plant_pipes AS (SELECT DISTINCT o.plant_code, l.pipeline_id FROM own o JOIN locations l USING (location_id)),
cands AS (
  SELECT DISTINCT pp.plant_code, l.location_id FROM plant_pipes pp JOIN locations l USING (pipeline_id)
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.plant_code = pp.plant_code AND o.location_id = l.location_id)),
cand_aligned AS (
  SELECT c.plant_code, c.location_id, s.month, r.reported, s.value
  FROM cands c JOIN loc_series s USING (location_id)
  JOIN reported r ON r.plant_code = c.plant_code AND r.month = s.month WHERE s.value IS NOT NULL),
{score_cte("cs", "cand_aligned", "plant_code, location_id", "(SELECT DISTINCT plant_code, location_id FROM cand_aligned)", "value").strip()},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY plant_code ORDER BY r2 DESC, location_id) AS INTEGER) AS rank
  FROM cs WHERE r2 IS NOT NULL)
SELECT plant_code, rank, location_id, n_months, r2 FROM ranked WHERE rank <= 5"""

RECONCILIATION_OUTLIERS_SQL = f"""WITH {PLANTS_SCORED_CTE},
fit AS (SELECT plant_code, regr_slope(CAST(nominated AS DOUBLE), reported) AS slope,
               regr_intercept(CAST(nominated AS DOUBLE), reported) AS intercept,
               MIN(reported) AS mnx, MAX(reported) AS mxx FROM aligned GROUP BY plant_code),
ok AS (SELECT s.plant_code, s.n_months, f.slope, f.intercept FROM scores s JOIN fit f USING (plant_code)
       WHERE s.r2 IS NOT NULL AND s.n_months >= 3 AND f.mnx < f.mxx),
res AS (SELECT a.plant_code, a.month, a.reported, a.nominated,
               a.nominated - (o.slope * a.reported + o.intercept) AS residual, o.n_months
        FROM aligned a JOIN ok o USING (plant_code)),
sd AS (SELECT *, sqrt(SUM(residual * residual) OVER (PARTITION BY plant_code) / (n_months - 2)) AS s FROM res)
SELECT plant_code, month, reported, nominated, residual, residual / s AS z FROM sd WHERE s > 0 AND abs(residual) > 3 * s"""

LATEST_READABLE_SERIES_SQL = f"""WITH {DOC_STATES_CTE},
chosen AS (SELECT * FROM classified WHERE state = 'ok' QUALIFY fetched_at = MAX(fetched_at) OVER (PARTITION BY plant_code)),
elements AS (
  SELECT plant_code, fetched_at,
         unnest(CAST(json_extract(body, '$.series[0].data') AS JSON[])) AS elem,
         generate_subscripts(CAST(json_extract(body, '$.series[0].data') AS JSON[]), 1) AS pos
  FROM chosen WHERE json_type(body, '$.series[0].data') = 'ARRAY'),
points AS (
  SELECT plant_code, fetched_at, pos,
         CAST(try_strptime(substr(json_extract_string(elem, '$[0]'), 1, 6), '%Y%m') AS DATE) AS month,
         CASE WHEN regexp_matches(trim(json_extract_string(elem, '$[1]')), {DECIMAL_RE})
              THEN TRY_CAST(trim(json_extract_string(elem, '$[1]')) AS DOUBLE) END AS reported
  FROM elements)
SELECT plant_code, month, reported, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_code, month ORDER BY pos) AS rn FROM points WHERE month IS NOT NULL)
WHERE rn = 1"""

PLANT_CODE_CONFLICTS_SQL = """WITH shared AS (
  SELECT plant_code, list_sort(list_distinct(list(plant_id))) AS plant_ids FROM plants GROUP BY plant_code
  HAVING COUNT(DISTINCT plant_id) >= 2)
SELECT s.plant_code, s.plant_ids, COUNT(DISTINCT lp.location_id) AS n_locations, COUNT(lp.plant_id) AS n_bridge_rows
FROM shared s LEFT JOIN location_plants lp ON list_contains(s.plant_ids, lp.plant_id)
GROUP BY s.plant_code, s.plant_ids"""

OUTCOME_COUNTS_SQL = f"""WITH {PLANTS_SCORED_CTE},
per AS (SELECT {RUN_DATE} AS run_date, {STATUS} AS status, COUNT(*) AS n_plants FROM scores GROUP BY 1, 2)
SELECT run_date, status, n_plants, n_plants / SUM(n_plants) OVER (PARTITION BY run_date) AS share FROM per"""

PLANT_SLICE_SQL = f"WITH {MASTER_CTE}\nSELECT month, nominated FROM master WHERE plant_code = 50007"

PLANT_MONTH_CONTRIBUTIONS_SQL = f"""WITH {MASTER_CTE}, {MAPPING_CTE},
shared AS (SELECT location_id FROM mapping GROUP BY location_id HAVING COUNT(DISTINCT plant_code) >= 2),
totals AS (
  SELECT plant_code, month, CAST(SUM(nominated) AS BIGINT) AS nominated,
         CAST(COALESCE(SUM(nominated) FILTER (WHERE location_id IN (SELECT location_id FROM shared)), 0) AS BIGINT) AS shared_nominated
  FROM master GROUP BY plant_code, month)
SELECT *, CASE WHEN nominated <> 0 THEN shared_nominated / CAST(nominated AS DOUBLE) END AS share FROM totals"""

MIN_OVERLAP_EFFECT_SQL = f"""WITH {PLANTS_SCORED_CTE},
verdicts AS (SELECT n_months, {STATUS} AS status FROM scores),
minimums AS (SELECT CAST(range AS INTEGER) AS min_months FROM range(1, 54))
SELECT min_months,
       COUNT(*) FILTER (WHERE n_months >= min_months AND status = 'good') AS n_good,
       COUNT(*) FILTER (WHERE n_months >= min_months AND status = 'bad') AS n_bad,
       COUNT(*) FILTER (WHERE n_months < min_months OR status = 'N/A') AS n_undefined,
       COUNT(*) FILTER (WHERE n_months >= min_months AND status = 'unscored') AS n_unscored
FROM minimums LEFT JOIN verdicts ON true GROUP BY min_months"""

WORKLIST_BY_STATUS_ORDER_SQL = f"""WITH {PARSED_CTE}, {OWNERS_CTE},
{WORKLIST_CTE.replace("v.log_name,", "v.log_name, v.line_no, v.r2 AS score,").strip()}
SELECT row_number() OVER (
         ORDER BY CASE status WHEN 'good' THEN 0 WHEN 'bad' THEN 1 ELSE 2 END,
                  CASE WHEN status <> 'N/A' THEN -score END, plant_code, log_name, line_no) AS position,
       status, log_name, line_no, analyst, pipeline_id, location_name, location_ids, facility_id, county, state, plant_code, r2
FROM worklist"""

DAILY_BURN_ESTIMATE_SQL = f"""WITH {PLANTS_SCORED_CTE},
good AS (SELECT plant_code FROM scores WHERE {STATUS} = 'good'),
days AS (SELECT plant_code, month, gas_day, CAST(SUM(signed_total) AS BIGINT) AS nominated FROM star GROUP BY 1, 2, 3)
SELECT d.plant_code, d.gas_day, d.nominated,
       CASE WHEN a.nominated <> 0 THEN a.reported * d.nominated / a.nominated END AS burn
FROM days d JOIN aligned a USING (plant_code, month) JOIN good USING (plant_code)"""

MAPPING_BREAKS_SQL = f"""WITH {PLANTS_SCORED_CTE},
pairs AS (
  SELECT a.plant_code, a.month, a.reported AS x, CAST(a.nominated AS DOUBLE) AS y
  FROM aligned a JOIN scores s USING (plant_code) WHERE s.n_months >= 12 AND s.r2 > 0 AND round(s.r2, 6) < 1),
parts AS (
  SELECT c.plant_code, c.month AS cut, p.month >= c.month AS later, COUNT(*) AS n,
         regr_syy(p.y, p.x) - CASE WHEN MIN(p.x) = MAX(p.x) THEN 0 ELSE regr_sxy(p.y, p.x) ** 2 / regr_sxx(p.y, p.x) END AS error,
         CASE WHEN MIN(p.x) = MAX(p.x) OR MIN(p.y) = MAX(p.y) THEN 0 ELSE regr_r2(p.y, p.x) END AS r2
  FROM pairs c JOIN pairs p USING (plant_code) GROUP BY 1, 2, 3),
whole AS (
  SELECT plant_code, COUNT(*) AS n, regr_syy(y, x) AS spread, regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x) AS error
  FROM pairs GROUP BY plant_code),
cuts AS (
  SELECT b.plant_code, b.cut, b.r2 AS r2_before, a.r2 AS r2_after, a.error + b.error AS error
  FROM parts b JOIN parts a ON a.plant_code = b.plant_code AND a.cut = b.cut AND a.later AND NOT b.later
  WHERE a.n >= 6 AND b.n >= 6),
near AS (
  SELECT c.*, w.n, w.error AS line_error FROM cuts c JOIN whole w USING (plant_code)
  QUALIFY c.error <= MIN(c.error) OVER (PARTITION BY c.plant_code) + 1e-9 * w.spread)
SELECT plant_code, CAST(n AS INTEGER) AS n_months, cut AS break_month, r2_before, r2_after, 1 - error / line_error AS gain
FROM near QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY cut) = 1"""

UNMAPPED_PLANT_SEARCH_SQL = f"""WITH {REPORTED_CTE}, {MAPPING_CTE}, {ROLE_CTE},
volumes AS (
  SELECT location_id, month, CAST(SUM(-volume * sign) AS BIGINT) AS nominated FROM role_rows
  WHERE location_id NOT IN (SELECT location_id FROM location_plants) GROUP BY 1, 2),
pairs AS (
  SELECT r.plant_code, v.location_id, r.reported, v.nominated FROM reported r JOIN volumes v USING (month)
  WHERE v.nominated IS NOT NULL AND r.plant_code IN (SELECT plant_code FROM plants)
    AND r.plant_code NOT IN (SELECT plant_code FROM mapping)),
keys AS (SELECT DISTINCT plant_code, location_id FROM pairs),
{score_cte("scores", "pairs", "plant_code, location_id", "keys").strip()}
SELECT plant_code, CAST(row_number() OVER (PARTITION BY plant_code ORDER BY round(r2, 12) DESC, location_id) AS INTEGER) AS rank,
       location_id, n_months, r2
FROM scores WHERE n_months >= 6 AND r2 > 0 QUALIFY rank <= 5"""

# The ledger after a round: its lines so far, and one for each plant that was pending.
ATTRIBUTION_ROUND_SQL = f"""WITH new_lines AS ({LEDGER_TEXT_LINES_SQL}),
ledger AS (
  SELECT log_name, line_no, line FROM attribution_log
  UNION ALL SELECT log_name, -1, line FROM new_lines),
{PARSED_CTE.replace("FROM attribution_log", "FROM ledger").strip()}, {OWNERS_CTE},
{WORKLIST_CTE.replace("v.log_name,", "v.log_name, v.line_no, v.run_date,").strip()}
SELECT CASE WHEN line_no = -1 THEN 'new' ELSE 'prior' END AS source, run_date, status,
       analyst, pipeline_id, location_name, location_ids, facility_id, county, state, plant_code, r2
FROM worklist"""

LEDGER_REFRESH_SQL = f"""WITH {PLANTS_SCORED_CTE}, {PARSED_CTE}, {LATEST_PRIOR_CTE},
prior AS (
  SELECT *, list_sort(list_distinct(list_transform(string_split(loc_id, ';'),
         lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(x) AS BIGINT) END))) AS p
  FROM latest_prior),
cur AS (SELECT plant_code, list_sort(list_distinct(list(location_id))) AS c FROM master GROUP BY plant_code),
due AS (
  SELECT s.plant_code, l.location_ids, s.r2, {STATUS.replace("r2", "s.r2").replace("unscored T", "s.unscored T")} AS status,
         CASE WHEN prior.plant_code IS NULL THEN 'new' WHEN prior.status = 'N/A' THEN 'retried'
              WHEN prior.p IS DISTINCT FROM cur.c THEN 'remapped' END AS reason
  FROM scores s JOIN locsets l USING (plant_code) JOIN cur USING (plant_code) LEFT JOIN prior USING (plant_code)),
fresh AS (SELECT * FROM due WHERE reason IS NOT NULL AND status <> 'unscored')
SELECT plant_code, location_ids, r2, status, {RUN_DATE} AS run_date, reason FROM fresh
UNION ALL
SELECT plant_code, loc_id, CASE WHEN isnan(r2) THEN NULL ELSE r2 END, status, run_date, 'kept'
FROM latest_prior WHERE plant_code NOT IN (SELECT plant_code FROM fresh)"""

REFRESH_MASTER_SQL = f"""WITH cells AS (
  SELECT CAST(date_trunc('month', n.gas_day) AS DATE) AS month, lr.location_id, p.plant_code,
         -(n.scheduled + n.no_notice) * r.sign AS volume, n.posted_at >= TIMESTAMP '2018-06-01' AS is_new
  FROM nominations n JOIN location_roles lr USING (location_role_id) JOIN roles r USING (role_id)
  JOIN location_plants lp ON lr.location_id = lp.location_id JOIN plants p ON lp.plant_id = p.plant_id
  WHERE n.{WINDOW})
SELECT month, location_id, plant_code, CAST(SUM(volume) FILTER (WHERE NOT is_new) AS BIGINT) AS old_nominated,
       CAST(SUM(volume) AS BIGINT) AS nominated, COUNT(*) FILTER (WHERE is_new) AS n_new
FROM cells GROUP BY month, location_id, plant_code HAVING bool_or(is_new)"""

STALE_MAPPINGS_SQL = f"""WITH {PLANTS_SCORED_CTE},
ends AS (SELECT plant_code, MAX(month) AS last_month FROM aligned GROUP BY plant_code)
SELECT plant_code, last_month, CAST(date_diff('month', last_month, DATE '2018-05-01') AS INTEGER) AS age_months, n_months, r2
FROM ends JOIN scores USING (plant_code)
WHERE r2 IS NOT NULL AND date_diff('month', last_month, DATE '2018-05-01') >= 3"""

# DuckDB ends with an internal error here unless the scores are materialized.
OVERLAP_NEEDED_SQL = f"""WITH {PLANTS_SCORED_CTE.replace("scores AS (", "scores AS MATERIALIZED (")},
early AS (
  SELECT plant_code, row_number() OVER w AS k,
         CASE WHEN MIN(reported) OVER w = MAX(reported) OVER w OR MIN(nominated) OVER w = MAX(nominated) OVER w THEN 0.0
              ELSE regr_r2(CAST(nominated AS DOUBLE), reported) OVER w END AS r2
  FROM aligned WINDOW w AS (PARTITION BY plant_code ORDER BY month)),
verdicts AS (
  SELECT e.k, CASE WHEN round(e.r2, 12) >= 0.5 THEN 'good' ELSE 'bad' END AS early,
         CASE WHEN round(s.r2, 12) >= 0.5 THEN 'good' ELSE 'bad' END AS final
  FROM early e JOIN scores s USING (plant_code) WHERE s.r2 IS NOT NULL AND e.k < s.n_months)
SELECT CAST(k AS INTEGER) AS k, COUNT(*) AS n_plants, COUNT(*) FILTER (WHERE early = final) AS n_same,
       COUNT(*) FILTER (WHERE early = 'good' AND final = 'bad') AS n_false_good,
       COUNT(*) FILTER (WHERE early = 'bad' AND final = 'good') AS n_false_bad
FROM verdicts GROUP BY k"""

BURN_COVERAGE_SQL = f"""WITH {PLANTS_SCORED_CTE},
verdicts AS (SELECT plant_code, {STATUS} AS status FROM scores),
sums AS (
  SELECT r.month, COALESCE(v.status, 'unmapped') AS status, COUNT(*) AS n_plants, SUM(r.reported) AS reported
  FROM reported r LEFT JOIN verdicts v USING (plant_code)
  WHERE r.reported IS NOT NULL AND r.month BETWEEN DATE '2014-01-01' AND DATE '2018-05-01' GROUP BY 1, 2)
SELECT *, CASE WHEN SUM(reported) OVER (PARTITION BY month) <> 0 THEN reported / SUM(reported) OVER (PARTITION BY month) END AS share
FROM sums"""

BURN_BACKTEST_SQL = f"""WITH {PLANTS_SCORED_CTE},
confirmed AS (SELECT a.* FROM aligned a JOIN scores s USING (plant_code) WHERE s.r2 IS NOT NULL AND round(s.r2, 12) >= 0.5)
SELECT a.plant_code, a.month, CAST(COUNT(*) AS INTEGER) AS n_history, a.reported,
       CASE WHEN MIN(b.nominated) = MAX(b.nominated) THEN AVG(b.reported)
            ELSE regr_intercept(b.reported, b.nominated) + regr_slope(b.reported, b.nominated) * a.nominated END AS predicted
FROM confirmed a JOIN confirmed b ON a.plant_code = b.plant_code AND b.month < a.month
GROUP BY a.plant_code, a.month, a.reported, a.nominated HAVING COUNT(*) >= 12"""

# Pairs are taken one by one: each step adds the best pair whose plant and location are both free.
REMAPPING_PLAN_SQL = f"""WITH RECURSIVE {PLANTS_SCORED_CTE}, {MAPPING_CTE}, {ROLE_CTE},
confirmed AS (SELECT plant_code FROM scores WHERE {STATUS} = 'good'),
volumes AS (
  SELECT location_id, month, CAST(SUM(-volume * sign) AS BIGINT) AS nominated FROM role_rows
  WHERE location_id NOT IN (SELECT location_id FROM mapping WHERE plant_code IN (SELECT plant_code FROM confirmed)) GROUP BY 1, 2),
pairs AS (
  SELECT r.plant_code, v.location_id, r.reported, v.nominated FROM reported r JOIN volumes v USING (month)
  WHERE v.nominated IS NOT NULL AND r.plant_code IN (SELECT plant_code FROM plants)
    AND r.plant_code NOT IN (SELECT plant_code FROM confirmed)),
pair_keys AS (SELECT DISTINCT plant_code, location_id FROM pairs),
{score_cte("pair_scores", "pairs", "plant_code, location_id", "pair_keys").strip()},
wishes AS MATERIALIZED (
  SELECT plant_code, location_id, n_months, r2, row_number() OVER (ORDER BY round(r2, 12) DESC, plant_code, location_id) AS place
  FROM pair_scores WHERE n_months >= 6 AND round(r2, 12) >= 0.5),
plan AS (
  SELECT CAST(0 AS BIGINT) AS place, CAST([] AS BIGINT[]) AS used_plants, CAST([] AS BIGINT[]) AS used_locations
  UNION ALL
  SELECT next.place, list_append(next.used_plants, w.plant_code), list_append(next.used_locations, w.location_id)
  FROM (SELECT MIN(w.place) AS place, p.used_plants, p.used_locations FROM plan p JOIN wishes w
          ON w.place > p.place AND NOT list_contains(p.used_plants, w.plant_code) AND NOT list_contains(p.used_locations, w.location_id)
        GROUP BY p.used_plants, p.used_locations) next JOIN wishes w ON w.place = next.place)
SELECT plant_code, location_id, n_months, r2, (plant_code, location_id) IN (SELECT (plant_code, location_id) FROM mapping) AS was_mapped
FROM wishes JOIN plan USING (place)"""

NAME_MATCHES_SQL = r"""WITH names AS (
  SELECT 'plant' AS side, plant_id AS id, name FROM plants WHERE name IS NOT NULL
  UNION ALL SELECT 'location', location_id, name FROM locations WHERE name IS NOT NULL),
words AS (
  SELECT DISTINCT side, id, unnest(regexp_extract_all(lower(nfc_normalize(name)), '[\p{L}\p{Nd}]+')) AS word FROM names),
weights AS (SELECT word, ln((SELECT COUNT(*) FROM names) / COUNT(*)) AS weight FROM words GROUP BY word),
totals AS (SELECT side, id, SUM(weight) AS total FROM words JOIN weights USING (word) GROUP BY side, id),
shared AS (
  SELECT p.id AS plant_id, l.id AS location_id, SUM(weight) AS weight
  FROM words p JOIN words l USING (word) JOIN weights USING (word) WHERE p.side = 'plant' AND l.side = 'location' GROUP BY 1, 2),
scored AS (
  SELECT plant_id, location_id, s.weight / (p.total + l.total - s.weight) AS score
  FROM shared s JOIN totals p ON p.side = 'plant' AND p.id = plant_id JOIN totals l ON l.side = 'location' AND l.id = location_id
  WHERE s.weight > 0)
SELECT plant_id, CAST(row_number() OVER (PARTITION BY plant_id ORDER BY round(score, 12) DESC, location_id) AS INTEGER) AS rank,
       plant_code, location_id, score, (location_id, plant_id) IN (SELECT (location_id, plant_id) FROM location_plants) AS mapped
FROM scored JOIN plants USING (plant_id) QUALIFY rank <= 3"""

ORACLE_SQL = {
    "build_master": BUILD_MASTER_SQL,
    "location_plant_map": LOCATION_PLANT_MAP_SQL,
    "nomination_star_join": NOMINATION_STAR_JOIN_SQL,
    "plant_monthly_scheduled": PLANT_MONTHLY_SCHEDULED_SQL,
    "plant_monthly_nominated": PLANT_MONTHLY_NOMINATED_SQL,
    "location_sets": LOCATION_SETS_SQL,
    "master_counts": MASTER_COUNTS_SQL,
    "ordered_master_export": ORDERED_MASTER_EXPORT_SQL,
    "location_contribution_share": LOCATION_CONTRIBUTION_SHARE_SQL,
    "shared_locations": SHARED_LOCATIONS_SQL,
    "load_series_docs": LOAD_SERIES_DOCS_SQL,
    "series_metadata": SERIES_METADATA_SQL,
    "aligned_series": ALIGNED_SERIES_SQL,
    "plant_r2_scores": PLANT_R2_SCORES_SQL,
    "attribute_plants": ATTRIBUTE_PLANTS_SQL,
    "attribute_pairs": ATTRIBUTE_PAIRS_SQL,
    "comparison_series": COMPARISON_SERIES_SQL,
    "undefined_plants": UNDEFINED_PLANTS_SQL,
    "location_r2_scores": LOCATION_R2_SCORES_SQL,
    "lagged_r2": LAGGED_R2_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "parse_attribution_log": PARSE_ATTRIBUTION_LOG_SQL,
    "consolidate_results": CONSOLIDATE_RESULTS_SQL,
    "analyzed_plants": ANALYZED_PLANTS_SQL,
    "pending_plants": PENDING_PLANTS_SQL,
    "status_changes_between_runs": STATUS_CHANGES_BETWEEN_RUNS_SQL,
    "duplicate_ledger_entries": DUPLICATE_LEDGER_ENTRIES_SQL,
    "ledger_upsert": LEDGER_UPSERT_SQL,
    "retry_undefined_plants": RETRY_UNDEFINED_PLANTS_SQL,
    "mapping_changes": MAPPING_CHANGES_SQL,
    "location_owners": LOCATION_OWNERS_SQL,
    "analyst_worklist": ANALYST_WORKLIST_SQL,
    "worklist_resume": WORKLIST_RESUME_SQL,
    "analyst_workload": ANALYST_WORKLOAD_SQL,
    "nomination_quality_report": NOMINATION_QUALITY_REPORT_SQL,
    "duplicate_nominations": DUPLICATE_NOMINATIONS_SQL,
    "late_nominations": LATE_NOMINATIONS_SQL,
    "plant_regression_fit": PLANT_REGRESSION_FIT_SQL,
    "stream_master_monthly": STREAM_MASTER_MONTHLY_SQL,
    "stream_late_adjustments": STREAM_LATE_ADJUSTMENTS_SQL,
    "stream_daily_location_volume": STREAM_DAILY_LOCATION_VOLUME_SQL,
    "stream_attribution_updates": STREAM_ATTRIBUTION_UPDATES_SQL,
    "stream_ledger_status": STREAM_LEDGER_STATUS_SQL,
    "series_doc_quality": SERIES_DOC_QUALITY_SQL,
    "series_revisions": SERIES_REVISIONS_SQL,
    "plant_series_gaps": PLANT_SERIES_GAPS_SQL,
    "ledger_text_lines": LEDGER_TEXT_LINES_SQL,
    "leave_one_out_r2": LEAVE_ONE_OUT_R2_SQL,
    "rescore_changed_mappings": RESCORE_CHANGED_MAPPINGS_SQL,
    "ledger_score_drift": LEDGER_SCORE_DRIFT_SQL,
    "candidate_location_search": CANDIDATE_LOCATION_SEARCH_SQL,
    "reconciliation_outliers": RECONCILIATION_OUTLIERS_SQL,
    "latest_readable_series": LATEST_READABLE_SERIES_SQL,
    "plant_code_conflicts": PLANT_CODE_CONFLICTS_SQL,
    "outcome_counts": OUTCOME_COUNTS_SQL,
    "plant_slice": PLANT_SLICE_SQL,
    "plant_month_contributions": PLANT_MONTH_CONTRIBUTIONS_SQL,
    "min_overlap_effect": MIN_OVERLAP_EFFECT_SQL,
    "worklist_by_status_order": WORKLIST_BY_STATUS_ORDER_SQL,
    "daily_burn_estimate": DAILY_BURN_ESTIMATE_SQL,
    "mapping_breaks": MAPPING_BREAKS_SQL,
    "attribution_round": ATTRIBUTION_ROUND_SQL,
    "unmapped_plant_search": UNMAPPED_PLANT_SEARCH_SQL,
    "ledger_refresh": LEDGER_REFRESH_SQL,
    "refresh_master": REFRESH_MASTER_SQL,
    "stale_mappings": STALE_MAPPINGS_SQL,
    "overlap_needed": OVERLAP_NEEDED_SQL,
    "burn_coverage": BURN_COVERAGE_SQL,
    "burn_backtest": BURN_BACKTEST_SQL,
    "remapping_plan": REMAPPING_PLAN_SQL,
    "name_matches": NAME_MATCHES_SQL,
}
