"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each constant is one SELECT over views named ``asset_inventory``,
``release_plan``, ``cadence_policy`` and ``inventory_archive``, written independently of the Spark
code: it spells out the rules from scratch (membership lists as ``IN``
subqueries, outer joins, ``row_number`` windows) so that a mistake in the
operators does not repeat itself here. Strict date parsing raises through
DuckDB's ``error()`` as the Spark jobs fail on the same text.
"""

from __future__ import annotations

# The rules as the reports promise them, stated here once more so that a wrong setting of the library shows.
COUNTED_TYPES = ("dataset", "filter", "map")
SCHEDULED = "Scheduled for release"
KEPT_STATUSES = ("Released", SCHEDULED, "Under Review")
GRACE_DAYS = 14
DEFAULT_THRESHOLD_HOURS = 1_200_000
MISSING_AGENCY = "Not filled out"
DATE_REPAIRS = {"August 9, 2-019": "August 9, 2019"}
RUN_DATE_LABEL = "1. Dashboard"
SOURCE_LABELS = (("a1o0-inv1", "2. Published Asset Inventory"), ("t1o0-trk1", "3. Open Plan Tracker"))
AS_OF = "2026-07-01"
WINDOW_START = "2025-07-01"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"


def iso_ts(expr: str) -> str:
    """ISO text as TIMESTAMP, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '{ISO_RE}') THEN try_cast({expr} AS TIMESTAMP) END)"


def strict_ts(expr: str) -> str:
    """ISO text as TIMESTAMP; NULL and '' give NULL, anything else raises."""
    return (
        f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL::TIMESTAMP "
        f"WHEN {iso_ts(expr)} IS NOT NULL THEN {iso_ts(expr)} "
        f"ELSE error('unparseable date: ' || {expr}) END)"
    )


def repaired(expr: str) -> str:
    out = expr
    for bad, good in DATE_REPAIRS.items():
        out = f"(CASE WHEN {expr} = {_quote(bad)} THEN {_quote(good)} ELSE {out} END)"
    return out


def lenient_date(expr: str) -> str:
    """Free-text day: ISO, M/d/yyyy, 'Month d, yyyy', 'Mon d, yyyy'; years 1678-2261."""
    parsed = (
        "COALESCE("
        f"CAST({iso_ts(expr)} AS DATE), "
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({expr}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN CAST(COALESCE(try_strptime({expr}, '%B %d, %Y'), try_strptime({expr}, '%b %d, %Y')) AS DATE) END)"
    )
    return f"(CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"


def agency_default(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN {_quote(MISSING_AGENCY)} ELSE {expr} END)"


TRACKER_COLS = (
    "u_id, agency, dataset, dataset_description, release_status, "
    "original_plan_date, latest_plan_date, release_date, url1"
)
INVENTORY_COLS = (
    "uid, datasetinformation_agency, name, url, update_datemadepublic, update_automation, "
    "update_updatefrequency, last_data_updated_date, type, row_count, derived_view, parent_uid"
)

# --- assets -----------------------------------------------------------------

FILTER_ASSET_TYPES_SQL = f"SELECT {INVENTORY_COLS} FROM asset_inventory WHERE type IN {_in_list(COUNTED_TYPES)}"

DROP_DERIVED_ASSETS_SQL = f"""
WITH typed AS ({FILTER_ASSET_TYPES_SQL}),
viewed AS (
  SELECT DISTINCT p.uid FROM typed p JOIN typed d ON d.parent_uid = p.uid WHERE d.derived_view
)
SELECT {INVENTORY_COLS} FROM typed
WHERE parent_uid IS NULL OR parent_uid NOT IN (SELECT uid FROM viewed)
"""

REPAIR_VALUES_SQL = f"SELECT uid, {repaired('update_datemadepublic')} AS update_datemadepublic FROM asset_inventory"

PARSE_DATES_LENIENT_SQL = (
    f"SELECT uid, {lenient_date(repaired('update_datemadepublic'))} AS date_made_public FROM asset_inventory"
)

PARSE_LAST_UPDATED_SQL = (
    f"SELECT uid, CAST({strict_ts('last_data_updated_date')} AS DATE) AS last_updated FROM asset_inventory"
)

DEFAULT_AGENCY_SQL = f"SELECT uid, {agency_default('datasetinformation_agency')} AS agency FROM asset_inventory"

ASSET_AGE_SQL = (
    f"SELECT uid, CAST(date_diff('day', CAST({strict_ts('last_data_updated_date')} AS DATE), "
    f"DATE '{AS_OF}') AS BIGINT) AS age_days FROM asset_inventory"
)

CURATED_ASSETS_SQL = f"""
SELECT uid, {agency_default('datasetinformation_agency')} AS agency, name, url, type,
  {lenient_date(repaired('update_datemadepublic'))} AS date_made_public,
  CAST({strict_ts('last_data_updated_date')} AS DATE) AS last_updated,
  row_count, update_automation, update_updatefrequency
FROM ({DROP_DERIVED_ASSETS_SQL}) kept
"""

QUANTITY_BY_AGENCY_SQL = f"""
SELECT agency, CAST(count(*) AS BIGINT) AS number_of_datasets,
  CAST(coalesce(sum(row_count), 0) AS BIGINT) AS number_of_rows
FROM ({CURATED_ASSETS_SQL}) c GROUP BY agency
"""

TOTAL_QUANTITY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS number_of_datasets,
  CAST(coalesce(sum(row_count), 0) AS BIGINT) AS number_of_rows
FROM ({CURATED_ASSETS_SQL}) c
"""

# --- freshness --------------------------------------------------------------


def accepted_labels(policy: str) -> str:
    return f"SELECT label FROM cadence_policy WHERE policy = '{policy}' AND rule = 'accept'"


def measurable_assets(policy: str) -> str:
    return (
        f"SELECT * FROM ({CURATED_ASSETS_SQL}) c "
        f"WHERE update_updatefrequency IN ({accepted_labels(policy)})"
    )


def scored_freshness(policy: str) -> str:
    if policy == "prod":
        fresh = "coalesce(age_days * 24 < threshold_hours, true)"
    else:
        fresh = "(coalesce(age_days * 24 < threshold_hours, false) OR update_automation = 'Yes')"
    return f"""
SELECT uid, agency, name, update_automation, cadence, last_updated, age_days, threshold_hours,
  CASE WHEN {fresh} THEN 'Yes' ELSE 'No' END AS fresh
FROM (
  SELECT m.*, CAST(CASE WHEN t.label IS NULL THEN {DEFAULT_THRESHOLD_HOURS} ELSE t.hours END AS BIGINT) AS threshold_hours,
    CAST(date_diff('day', m.last_updated, DATE '{AS_OF}') AS BIGINT) AS age_days
  FROM (SELECT *, trim(update_updatefrequency, ' ') AS cadence FROM ({measurable_assets(policy)}) a) m
  LEFT JOIN (
    SELECT label, min(hours) AS hours FROM cadence_policy
    WHERE policy = '{policy}' AND rule = 'threshold' GROUP BY label
  ) t ON t.label = m.cadence
) s
"""


FILTER_MEASURABLE_FREQUENCY_SQL = f"""
SELECT uid, agency, name, url, type, date_made_public, last_updated, row_count,
  update_automation, update_updatefrequency
FROM ({measurable_assets('prod')}) m
"""

SCORED_FRESHNESS_SQL = scored_freshness("prod")
SCORED_FRESHNESS_DEV_SQL = scored_freshness("dev")

FREQUENCY_THRESHOLD_SQL = f"SELECT uid, cadence, threshold_hours FROM ({SCORED_FRESHNESS_SQL}) s"


def freshness_by_agency(policy: str) -> str:
    return f"""
SELECT agency, CAST(count(*) AS BIGINT) AS measurable,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS BIGINT) AS fresh_count,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS DOUBLE) / count(*) AS pct_updated_on_time
FROM ({scored_freshness(policy)}) s GROUP BY agency
"""


def total_freshness(policy: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS measurable,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS BIGINT) AS fresh_count,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE fresh = 'Yes') AS DOUBLE) / count(*) END
    AS pct_updated_on_time
FROM ({scored_freshness(policy)}) s
"""


FRESHNESS_BY_AGENCY_SQL = freshness_by_agency("prod")
FRESHNESS_BY_AGENCY_DEV_SQL = freshness_by_agency("dev")
TOTAL_FRESHNESS_SQL = total_freshness("prod")
TOTAL_FRESHNESS_DEV_SQL = total_freshness("dev")

FRESHNESS_POLICY_DIFF_SQL = f"""
SELECT coalesce(p.uid, d.uid) AS uid, coalesce(p.agency, d.agency) AS agency,
  p.cadence AS prod_cadence, d.cadence AS dev_cadence, p.fresh AS prod_fresh, d.fresh AS dev_fresh
FROM ({SCORED_FRESHNESS_SQL}) p FULL OUTER JOIN ({SCORED_FRESHNESS_DEV_SQL}) d ON p.uid = d.uid
WHERE p.fresh IS DISTINCT FROM d.fresh
"""


STALE_ASSETS_SQL = f"""
SELECT uid, agency, name, cadence, last_updated, age_days, threshold_hours,
  age_days - (CAST(ceil(threshold_hours / 24.0) AS BIGINT) - 1) AS days_late
FROM ({SCORED_FRESHNESS_SQL}) s WHERE fresh = 'No'
"""

FRESHNESS_BY_CADENCE_SQL = f"""
SELECT cadence, CAST(count(*) AS BIGINT) AS measurable,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS BIGINT) AS fresh_count,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS DOUBLE) / count(*) AS pct_updated_on_time
FROM ({SCORED_FRESHNESS_SQL}) s GROUP BY cadence
"""


def unknown_frequencies(policy: str) -> str:
    return f"""
SELECT DISTINCT update_updatefrequency AS value FROM ({CURATED_ASSETS_SQL}) c
WHERE update_updatefrequency IS NULL
   OR update_updatefrequency NOT IN ({accepted_labels(policy)})
"""


UNKNOWN_FREQUENCIES_SQL = unknown_frequencies("prod")
UNKNOWN_FREQUENCIES_DEV_SQL = unknown_frequencies("dev")

DISTINCT_FREQUENCIES_SQL = f"SELECT DISTINCT update_updatefrequency AS value FROM ({CURATED_ASSETS_SQL}) c"

PROFILE_ASSET_TYPES_SQL = """
SELECT type AS value, CAST(count(*) AS BIGINT) AS "rows" FROM asset_inventory
GROUP BY type ORDER BY value ASC NULLS LAST
"""

PROFILE_FREQUENCIES_SQL = f"""
SELECT update_updatefrequency AS value, CAST(count(*) AS BIGINT) AS "rows" FROM ({CURATED_ASSETS_SQL}) c
GROUP BY update_updatefrequency ORDER BY value ASC NULLS LAST
"""

PROFILE_RELEASE_STATUS_SQL = """
SELECT release_status AS value, CAST(count(*) AS BIGINT) AS "rows" FROM release_plan
GROUP BY release_status ORDER BY value ASC NULLS LAST
"""

# --- releases ---------------------------------------------------------------

FILTER_RELEASE_STATUS_SQL = f"SELECT {TRACKER_COLS} FROM release_plan WHERE release_status IN {_in_list(KEPT_STATUSES)}"

PARSE_TRACKER_DATES_SQL = f"""
SELECT u_id, release_status, {strict_ts('latest_plan_date')} AS latest_plan, {strict_ts('release_date')} AS release
FROM ({FILTER_RELEASE_STATUS_SQL}) k
"""

LAG_DAYS = "CAST(floor((epoch_us(release) - epoch_us(latest_plan)) / 86400000000.0) AS BIGINT)"

RELEASE_LAG_SQL = f"""
SELECT u_id, latest_plan, release, lag_days, coalesce(lag_days < {GRACE_DAYS}, false) AS on_time,
  CASE WHEN coalesce(lag_days < {GRACE_DAYS}, false) THEN 'Yes' ELSE 'No' END AS on_time_label
FROM (SELECT *, {LAG_DAYS} AS lag_days FROM ({PARSE_TRACKER_DATES_SQL}) p) l
"""

FIRST_MEMBER = (
    "(CASE WHEN json_valid(url1) AND json_type(url1) = 'OBJECT' "
    "AND len(json_extract_string(url1, '$.*')) > 0 "
    "THEN json_extract_string(url1, '$.*')[1] ELSE 'NA' END)"
)

EXTRACT_RELEASE_URL_SQL = f"SELECT u_id, url1, {FIRST_MEMBER} AS url FROM release_plan"

TIE_BREAK = (
    "agency ASC NULLS LAST, dataset_description ASC NULLS LAST, release_status ASC NULLS LAST, "
    "original_plan_date ASC NULLS LAST, latest_plan_date ASC NULLS LAST, release_date ASC NULLS LAST, "
    "url1 ASC NULLS LAST"
)

DEDUP_EARLIEST_RELEASE_SQL = f"""
SELECT {TRACKER_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY u_id ORDER BY release ASC NULLS LAST, latest_plan ASC NULLS LAST,
    dataset ASC NULLS LAST, {TIE_BREAK}) AS rn
  FROM (
    SELECT *, {strict_ts('release_date')} AS release, {strict_ts('latest_plan_date')} AS latest_plan
    FROM release_plan WHERE u_id IS NOT NULL
  ) p
) r WHERE rn = 1
UNION ALL
SELECT {TRACKER_COLS} FROM release_plan WHERE u_id IS NULL
"""

IN_WINDOW = f"(latest_plan > TIMESTAMP '{WINDOW_START} 00:00:00' AND latest_plan <= TIMESTAMP '{AS_OF} 00:00:00')"

FILTER_TRAILING_WINDOW_SQL = f"""
SELECT {TRACKER_COLS} FROM (SELECT *, {strict_ts('latest_plan_date')} AS latest_plan FROM release_plan) t
WHERE {IN_WINDOW}
"""

ENRICH_TRACKER_SQL = f"""
SELECT t.u_id, t.agency, t.dataset, t.dataset_description, t.release_status, t.original_plan_date,
  t.latest_plan_date, t.release_date, t.url1, i.uid, i.type, i.datasetinformation_agency AS inventory_agency
FROM release_plan t LEFT JOIN asset_inventory i ON t.u_id = i.uid
"""

RECONCILED = (
    "CASE WHEN release_status = 'Released' AND inventory_agency IS NOT NULL "
    "THEN inventory_agency ELSE agency END"
)

RECONCILE_AGENCY_SQL = f"""
SELECT u_id, release_status, agency AS tracker_agency, {RECONCILED} AS agency FROM ({ENRICH_TRACKER_SQL}) e
"""

SCOPE_TRACKER_SQL = f"""
SELECT {TRACKER_COLS} FROM release_plan
WHERE u_id IN (SELECT uid FROM ({CURATED_ASSETS_SQL}) c) OR release_status = '{SCHEDULED}'
"""

DEDUPED_TRACKER_SQL = f"""
SELECT u_id, agency, dataset, dataset_description, release_status, latest_plan, release, lag_days,
  coalesce(lag_days < {GRACE_DAYS}, false) AS on_time,
  CASE WHEN coalesce(lag_days < {GRACE_DAYS}, false) THEN 'Yes' ELSE 'No' END AS on_time_label, url
FROM (
  SELECT *, {LAG_DAYS} AS lag_days, row_number() OVER (
    PARTITION BY u_id ORDER BY release ASC NULLS LAST, latest_plan ASC NULLS LAST,
    dataset ASC NULLS LAST, {TIE_BREAK}) AS rn
  FROM (
    SELECT *, {strict_ts('latest_plan_date')} AS latest_plan, {strict_ts('release_date')} AS release,
      {FIRST_MEMBER} AS url
    FROM ({FILTER_RELEASE_STATUS_SQL}) k
  ) p
) r
WHERE u_id IS NULL OR rn = 1
"""

SCORED_RELEASES_SQL = f"""
SELECT uid, {RECONCILED} AS agency, dataset, dataset_description, type,
  strftime(latest_plan, '%Y-%m-%d') AS latest_plan_date, release_status,
  CAST(release AS DATE) AS release_date, lag_days, on_time, on_time_label, url
FROM (
  SELECT w.*, i.uid, i.type, i.datasetinformation_agency AS inventory_agency
  FROM (SELECT * FROM ({DEDUPED_TRACKER_SQL}) d WHERE {IN_WINDOW}) w
  LEFT JOIN asset_inventory i ON w.u_id = i.uid
) e
WHERE u_id IN (SELECT uid FROM ({CURATED_ASSETS_SQL}) c) OR release_status = '{SCHEDULED}'
"""

UNMATCHED_RELEASES_SQL = f"""
SELECT * FROM ({SCORED_RELEASES_SQL}) r
WHERE uid IS NULL OR uid NOT IN (SELECT uid FROM ({CURATED_ASSETS_SQL}) c)
"""

OVERDUE_BY_AGENCY_SQL = f"""
SELECT agency, CAST(count(*) AS BIGINT) AS overdue_releases FROM ({SCORED_RELEASES_SQL}) r
WHERE release_status = '{SCHEDULED}' AND agency IS NOT NULL GROUP BY agency
"""

COMPLIANCE_BY_AGENCY_SQL = f"""
SELECT agency, CAST(count(*) AS BIGINT) AS planned,
  CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_count,
  CAST(count(*) FILTER (WHERE on_time) AS DOUBLE) / count(*) AS pct_released_on_time,
  CAST(count(*) FILTER (WHERE release_status = '{SCHEDULED}') AS BIGINT) AS overdue_releases
FROM ({SCORED_RELEASES_SQL}) r WHERE agency IS NOT NULL GROUP BY agency
"""

TOTAL_COMPLIANCE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS planned,
  CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_count,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE on_time) AS DOUBLE) / count(*) END
    AS pct_released_on_time,
  CAST(count(*) FILTER (WHERE release_status = '{SCHEDULED}') AS BIGINT) AS overdue_releases
FROM ({SCORED_RELEASES_SQL}) r
"""

RELEASE_LAG_PROFILE_SQL = f"""
SELECT agency, CAST(count(*) AS BIGINT) AS planned,
  CAST(count(*) FILTER (WHERE lag_days < 0) AS BIGINT) AS early,
  CAST(count(*) FILTER (WHERE lag_days >= 0 AND lag_days < {GRACE_DAYS}) AS BIGINT) AS within_grace,
  CAST(count(*) FILTER (WHERE lag_days >= {GRACE_DAYS}) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE lag_days IS NULL) AS BIGINT) AS no_release
FROM ({SCORED_RELEASES_SQL}) r WHERE agency IS NOT NULL GROUP BY agency
"""

# --- reports ----------------------------------------------------------------


def report_citywide(policy: str) -> str:
    return f"""
SELECT 'Citywide' AS scope,
  (SELECT number_of_rows FROM ({TOTAL_QUANTITY_SQL}) q) AS number_of_rows,
  (SELECT number_of_datasets FROM ({TOTAL_QUANTITY_SQL}) q) AS number_of_datasets,
  (SELECT pct_updated_on_time FROM ({total_freshness(policy)}) f) AS pct_updated_on_time,
  (SELECT pct_released_on_time FROM ({TOTAL_COMPLIANCE_SQL}) c) AS pct_released_on_time,
  (SELECT overdue_releases FROM ({TOTAL_COMPLIANCE_SQL}) c) AS overdue_releases
"""


def join_agency_metrics(policy: str) -> str:
    return f"""
SELECT coalesce(q.agency, f.agency, c.agency) AS agency, q.number_of_datasets, q.number_of_rows,
  f.measurable, f.fresh_count, f.pct_updated_on_time,
  c.planned, c.on_time_count, c.pct_released_on_time, c.overdue_releases
FROM ({QUANTITY_BY_AGENCY_SQL}) q
FULL OUTER JOIN ({freshness_by_agency(policy)}) f ON f.agency = q.agency
FULL OUTER JOIN ({COMPLIANCE_BY_AGENCY_SQL}) c ON c.agency = coalesce(q.agency, f.agency)
"""


def report_agency(policy: str) -> str:
    return f"""
SELECT agency, CAST(coalesce(number_of_datasets, 0) AS BIGINT) AS number_of_datasets,
  CAST(coalesce(number_of_rows, 0) AS BIGINT) AS number_of_rows,
  pct_updated_on_time, pct_released_on_time,
  CAST(coalesce(overdue_releases, 0) AS BIGINT) AS overdue_releases
FROM ({join_agency_metrics(policy)}) j
"""


def detail_rows(policy: str) -> str:
    return f"""
SELECT c.uid, c.agency, c.name AS dataset_name, c.url, c.type AS asset_type, c.date_made_public,
  c.last_updated AS last_updated_on, c.update_automation AS automation,
  coalesce(f.cadence, c.update_updatefrequency) AS update_frequency, f.fresh,
  r.latest_plan_date, r.release_date, r.on_time_label, c.row_count, r.release_status,
  r.dataset_description AS description
FROM ({CURATED_ASSETS_SQL}) c
LEFT JOIN ({scored_freshness(policy)}) f ON f.uid = c.uid
LEFT JOIN ({SCORED_RELEASES_SQL}) r ON r.uid = c.uid
UNION ALL
SELECT u.uid, u.agency, u.dataset, u.url, u.type, NULL, NULL, i.update_automation,
  i.update_updatefrequency, NULL, u.latest_plan_date, u.release_date, u.on_time_label, NULL,
  u.release_status, u.dataset_description
FROM ({UNMATCHED_RELEASES_SQL}) u LEFT JOIN asset_inventory i ON i.uid = u.uid
"""


def labelled_rows(policy: str) -> str:
    return f"""
SELECT *,
  CASE WHEN release_status = '{SCHEDULED}' THEN 'Not yet released'
       WHEN update_frequency IN (SELECT label FROM cadence_policy WHERE policy = '{policy}' AND rule = 'irregular')
         THEN 'No regular updates'
       WHEN fresh IN ('Yes', 'No') THEN fresh
       ELSE 'Not determined' END AS updated_on_time,
  coalesce(on_time_label, 'Not in Open Plan Tracker') AS released_on_time
FROM ({detail_rows(policy)}) d
"""


def report_datasets(policy: str) -> str:
    return f"""
SELECT agency, dataset_name, url, asset_type, date_made_public, last_updated_on, automation,
  update_frequency, updated_on_time, latest_plan_date, release_date, released_on_time, row_count,
  release_status, description
FROM ({labelled_rows(policy)}) l
"""


REPORT_CITYWIDE_SQL = report_citywide("prod")
REPORT_CITYWIDE_DEV_SQL = report_citywide("dev")
JOIN_AGENCY_METRICS_SQL = join_agency_metrics("prod")
REPORT_AGENCY_SQL = report_agency("prod")
REPORT_AGENCY_DEV_SQL = report_agency("dev")
REPORT_DATASETS_SQL = report_datasets("prod")
REPORT_DATASETS_DEV_SQL = report_datasets("dev")

AGENCY_SCORECARD_TEXT_SQL = f"""
SELECT agency, number_of_datasets, number_of_rows,
  coalesce(CAST(CAST(pct_updated_on_time AS DECIMAL(7, 6)) AS VARCHAR), 'No automated datasets') AS updated_on_time,
  coalesce(CAST(CAST(pct_released_on_time AS DECIMAL(7, 6)) AS VARCHAR), 'No datasets in the tracker')
    AS released_on_time,
  overdue_releases
FROM ({REPORT_AGENCY_SQL}) a
"""

REPORT_NOT_RELEASED_SQL = f"""
SELECT agency, dataset_name, description, latest_plan_date FROM ({REPORT_DATASETS_SQL}) d
WHERE release_status = '{SCHEDULED}'
"""

_SOURCE_CASE = " ".join(f"WHEN uid = {_quote(uid)} THEN {_quote(label)}" for uid, label in SOURCE_LABELS)

REPORT_SOURCE_DATES_SQL = f"""
SELECT {_quote(RUN_DATE_LABEL)} AS source, '{AS_OF}' AS updated_on
UNION ALL
SELECT CASE {_SOURCE_CASE} END AS source,
  strftime({lenient_date(repaired('last_data_updated_date'))}, '%Y-%m-%d') AS updated_on
FROM asset_inventory WHERE uid IN {_in_list([uid for uid, _ in SOURCE_LABELS])}
"""

ASSET_RELEASE_DETAIL_SQL = f"""
SELECT c.uid, c.agency, c.name, c.url, c.type, c.date_made_public, c.last_updated, c.row_count,
  f.update_automation, f.cadence, f.fresh, r.dataset_description, r.latest_plan_date,
  r.release_status, r.release_date, r.on_time_label, r.on_time
FROM ({CURATED_ASSETS_SQL}) c
LEFT JOIN ({SCORED_FRESHNESS_SQL}) f ON f.uid = c.uid
LEFT JOIN ({SCORED_RELEASES_SQL}) r ON r.uid = c.uid
"""

BACKFILL_UPDATE_METADATA_SQL = f"""
SELECT uid, dataset_name, automation, update_frequency FROM ({detail_rows('prod')}) d
"""

FRESHNESS_LABEL_SQL = f"SELECT dataset_name, release_status, updated_on_time FROM ({labelled_rows('prod')}) l"

RELEASE_LABEL_SQL = f"SELECT dataset_name, released_on_time FROM ({labelled_rows('prod')}) l"

TRACKER_ONLY_AGENCIES_SQL = f"""
SELECT agency, CAST(count(*) AS BIGINT) AS releases,
  CAST(count(*) FILTER (WHERE release_status = '{SCHEDULED}') AS BIGINT) AS overdue_releases
FROM ({SCORED_RELEASES_SQL}) r
WHERE agency IS NOT NULL AND agency NOT IN (SELECT agency FROM ({CURATED_ASSETS_SQL}) c)
GROUP BY agency
"""

# --- checks -----------------------------------------------------------------

CHECK_INVENTORY_KEYS_SQL = """
SELECT uid, CAST(count(*) AS BIGINT) AS copies FROM asset_inventory
GROUP BY uid HAVING uid IS NULL OR count(*) > 1
"""


def _bad(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {iso_ts(col)} IS NULL)"


CHECK_TRACKER_DATES_SQL = f"""
SELECT 'latest_plan_date' AS "column", latest_plan_date AS value, CAST(count(*) AS BIGINT) AS "rows"
FROM ({FILTER_RELEASE_STATUS_SQL}) k WHERE {_bad('latest_plan_date')} GROUP BY latest_plan_date
UNION ALL
SELECT 'release_date', release_date, CAST(count(*) AS BIGINT)
FROM ({FILTER_RELEASE_STATUS_SQL}) k WHERE {_bad('release_date')} GROUP BY release_date
"""

CHECK_REPORT_INVARIANTS_SQL = f"""
SELECT 'agency_datasets_sum' AS "check",
  (SELECT coalesce(sum(number_of_datasets), 0) FROM ({REPORT_AGENCY_SQL}) a)
    = (SELECT number_of_datasets FROM ({REPORT_CITYWIDE_SQL}) c) AS passed
UNION ALL SELECT 'agency_rows_sum',
  (SELECT coalesce(sum(number_of_rows), 0) FROM ({REPORT_AGENCY_SQL}) a)
    = (SELECT number_of_rows FROM ({REPORT_CITYWIDE_SQL}) c)
UNION ALL SELECT 'datasets_rows',
  (SELECT count(*) FROM ({REPORT_DATASETS_SQL}) d)
    = (SELECT count(*) FROM ({CURATED_ASSETS_SQL}) c) + (SELECT count(*) FROM ({UNMATCHED_RELEASES_SQL}) u)
UNION ALL SELECT 'not_released_count',
  (SELECT count(*) FROM ({REPORT_NOT_RELEASED_SQL}) n)
    = (SELECT overdue_releases FROM ({REPORT_CITYWIDE_SQL}) c)
UNION ALL SELECT 'ratios_in_range',
  (SELECT count(*) FROM ({REPORT_AGENCY_SQL}) a
   WHERE pct_updated_on_time NOT BETWEEN 0 AND 1 OR pct_released_on_time NOT BETWEEN 0 AND 1) = 0
  AND (SELECT count(*) FROM ({REPORT_CITYWIDE_SQL}) c
   WHERE pct_updated_on_time NOT BETWEEN 0 AND 1 OR pct_released_on_time NOT BETWEEN 0 AND 1) = 0
UNION ALL SELECT 'agency_unique',
  (SELECT count(*) FROM ({REPORT_AGENCY_SQL}) a) = (SELECT count(DISTINCT agency) FROM ({REPORT_AGENCY_SQL}) a)
"""

# --- publishing -------------------------------------------------------------

LOAD_INVENTORY_SQL = f"SELECT {INVENTORY_COLS} FROM asset_inventory"
LOAD_TRACKER_SQL = f"SELECT {TRACKER_COLS} FROM release_plan"


def refresh_counts(policy: str) -> str:
    return f"""
SELECT 'citywide' AS report, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'agency', CAST(count(*) AS BIGINT) FROM ({report_agency(policy)}) a
UNION ALL SELECT 'datasets', CAST(count(*) AS BIGINT) FROM ({report_datasets(policy)}) d
UNION ALL SELECT 'datasets_not_released', CAST(count(*) AS BIGINT) FROM ({REPORT_NOT_RELEASED_SQL}) n
UNION ALL SELECT 'dates', CAST(count(*) AS BIGINT) FROM ({REPORT_SOURCE_DATES_SQL}) s
"""


REFRESH_REPORTS_PROD_SQL = refresh_counts("prod")
REFRESH_REPORTS_DEV_SQL = refresh_counts("dev")
PUBLISH_REPORTS_SQL = REFRESH_REPORTS_PROD_SQL

REFRESH_REPORTS_ALL_SQL = f"""
SELECT 'prod' AS target, report, row_count FROM ({REFRESH_REPORTS_PROD_SQL}) p
UNION ALL SELECT 'test', report, row_count FROM ({REFRESH_REPORTS_DEV_SQL}) d
"""

PUBLISH_DATASET_DETAIL_SQL = f"""
SELECT 'datasets' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({REPORT_DATASETS_SQL}) d
UNION ALL SELECT 'datasets_not_released', CAST(count(*) AS BIGINT) FROM ({REPORT_NOT_RELEASED_SQL}) n
"""

# --- snapshots, lineage and name matching -----------------------------------

SCORED_SNAPSHOTS = f"""
WITH typed AS (SELECT * FROM inventory_archive WHERE type IN {_in_list(COUNTED_TYPES)}),
viewed AS (
  SELECT DISTINCT p.snapshot_date, p.uid FROM typed p
  JOIN typed d ON d.parent_uid = p.uid AND d.snapshot_date = p.snapshot_date WHERE d.derived_view
),
measurable AS (
  SELECT snapshot_date, uid, {agency_default('datasetinformation_agency')} AS agency,
    trim(update_updatefrequency, ' ') AS cadence, CAST({strict_ts('last_data_updated_date')} AS DATE) AS last_updated
  FROM typed t
  WHERE NOT EXISTS (SELECT 1 FROM viewed v WHERE v.snapshot_date = t.snapshot_date AND v.uid = t.parent_uid)
    AND update_updatefrequency IN ({accepted_labels('prod')})
)
SELECT m.snapshot_date, m.uid, m.agency, m.cadence, m.last_updated,
  CASE WHEN coalesce(date_diff('day', m.last_updated, m.snapshot_date) * 24
    < CASE WHEN r.label IS NULL THEN {DEFAULT_THRESHOLD_HOURS} ELSE r.hours END, true) THEN 'Yes' ELSE 'No' END AS fresh
FROM measurable m LEFT JOIN (
  SELECT label, min(hours) AS hours FROM cadence_policy WHERE policy = 'prod' AND rule = 'threshold' GROUP BY label
) r ON r.label = m.cadence
"""

FRESHNESS_TREND_SQL = f"""
WITH rates AS (
  SELECT snapshot_date, agency, CAST(count(*) AS BIGINT) AS measurable,
    CAST(count(*) FILTER (WHERE fresh = 'Yes') AS BIGINT) AS fresh_count,
    CAST(count(*) FILTER (WHERE fresh = 'Yes') AS DOUBLE) / count(*) AS pct_updated_on_time
  FROM ({SCORED_SNAPSHOTS}) s GROUP BY snapshot_date, agency
)
SELECT r.*, p.snapshot_date AS previous_date, r.pct_updated_on_time - p.pct_updated_on_time AS change
FROM rates r LEFT JOIN rates p ON p.agency = r.agency AND p.snapshot_date = (
  SELECT max(e.snapshot_date) FROM rates e WHERE e.agency = r.agency AND e.snapshot_date < r.snapshot_date)
"""

# A spell starts on a stale day without a stale day before it and ends at the first day that is not stale.
STALE_SPELLS_SQL = f"""
WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM inventory_archive) d
),
scored AS (SELECT s.*, n FROM ({SCORED_SNAPSHOTS}) s JOIN days USING (snapshot_date)),
stale AS (SELECT * FROM scored WHERE fresh = 'No'),
starts AS (SELECT a.* FROM stale a LEFT JOIN stale b ON a.uid = b.uid AND b.n = a.n - 1 WHERE b.uid IS NULL),
ends AS (SELECT a.* FROM stale a LEFT JOIN stale b ON a.uid = b.uid AND b.n = a.n + 1 WHERE b.uid IS NULL),
spells AS (
  SELECT s.uid, s.snapshot_date AS stale_from, s.n AS first_n, min(e.n) AS last_n
  FROM starts s JOIN ends e ON e.uid = s.uid AND e.n >= s.n GROUP BY s.uid, s.snapshot_date, s.n
)
SELECT p.uid, p.stale_from, e.snapshot_date AS last_stale, CAST(p.last_n - p.first_n + 1 AS BIGINT) AS snapshots,
  y.snapshot_date AS recovered_on, p.last_n = (SELECT max(n) FROM days) AS ongoing, e.agency
FROM spells p JOIN ends e ON e.uid = p.uid AND e.n = p.last_n
LEFT JOIN scored y ON y.uid = p.uid AND y.n = p.last_n + 1 AND y.fresh = 'Yes'
"""


def _changed(column: str) -> str:
    return f"""
UNION ALL SELECT later.snapshot_date, later.uid, '{column}', CAST(earlier.{column} AS VARCHAR), CAST(later.{column} AS VARCHAR)
FROM later JOIN earlier USING (uid, n) WHERE earlier.{column} IS DISTINCT FROM later.{column}"""


CATALOG_CHANGES_SQL = """
WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM inventory_archive) d
),
later AS (SELECT a.*, n FROM inventory_archive a JOIN days USING (snapshot_date)),
earlier AS (SELECT a.*, n + 1 AS n FROM inventory_archive a JOIN days USING (snapshot_date))
SELECT l.snapshot_date, l.uid, 'added' AS change, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM later l ANTI JOIN earlier e USING (uid, n) WHERE l.n > 1
UNION ALL SELECT d.snapshot_date, e.uid, 'removed', NULL, NULL
FROM (SELECT * FROM earlier ANTI JOIN later USING (uid, n)) e JOIN days d ON d.n = e.n
""" + "".join(
    _changed(c)
    for c in (
        "datasetinformation_agency",
        "name",
        "update_automation",
        "update_updatefrequency",
        "type",
        "derived_view",
        "parent_uid",
    )
)

ARCHIVE_INVENTORY_SQL = f"""
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS assets, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS number_of_rows
FROM (
  SELECT snapshot_date, row_count FROM inventory_archive WHERE snapshot_date <> DATE '{AS_OF}'
  UNION ALL SELECT DATE '{AS_OF}', row_count FROM asset_inventory
) a GROUP BY snapshot_date
"""

ASSET_LINEAGE_SQL = """
WITH RECURSIVE walk AS (
  SELECT uid, parent_uid, parent_uid AS reached, 1 AS depth, [uid] AS met FROM asset_inventory
  WHERE parent_uid IS NOT NULL
  UNION ALL
  SELECT w.uid, w.parent_uid, a.parent_uid, w.depth + 1, list_append(w.met, w.reached)
  FROM walk w JOIN asset_inventory a ON a.uid = w.reached
  WHERE a.parent_uid IS NOT NULL AND NOT list_contains(w.met, w.reached)
)
SELECT w.uid, w.parent_uid, CASE WHEN NOT list_contains(met, reached) THEN reached END AS root_uid,
  CAST(CASE WHEN NOT list_contains(met, reached) THEN depth END AS BIGINT) AS depth,
  CASE WHEN list_contains(met, reached) THEN 'circular' WHEN a.uid IS NULL THEN 'broken' ELSE 'complete' END AS status
FROM walk w LEFT JOIN asset_inventory a ON a.uid = w.reached
WHERE list_contains(met, reached) OR a.uid IS NULL OR a.parent_uid IS NULL
"""

AGENCY_WORDS = (
    "list_distinct(list_filter(list_transform(regexp_extract_all({0}, '[\\p{{L}}\\p{{N}}]+'), "
    "lambda w: CASE WHEN lower(w) = 'dept' THEN 'department' ELSE lower(w) END), "
    "lambda w: w NOT IN ('of', 'the', 'and', 'agency')))"
)

AGENCY_NAME_MATCHES_SQL = f"""
WITH known AS (SELECT agency, count(*) AS assets FROM ({CURATED_ASSETS_SQL}) c GROUP BY agency),
unknown AS (
  SELECT DISTINCT agency FROM ({SCORED_RELEASES_SQL}) r
  WHERE agency IS NOT NULL AND agency NOT IN (SELECT agency FROM known)
),
pairs AS (
  SELECT u.agency AS tracker_agency, k.agency AS inventory_agency, k.assets,
    len(list_intersect(u.words, k.words)) AS shared, len(u.words) + len(k.words) AS total
  FROM (SELECT agency, {AGENCY_WORDS.format('agency')} AS words FROM unknown) u,
    (SELECT agency, assets, {AGENCY_WORDS.format('agency')} AS words FROM known WHERE agency <> '{MISSING_AGENCY}') k
),
ranked AS (
  SELECT *, CAST(shared AS DOUBLE) / (total - shared) AS similarity,
    row_number() OVER (PARTITION BY tracker_agency
      ORDER BY CAST(shared AS DOUBLE) / (total - shared) DESC, assets DESC, inventory_agency) AS place
  FROM pairs WHERE shared > 0 AND 5 * shared >= 3 * (total - shared)
)
SELECT u.agency AS tracker_agency, r.inventory_agency, r.similarity
FROM unknown u LEFT JOIN ranked r ON r.tracker_agency = u.agency AND r.place = 1
"""

TITLE_KEY = "lower(trim(regexp_replace({0}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g')))"

MATCH_UNLINKED_RELEASES_SQL = f"""
WITH releases AS (SELECT *, row_number() OVER () AS n FROM ({UNMATCHED_RELEASES_SQL}) u),
matches AS (
  SELECT r.n, count(*) AS candidates, min(c.uid) AS uid
  FROM releases r LEFT JOIN ({AGENCY_NAME_MATCHES_SQL}) m ON m.tracker_agency = r.agency
  JOIN ({CURATED_ASSETS_SQL}) c ON {TITLE_KEY.format('c.name')} = {TITLE_KEY.format('r.dataset')}
    AND {TITLE_KEY.format('c.name')} <> '' AND (c.agency = r.agency OR c.agency = m.inventory_agency)
  GROUP BY r.n
)
SELECT r.uid, r.agency, r.dataset, r.latest_plan_date, CAST(coalesce(m.candidates, 0) AS BIGINT) AS candidates,
  CASE WHEN m.candidates = 1 THEN m.uid END AS matched_uid
FROM releases r LEFT JOIN matches m ON m.n = r.n
"""

DEDUPED_PLANS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY release ASC NULLS LAST, latest_plan ASC NULLS LAST,
    dataset ASC NULLS LAST, {TIE_BREAK}) AS rn
  FROM (SELECT *, {strict_ts('release_date')} AS release, {strict_ts('latest_plan_date')} AS latest_plan
    FROM ({FILTER_RELEASE_STATUS_SQL}) k) p
) r WHERE u_id IS NULL OR rn = 1
"""

PLAN_SLIPPAGE_SQL = f"""
WITH plans AS (
  SELECT {RECONCILED} AS agency, latest_plan, release, {iso_ts('original_plan_date')} AS original
  FROM (
    SELECT d.*, i.datasetinformation_agency AS inventory_agency FROM ({DEDUPED_PLANS}) d
    LEFT JOIN asset_inventory i ON i.uid = d.u_id
  ) e
  WHERE {IN_WINDOW} AND (u_id IN (SELECT uid FROM ({CURATED_ASSETS_SQL}) c) OR release_status = '{SCHEDULED}')
)
SELECT agency, CAST(count(*) AS BIGINT) AS dated,
  CAST(count(*) FILTER (WHERE CAST(latest_plan AS DATE) > CAST(original AS DATE)) AS BIGINT) AS postponed,
  avg(date_diff('day', CAST(original AS DATE), CAST(latest_plan AS DATE)))
    FILTER (WHERE CAST(latest_plan AS DATE) > CAST(original AS DATE)) AS mean_days_postponed,
  CAST(count(*) FILTER (WHERE release < latest_plan + INTERVAL {GRACE_DAYS} DAY) AS DOUBLE) / count(*)
    AS pct_on_time_latest,
  CAST(count(*) FILTER (WHERE release < original + INTERVAL {GRACE_DAYS} DAY) AS DOUBLE) / count(*)
    AS pct_on_time_original
FROM plans WHERE agency IS NOT NULL AND original IS NOT NULL GROUP BY agency
"""

# --- delays, breaks and stored scores ----------------------------------------

RELEASE_DELAY_SURVIVAL_SQL = f"""
WITH waits AS (
  SELECT agency, coalesce(release_date <= DATE '{AS_OF}', false) AS out,
    CASE WHEN release_date <= DATE '{AS_OF}' THEN greatest(lag_days, 0)
      ELSE date_diff('day', CAST(latest_plan_date AS DATE), DATE '{AS_OF}') END AS delay
  FROM ({SCORED_RELEASES_SQL}) r
  WHERE agency IS NOT NULL AND NOT (release_status = 'Released' AND release_date IS NULL)
),
steps AS (
  SELECT d.agency, d.delay, count(*) AS at_risk, count(*) FILTER (WHERE w.out AND w.delay = d.delay) AS released
  FROM (SELECT DISTINCT agency, delay FROM waits WHERE out) d
  JOIN waits w ON w.agency = d.agency AND w.delay >= d.delay GROUP BY d.agency, d.delay
)
SELECT s.agency, CAST(s.delay AS BIGINT) AS delay_days, CAST(s.at_risk AS BIGINT) AS at_risk,
  CAST(s.released AS BIGINT) AS released, product(1 - e.released / e.at_risk) AS share_waiting
FROM steps s JOIN steps e ON e.agency = s.agency AND e.delay <= s.delay
GROUP BY s.agency, s.delay, s.at_risk, s.released
"""

RELEASE_AS_OF_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date FROM inventory_archive),
released AS (
  SELECT u_id, CAST(release AS DATE) AS release_date,
    (SELECT max(snapshot_date) FROM inventory_archive a WHERE a.uid = u_id AND snapshot_date <= CAST(release AS DATE)) AS shown,
    (SELECT min(snapshot_date) FROM inventory_archive a WHERE a.uid = u_id) AS first_listed
  FROM ({DEDUPED_TRACKER_SQL}) d WHERE u_id IS NOT NULL AND release IS NOT NULL
)
SELECT r.u_id, r.release_date, a.snapshot_date, a.datasetinformation_agency AS agency, a.type,
  a.update_updatefrequency AS cadence, r.first_listed,
  CASE WHEN first_listed IS NULL THEN 'not in archive' WHEN first_listed < release_date THEN 'listed before'
    WHEN (SELECT count(*) FROM days WHERE days.snapshot_date > release_date AND days.snapshot_date < first_listed) > 0
    THEN 'listed late' ELSE 'plausible' END AS finding
FROM released r LEFT JOIN inventory_archive a ON a.uid = r.u_id AND a.snapshot_date = r.shown
"""

ROW_COUNT_BREAKS_SQL = """
WITH counted AS (SELECT uid, snapshot_date, CAST(row_count AS HUGEINT) AS n FROM inventory_archive WHERE row_count IS NOT NULL),
pairs AS (
  SELECT l.uid, l.snapshot_date, e.snapshot_date AS previous_date, e.n AS old, l.n AS new
  FROM counted l JOIN counted e ON e.uid = l.uid AND e.snapshot_date = (
    SELECT max(b.snapshot_date) FROM counted b WHERE b.uid = l.uid AND b.snapshot_date < l.snapshot_date)
)
SELECT uid, snapshot_date, previous_date, CAST(old AS BIGINT) AS rows_before, CAST(new AS BIGINT) AS rows_after,
  (SELECT min(c.snapshot_date) FROM counted c WHERE c.uid = pairs.uid AND c.snapshot_date > pairs.snapshot_date
    AND 2 * c.n >= old AND c.n <= 2 * old) AS restored_on
FROM pairs WHERE 2 * new < old OR new > 2 * old
"""

OBSERVED_CADENCE_SQL = f"""
WITH seen AS (
  SELECT * FROM (SELECT *, CAST({strict_ts('last_data_updated_date')} AS DATE) AS updated FROM inventory_archive) a
  WHERE updated <= snapshot_date
),
assets AS (
  SELECT uid, count(*) AS snapshots, count(DISTINCT updated) AS updates_seen, max(snapshot_date) AS last_day,
    date_diff('day', min(updated), max(updated)) AS span, max(date_diff('day', updated, snapshot_date)) AS pause
  FROM seen GROUP BY uid
),
hours AS (
  SELECT label, min(hours) AS hours FROM cadence_policy WHERE policy = 'prod' AND rule = 'threshold' GROUP BY label
)
SELECT a.uid, s.update_updatefrequency AS declared,
  CASE WHEN s.update_updatefrequency IN ({accepted_labels('prod')})
    THEN CASE WHEN h.label IS NULL THEN {DEFAULT_THRESHOLD_HOURS} ELSE h.hours END END AS declared_hours,
  CAST(a.snapshots AS BIGINT) AS snapshots, CAST(a.updates_seen AS BIGINT) AS updates_seen,
  CASE WHEN updates_seen > 1 THEN CAST(span AS DOUBLE) / (updates_seen - 1) END AS mean_interval_days,
  CAST(a.pause AS BIGINT) AS longest_pause_days,
  (SELECT min(p.hours) FROM cadence_policy p WHERE p.policy = 'prod' AND p.rule = 'threshold' AND p.hours > a.pause * 24)
    AS fitting_hours
FROM assets a JOIN seen s ON s.uid = a.uid AND s.snapshot_date = a.last_day
LEFT JOIN hours h ON h.label = trim(s.update_updatefrequency, ' ')
"""

SCORE_CHANGE_DRIVERS_SQL = f"""
WITH trend AS ({FRESHNESS_TREND_SQL}),
city AS (
  SELECT snapshot_date, sum(measurable) AS assets, sum(fresh_count) / sum(measurable) AS share,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM trend GROUP BY snapshot_date
),
pairs AS (
  SELECT DISTINCT c.snapshot_date, c.previous_date, t.agency
  FROM city c JOIN trend t ON t.snapshot_date IN (c.snapshot_date, c.previous_date) WHERE c.previous_date IS NOT NULL
),
sides AS (
  SELECT p.*, c.share AS c2, b.share AS c1, coalesce(t.measurable / c.assets, 0) AS s2, coalesce(e.measurable / b.assets, 0) AS s1,
    coalesce(t.pct_updated_on_time, e.pct_updated_on_time) AS r2, coalesce(e.pct_updated_on_time, t.pct_updated_on_time) AS r1
  FROM pairs p JOIN city c USING (snapshot_date) JOIN city b ON b.snapshot_date = p.previous_date
  LEFT JOIN trend t ON t.agency = p.agency AND t.snapshot_date = p.snapshot_date
  LEFT JOIN trend e ON e.agency = p.agency AND e.snapshot_date = p.previous_date
)
SELECT snapshot_date, agency, previous_date, (r2 - r1) * (s1 + s2) / 2 AS rate_effect,
  (s2 - s1) * ((r1 + r2) / 2 - (c1 + c2) / 2) AS size_effect FROM sides
"""

NEXT_STALE_DAY_SQL = f"""
WITH stored AS (
  SELECT * FROM ({SCORED_SNAPSHOTS}) s WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_archive)
)
SELECT n.uid, n.agency, n.cadence, n.fresh,
  CASE WHEN n.fresh = 'Yes' THEN CAST(n.last_updated + CAST(ceil(n.threshold_hours / 24.0) AS INTEGER) AS DATE) END AS next_stale_day,
  CASE WHEN s.uid IS NULL THEN 'new'
    WHEN s.cadence IS DISTINCT FROM n.cadence OR s.last_updated IS DISTINCT FROM n.last_updated THEN 'changed'
    WHEN s.fresh = 'Yes' AND n.fresh = 'No' THEN 'lapsed' ELSE 'kept' END AS reason
FROM ({SCORED_FRESHNESS_SQL}) n LEFT JOIN stored s ON s.uid = n.uid
"""

SCORECARD_CUBE_SQL = f"""
SELECT agency, type, cadence, grouping(agency) = 1 AS all_agencies, grouping(type) = 1 AS all_types,
  grouping(cadence) = 1 AS all_cadences, CAST(count(*) AS BIGINT) AS number_of_datasets,
  CAST(coalesce(sum(row_count), 0) AS BIGINT) AS number_of_rows, CAST(count(fresh) AS BIGINT) AS measurable,
  CAST(count(*) FILTER (WHERE fresh = 'Yes') AS BIGINT) AS fresh_count,
  CASE WHEN count(fresh) > 0 THEN CAST(count(*) FILTER (WHERE fresh = 'Yes') AS DOUBLE) / count(fresh) END AS pct_updated_on_time
FROM (
  SELECT c.agency, c.type, coalesce(f.cadence, c.update_updatefrequency) AS cadence, c.row_count, f.fresh
  FROM ({CURATED_ASSETS_SQL}) c LEFT JOIN ({SCORED_FRESHNESS_SQL}) f ON f.uid = c.uid
) a GROUP BY CUBE (agency, type, cadence)
"""

TRACKER_FEED_SQL = f"""
SELECT {TRACKER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY {iso_ts('release_date')} ASC NULLS LAST,
    {iso_ts('latest_plan_date')} ASC NULLS LAST, dataset ASC NULLS LAST, {TIE_BREAK}) AS rn
  FROM ({FILTER_RELEASE_STATUS_SQL}) k
  WHERE (coalesce(release_date, '') = '' OR {iso_ts('release_date')} IS NOT NULL)
    AND (coalesce(latest_plan_date, '') = '' OR {iso_ts('latest_plan_date')} IS NOT NULL)
) r WHERE u_id IS NULL OR rn = 1
"""

STALE_IMPACT_SQL = f"""
WITH RECURSIVE below AS (
  SELECT parent_uid AS top, uid FROM asset_inventory WHERE parent_uid IS NOT NULL
  UNION
  SELECT b.top, a.uid FROM below b JOIN asset_inventory a ON a.parent_uid = b.uid
)
SELECT s.uid, s.agency, s.name, s.age_days,
  (SELECT count(*) FROM asset_inventory a WHERE a.parent_uid = s.uid AND a.uid <> s.uid) AS direct_dependents,
  (SELECT count(*) FROM below b WHERE b.top = s.uid AND b.uid <> s.uid) AS dependents
FROM ({SCORED_FRESHNESS_SQL}) s WHERE s.fresh = 'No'
"""

# Job name -> the SQL stating its result.
EXPECTED_SQL = {
    name[: -len("_SQL")].lower(): text
    for name, text in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(text, str)
}
