"""Reference SQL (DuckDB dialect) stating what the pipeline's jobs return.

Each constant is one query over the input tables registered as views under their names
(feed_files, member_lines, redemption_lines, country_aliases, load_history,
redemption_txn_state), written independently of the Spark code so tests can compare the two.
Dates are those of the registered jobs: reporting date 2024-07-01.
"""

from __future__ import annotations

import re

AS_OF = "DATE '2024-07-01'"


def _tok(x: str) -> str:
    """Trim spaces; the null tokens '', 'NULL', 'null' become NULL."""
    return f"CASE WHEN trim({x}, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim({x}, ' ') END"


def _date8(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND substr({x}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"
    )


def _dob(x: str) -> str:
    pad = f"lpad(trim({x}, ' '), 8, '0')"
    return (
        f"CASE WHEN regexp_full_match({pad}, '[0-9]{{8}}') AND substr({pad}, 5, 4) <> '0000' "
        f"THEN CAST(try_strptime({pad}, '%m%d%Y') AS DATE) END"
    )


def _whole(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(round(CAST({t} AS DECIMAL(38,6))) AS DECIMAL(38,0)) END"
    )


_FIELDS = [
    ("member_name", 3), ("member_id", 4), ("enrollment_date", 5), ("last_flight_date", 6),
    ("tier_code", 7), ("agent_name", 8), ("state", 9), ("country", 10), ("dob", 11), ("is_active", 12),
]

MEMBER_CTES = f"""
m_split AS (
  SELECT l.file_path, l.line_number, f.load_run_at, string_split(l.line, '|') AS p
  FROM member_lines l JOIN feed_files f USING (file_path)
  WHERE l.line_number > 1
),
member_landing AS (
  SELECT {", ".join(f"{_tok(f'p[{i}]')} AS {n}" for n, i in _FIELDS[:8])},
         CAST(NULL AS VARCHAR) AS post_code,
         {_tok('p[11]')} AS dob, {_tok('p[12]')} AS is_active,
         load_run_at AS ingestion_timestamp, file_path AS source_file_name,
         line_number AS source_file_row_number
  FROM m_split
),
m_typed AS (
  SELECT trim(m.member_id, ' ') AS member_id, trim(m.member_name, ' ') AS member_name,
         {_date8('m.enrollment_date')} AS enrollment_date,
         {_date8('m.last_flight_date')} AS last_flight_date,
         {_dob('m.dob')} AS dob,
         upper(trim(m.tier_code, ' ')) AS tier_code,
         coalesce(a.standard_country_code, upper(trim(m.country, ' '))) AS country,
         upper(trim(m.is_active, ' ')) AS is_active,
         trim(m.agent_name, ' ') AS agent_name, trim(m.state, ' ') AS state,
         {_whole('m.post_code')} AS post_code,
         m.ingestion_timestamp, m.source_file_name, m.source_file_row_number,
         a.raw_country_code IS NOT NULL AS matched,
         m.member_id AS raw_member_id, m.member_name AS raw_member_name,
         m.enrollment_date AS raw_enrollment_date, m.last_flight_date AS raw_last_flight_date,
         m.dob AS raw_dob, m.tier_code AS raw_tier_code, m.country AS raw_country,
         m.is_active AS raw_is_active, m.agent_name AS raw_agent_name, m.state AS raw_state,
         m.post_code AS raw_post_code
  FROM member_landing m
  LEFT JOIN (SELECT raw_country_code, min(standard_country_code) AS standard_country_code
             FROM country_aliases GROUP BY raw_country_code) a
    ON upper(trim(m.country, ' ')) = a.raw_country_code
),
m_typed2 AS (
  SELECT *, CAST(year({AS_OF}) - year(dob) AS INTEGER) AS age,
         CASE WHEN last_flight_date IS NULL THEN NULL
              WHEN date_diff('day', last_flight_date, {AS_OF}) > 90 THEN 'Y' ELSE 'N' END AS stale_member
  FROM m_typed
),
m_rules AS (
  SELECT *,
    coalesce(member_id <> '', false) AS r1, coalesce(member_name <> '', false) AS r2,
    enrollment_date IS NOT NULL AS r3, matched AS r4, tier_code IN ('GLD','SLV','PLT','BRZ') AS r5,
    coalesce(dob <= {AS_OF}, false) AS r6, is_active IN ('A','I') AS r7,
    (raw_post_code IS NULL OR trim(raw_post_code, ' ') = '' OR post_code IS NOT NULL) AS r8
  FROM m_typed2
),
m_routed AS (
  SELECT *,
    CASE WHEN NOT (r1 AND r2 AND r3 AND r4 AND r6 AND r8) OR r5 = false OR r7 = false THEN 'quarantined'
         WHEN r5 AND r7 THEN 'clean' ELSE 'unrouted' END AS routing
  FROM m_rules
),
stg_members AS (
  SELECT member_id, member_name, enrollment_date, last_flight_date, dob, tier_code, country,
         is_active, agent_name, state, post_code, age, stale_member, ingestion_timestamp,
         source_file_name, source_file_row_number
  FROM m_routed WHERE routing = 'clean'
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_flight_date DESC NULLS LAST,
          ingestion_timestamp DESC, source_file_name DESC, source_file_row_number DESC) = 1
),
quarantine_members AS (
  SELECT raw_member_id AS member_id_raw, raw_member_name AS member_name,
         raw_enrollment_date AS enrollment_date_raw, raw_last_flight_date AS last_flight_date_raw,
         raw_dob AS dob_raw, raw_tier_code AS tier_code, raw_country AS country,
         raw_is_active AS is_active, raw_agent_name AS agent_name, raw_state AS state,
         raw_post_code AS post_code_raw, ingestion_timestamp, source_file_name, source_file_row_number,
         concat_ws(' | ', 
            CASE WHEN NOT r1 THEN 'R01:MEMBER_ID_NULL_OR_EMPTY' END,
            CASE WHEN NOT r2 THEN 'R02:MEMBER_NAME_NULL_OR_EMPTY' END,
            CASE WHEN NOT r3 THEN 'R03:ENROLLMENT_DATE_UNPARSEABLE' END,
            CASE WHEN NOT r4 THEN 'R04:INVALID_COUNTRY' END,
            CASE WHEN r5 = false THEN 'R05:INVALID_TIER_CODE' END,
            CASE WHEN NOT r6 THEN 'R06:DOB_INVALID_OR_FUTURE' END,
            CASE WHEN r7 = false THEN 'R07:INVALID_IS_ACTIVE_FLAG' END,
            CASE WHEN NOT r8 THEN 'R08:POST_CODE_NON_NUMERIC' END)
           AS quarantine_reason
  FROM m_routed WHERE routing = 'quarantined'
)"""

REDEMPTION_CTES = f"""
r_lines AS (
  SELECT l.file_path, l.line_number, l.line, f.load_run_at,
         CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END AS ok
  FROM redemption_lines l JOIN feed_files f USING (file_path)
),
redemption_landing AS (
  SELECT json_extract_string(line, '$.member_id') AS member_id, line AS raw_payload,
         load_run_at AS ingestion_timestamp, file_path AS source_file_name,
         line_number AS source_file_row_number
  FROM r_lines WHERE ok
),
r_elems AS (
  SELECT r.*, pos,
         json_extract(r.raw_payload, '$.redemptions[' || pos || ']') AS e
  FROM redemption_landing r,
       LATERAL (SELECT unnest(range(CAST(json_array_length(r.raw_payload, '$.redemptions') AS BIGINT))) AS pos)
  WHERE json_type(r.raw_payload, '$.redemptions') = 'ARRAY'
),
flattened AS (
  SELECT json_extract_string(e, '$.txn_id') AS txn_id,
         json_extract_string(raw_payload, '$.member_id') AS member_id,
         json_extract_string(raw_payload, '$.feed_date') AS feed_date,
         json_extract_string(e, '$.txn_date') AS txn_date,
         json_extract_string(e, '$.partner') AS partner,
         json_extract_string(e, '$.miles_redeemed') AS miles_redeemed,
         json_extract_string(e, '$.status') AS status,
         ingestion_timestamp, source_file_name, source_file_row_number,
         CAST(pos AS INTEGER) AS array_position
  FROM r_elems
),
candidates AS (
  SELECT * FROM flattened
  UNION ALL
  SELECT txn_id, member_id, CAST(NULL AS VARCHAR), txn_date, partner, miles_redeemed, status,
         ingestion_timestamp, source_file_name, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)
  FROM redemption_txn_state
),
raw_redemption_feed AS (
  SELECT * FROM candidates WHERE txn_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingestion_timestamp DESC NULLS LAST,
     source_file_name DESC NULLS LAST, source_file_row_number DESC NULLS LAST,
     array_position DESC NULLS LAST, status DESC NULLS LAST, member_id DESC NULLS LAST,
     txn_date DESC NULLS LAST, partner DESC NULLS LAST, miles_redeemed DESC NULLS LAST,
     feed_date DESC NULLS LAST) = 1
  UNION ALL
  SELECT DISTINCT * FROM candidates WHERE txn_id IS NULL
),
r_typed AS (
  SELECT trim(txn_id, ' ') AS txn_id, trim(member_id, ' ') AS member_id,
         {_date8("trim(feed_date, ' ')")} AS feed_date,
         {_date8("trim(txn_date, ' ')")} AS txn_date,
         trim(partner, ' ') AS partner, {_whole('miles_redeemed')} AS miles_redeemed,
         upper(trim(status, ' ')) AS status,
         ingestion_timestamp, source_file_name, source_file_row_number, array_position,
         txn_id AS raw_txn_id, member_id AS raw_member_id, feed_date AS raw_feed_date,
         txn_date AS raw_txn_date, partner AS raw_partner, miles_redeemed AS raw_miles_redeemed,
         status AS raw_status
  FROM raw_redemption_feed
),
r_rules AS (
  SELECT *, coalesce(txn_id <> '', false) AS r1, coalesce(member_id <> '', false) AS r2,
         txn_date IS NOT NULL AS r3, coalesce(miles_redeemed > 0, false) AS r4,
         status IN ('COMPLETED','PENDING','CANCELLED') AS r5
  FROM r_typed
),
r_routed AS (
  SELECT *, CASE WHEN NOT (r1 AND r2 AND r3 AND r4) OR r5 = false THEN 'quarantined'
                 WHEN r5 THEN 'valid' ELSE 'unrouted' END AS routing
  FROM r_rules
),
r_attached AS (
  SELECT r.*, s.member_id IS NOT NULL AS known
  FROM r_routed r LEFT JOIN stg_members s ON r.member_id = s.member_id
  WHERE r.routing = 'valid'
),
stg_redemptions AS (
  SELECT txn_id, member_id, feed_date, txn_date, partner, miles_redeemed, status,
         ingestion_timestamp, source_file_name
  FROM r_attached WHERE known
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingestion_timestamp DESC NULLS LAST,
     source_file_name DESC NULLS LAST, source_file_row_number DESC NULLS LAST,
     array_position DESC NULLS LAST, status DESC NULLS LAST, member_id DESC NULLS LAST,
     txn_date DESC NULLS LAST, partner DESC NULLS LAST, miles_redeemed DESC NULLS LAST,
     feed_date DESC NULLS LAST) = 1
),
orphan_redemptions AS (
  SELECT o.txn_id, o.member_id, o.feed_date, o.txn_date, o.partner, o.miles_redeemed, o.status,
         o.ingestion_timestamp, o.source_file_name,
         CASE WHEN o.member_id IN (SELECT member_id_raw FROM quarantine_members WHERE member_id_raw IS NOT NULL)
              THEN 'MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED' ELSE 'MEMBER_NOT_ENROLLED_OR_UNKNOWN' END
           AS orphan_reason
  FROM r_attached o WHERE NOT known
  QUALIFY row_number() OVER (PARTITION BY source_file_name, txn_id ORDER BY
     source_file_row_number DESC NULLS LAST, array_position DESC NULLS LAST,
     ingestion_timestamp DESC NULLS LAST, status DESC NULLS LAST, member_id DESC NULLS LAST,
     txn_date DESC NULLS LAST, partner DESC NULLS LAST, miles_redeemed DESC NULLS LAST,
     feed_date DESC NULLS LAST) = 1
),
quarantine_redemptions AS (
  SELECT md5(concat_ws('|', coalesce(raw_txn_id, ''), coalesce(raw_member_id, ''),
             coalesce(raw_txn_date, ''), source_file_name,
             strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%g'))) AS quarantine_record_id,
         raw_txn_id AS txn_id_raw, raw_member_id AS member_id_raw, raw_feed_date AS feed_date_raw,
         raw_txn_date AS txn_date_raw, raw_partner AS partner, raw_miles_redeemed AS miles_redeemed_raw,
         raw_status AS status_raw, ingestion_timestamp, source_file_name,
         concat_ws(' | ', 
            CASE WHEN NOT r1 THEN 'R01:TXN_ID_NULL_OR_EMPTY' END,
            CASE WHEN NOT r2 THEN 'R02:MEMBER_ID_NULL_OR_EMPTY' END,
            CASE WHEN NOT r3 THEN 'R03:TXN_DATE_UNPARSEABLE' END,
            CASE WHEN NOT r4 THEN 'R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE' END,
            CASE WHEN r5 = false THEN 'R05:INVALID_STATUS' END)
           AS quarantine_reason
  FROM r_routed WHERE routing = 'quarantined'
),
fct AS (
  SELECT r.txn_id, r.member_id, r.feed_date, r.txn_date, r.partner,
         CASE WHEN coalesce(upper(trim(r.partner, ' ')) = 'ORBITMILES', false) THEN 'INTERNAL'
              ELSE 'ALLIANCE_PARTNER' END AS partner_type,
         r.miles_redeemed, r.status AS redemption_status, m.member_name,
         m.tier_code AS member_tier_code,
         CASE m.tier_code WHEN 'GLD' THEN 'Gold' WHEN 'PLT' THEN 'Platinum' WHEN 'SLV' THEN 'Silver'
              WHEN 'BRZ' THEN 'Bronze' ELSE 'Unknown' END AS member_tier_name,
         m.country AS member_country, m.state AS member_state, m.is_active AS member_is_active,
         m.age AS member_age,
         CASE WHEN m.age < 25 THEN 'Under 25' WHEN m.age BETWEEN 25 AND 39 THEN '25-39'
              WHEN m.age BETWEEN 40 AND 59 THEN '40-59' ELSE '60+' END AS member_age_group,
         m.enrollment_date AS member_enrollment_date, m.last_flight_date AS member_last_flight_date,
         CAST(date_diff('day', m.enrollment_date, r.txn_date) AS INTEGER) AS member_tenure_days_at_txn,
         CAST(date_diff('day', m.last_flight_date, r.txn_date) AS INTEGER) AS days_since_last_flight_at_txn,
         CASE WHEN m.last_flight_date IS NULL THEN NULL
              WHEN date_diff('day', m.last_flight_date, r.txn_date) > 90 THEN 'Y' ELSE 'N' END
           AS was_stale_at_redemption,
         r.ingestion_timestamp AS redemption_ingestion_timestamp
  FROM stg_redemptions r JOIN stg_members m ON r.member_id = m.member_id
)"""

ALL_CTES = "WITH " + MEMBER_CTES.strip() + ",\n" + REDEMPTION_CTES.strip() + "\n"
MEMBER_ONLY = "WITH " + MEMBER_CTES.strip() + "\n"
REDEMPTION_LANDING_ONLY = "WITH " + REDEMPTION_CTES.strip().split("\ncandidates AS")[0].rstrip(",") + "\n"

LAND_MEMBER_FEED_SQL = MEMBER_ONLY + "SELECT * FROM member_landing"
LAND_REDEMPTION_FEED_SQL = REDEMPTION_LANDING_ONLY + "SELECT * FROM redemption_landing"
FLATTEN_REDEMPTION_LINES_SQL = REDEMPTION_LANDING_ONLY + "SELECT * FROM flattened"
REJECTED_FEED_LINES_SQL = """
SELECT file_path AS source_file_name, line_number AS source_file_row_number, line AS raw_line,
       'redemption' AS feed
FROM redemption_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""

TYPED_MEMBER_RECORDS_SQL = MEMBER_ONLY + """
SELECT member_id, member_name, enrollment_date, last_flight_date, dob, tier_code, country, is_active,
       agent_name, state, post_code, age, stale_member, ingestion_timestamp, source_file_name,
       source_file_row_number
FROM m_typed2"""
STG_MEMBERS_SQL = MEMBER_ONLY + "SELECT * FROM stg_members"
QUARANTINE_MEMBERS_SQL = MEMBER_ONLY + "SELECT * FROM quarantine_members"
UNROUTED_MEMBERS_SQL = MEMBER_ONLY + """
SELECT source_file_name, source_file_row_number, member_id,
       concat_ws(' | ', CASE WHEN r5 IS NULL THEN 'R05' END,
                                    CASE WHEN r7 IS NULL THEN 'R07' END)
         AS unknown_rules
FROM m_routed WHERE routing = 'unrouted'"""
MEMBER_MIX_BY_COUNTRY_SQL = MEMBER_ONLY + """
SELECT country,
       CASE tier_code WHEN 'GLD' THEN 'Gold' WHEN 'PLT' THEN 'Platinum' WHEN 'SLV' THEN 'Silver'
            WHEN 'BRZ' THEN 'Bronze' ELSE 'Unknown' END AS tier_name,
       CASE WHEN age < 25 THEN 'Under 25' WHEN age BETWEEN 25 AND 39 THEN '25-39'
            WHEN age BETWEEN 40 AND 59 THEN '40-59' ELSE '60+' END AS age_group,
       stale_member, count(*) AS members
FROM stg_members GROUP BY ALL"""

RAW_REDEMPTION_FEED_SQL = ALL_CTES + "SELECT * FROM raw_redemption_feed"
TYPED_REDEMPTION_RECORDS_SQL = ALL_CTES + """
SELECT txn_id, member_id, feed_date, txn_date, partner, miles_redeemed, status, ingestion_timestamp,
       source_file_name, source_file_row_number, array_position
FROM r_typed"""
STG_REDEMPTIONS_SQL = ALL_CTES + "SELECT * FROM stg_redemptions"
QUARANTINE_REDEMPTIONS_SQL = ALL_CTES + "SELECT * FROM quarantine_redemptions"
ORPHAN_REDEMPTIONS_SQL = ALL_CTES + "SELECT * FROM orphan_redemptions"
UNROUTED_REDEMPTIONS_SQL = ALL_CTES + """
SELECT txn_id, member_id, feed_date, txn_date, partner, miles_redeemed, status, ingestion_timestamp,
       source_file_name, source_file_row_number, array_position
FROM r_routed WHERE routing = 'unrouted'"""
FCT_MEMBER_REDEMPTIONS_SQL = ALL_CTES + "SELECT * FROM fct"
AGG_COUNTRY_REDEMPTION_SUMMARY_SQL = ALL_CTES + """
SELECT member_country, partner, partner_type, redemption_status,
       count(DISTINCT txn_id) AS total_transactions,
       count(DISTINCT member_id) AS unique_redeeming_members,
       CAST(sum(miles_redeemed) AS DECIMAL(38,0)) AS total_miles_redeemed,
       CAST(CAST((CAST(200 * sum(miles_redeemed) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_miles_per_txn,
       min(miles_redeemed) AS min_miles_redeemed, max(miles_redeemed) AS max_miles_redeemed,
       CAST(count(*) FILTER (WHERE was_stale_at_redemption = 'Y') AS BIGINT) AS stale_member_txn_count,
       CAST(coalesce(sum(miles_redeemed) FILTER (WHERE was_stale_at_redemption = 'Y'), 0) AS DECIMAL(38,0))
         AS stale_member_miles_redeemed,
       min(txn_date) AS earliest_txn_date, max(txn_date) AS latest_txn_date
FROM fct GROUP BY ALL"""

LANDING_ROW_COUNTS_SQL = ALL_CTES + """
SELECT 'member_landing' AS table_name, count(*) AS record_count FROM member_landing
UNION ALL
SELECT 'redemption_landing', count(*) FROM redemption_landing"""

AUDIT_LOG_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY load_timestamp DESC, log_id DESC) AS position, *
FROM load_history"""

MEMBER_LINE_SHAPE_SQL = """
WITH t AS (
  SELECT file_path, line_number, len(string_split(line, '|')) AS n,
         trim(string_split(line, '|')[2], ' ') AS k
  FROM member_lines
)
SELECT file_path, count(*) AS total_lines,
       count(*) FILTER (WHERE k = 'H') AS header_lines,
       count(*) FILTER (WHERE k = 'D') AS data_lines,
       count(*) FILTER (WHERE k = 'T') AS trailer_lines,
       count(*) FILTER (WHERE k IS NULL OR k NOT IN ('H', 'D', 'T')) AS other_lines,
       count(*) FILTER (WHERE k = 'D' AND n < 12) AS short_lines,
       count(*) FILTER (WHERE k = 'D' AND n > 13) AS long_lines,
       coalesce(bool_or(line_number = 1 AND k = 'H'), false) AS first_line_is_header
FROM t GROUP BY file_path"""

_FILE_STATS = """
stats AS (
  SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE line_number > 1) AS loaded,
         0 AS rejected
  FROM member_lines GROUP BY file_path
  UNION ALL
  SELECT file_path, count(*),
         count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
         count(*) FILTER (WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
  FROM redemption_lines GROUP BY file_path
)"""

FEED_HEALTH_BY_SOURCE_SQL = "WITH " + _FILE_STATS.strip() + """
SELECT f.source_system, f.feed, count(*) AS files,
       count(*) FILTER (WHERE coalesce(s.lines, 0) = 0) AS empty_files,
       count(*) FILTER (WHERE f.delivered_at > CAST(f.file_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 6 HOUR)
         AS late_files,
       count(*) FILTER (WHERE contains(f.file_path, '/resend/')) AS resent_files,
       CAST(coalesce(sum(s.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(s.rejected), 0) AS BIGINT) AS rejected_lines,
       CAST(coalesce(sum(s.loaded), 0) AS BIGINT) AS landed_rows
FROM feed_files f LEFT JOIN stats s USING (file_path)
GROUP BY f.source_system, f.feed"""

STANDARDIZE_COUNTRY_SQL = MEMBER_ONLY + """
SELECT m.country AS raw_country, upper(trim(m.country, ' ')) AS cleaned,
       any_value(a.standard_country_code) AS standard_country_code,
       any_value(a.raw_country_code) IS NOT NULL AS matched, count(*) AS rows
FROM member_landing m LEFT JOIN country_aliases a ON upper(trim(m.country, ' ')) = a.raw_country_code
GROUP BY m.country"""

MEMBER_RULE_FAILURES_BY_FILE_SQL = MEMBER_ONLY + """
, f AS (
  SELECT source_file_name, count(*) OVER (PARTITION BY source_file_name) AS rows_in_file,
         unnest([CASE WHEN NOT r1 THEN 'R01:MEMBER_ID_NULL_OR_EMPTY' END,
                 CASE WHEN NOT r2 THEN 'R02:MEMBER_NAME_NULL_OR_EMPTY' END,
                 CASE WHEN NOT r3 THEN 'R03:ENROLLMENT_DATE_UNPARSEABLE' END,
                 CASE WHEN NOT r4 THEN 'R04:INVALID_COUNTRY' END,
                 CASE WHEN r5 = false THEN 'R05:INVALID_TIER_CODE' END,
                 CASE WHEN NOT r6 THEN 'R06:DOB_INVALID_OR_FUTURE' END,
                 CASE WHEN r7 = false THEN 'R07:INVALID_IS_ACTIVE_FLAG' END,
                 CASE WHEN NOT r8 THEN 'R08:POST_CODE_NON_NUMERIC' END]) AS rule_code
  FROM m_routed
)
SELECT source_file_name, rule_code, count(*) AS failures, any_value(rows_in_file) AS rows_in_file
FROM f WHERE rule_code IS NOT NULL GROUP BY source_file_name, rule_code"""

REDEMPTION_RULE_FAILURES_BY_FILE_SQL = ALL_CTES + """
, f AS (
  SELECT source_file_name, count(*) OVER (PARTITION BY source_file_name) AS rows_in_file,
         unnest([CASE WHEN NOT r1 THEN 'R01:TXN_ID_NULL_OR_EMPTY' END,
                 CASE WHEN NOT r2 THEN 'R02:MEMBER_ID_NULL_OR_EMPTY' END,
                 CASE WHEN NOT r3 THEN 'R03:TXN_DATE_UNPARSEABLE' END,
                 CASE WHEN NOT r4 THEN 'R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE' END,
                 CASE WHEN r5 = false THEN 'R05:INVALID_STATUS' END]) AS rule_code
  FROM r_routed
)
SELECT source_file_name, rule_code, count(*) AS failures, any_value(rows_in_file) AS rows_in_file
FROM f WHERE rule_code IS NOT NULL GROUP BY source_file_name, rule_code"""

MEMBER_COUNTRY_MOVES_SQL = MEMBER_ONLY + """
, c AS (SELECT * FROM m_routed WHERE routing = 'clean'),
first_rows AS (
  SELECT member_id, country AS first_country FROM c
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ingestion_timestamp, source_file_name,
                             source_file_row_number) = 1
)
SELECT c.member_id, list_sort(list_distinct(list(c.country))) AS countries,
       any_value(fr.first_country) AS first_country, any_value(s.country) AS current_country,
       count(*) AS candidate_rows
FROM c JOIN first_rows fr USING (member_id) JOIN stg_members s USING (member_id)
GROUP BY c.member_id HAVING count(DISTINCT c.country) > 1"""

TXN_STATE_SCHEMA_SYNC_SQL = """
SELECT txn_id, member_id, CAST(NULL AS VARCHAR) AS feed_date, txn_date, partner, miles_redeemed,
       status, ingestion_timestamp, source_file_name
FROM redemption_txn_state"""

PARTNER_SPELLING_VARIANTS_SQL = REDEMPTION_LANDING_ONLY + """
SELECT upper(trim(partner, E' \\t')) AS partner_key, list_sort(list_distinct(list(partner))) AS spellings,
       count(*) AS rows
FROM flattened WHERE partner IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT partner) > 1"""

_VERSIONS = """
versions AS (
  SELECT txn_id, member_id, feed_date, txn_date, partner, miles_redeemed, status,
         ingestion_timestamp, source_file_name, source_file_row_number, array_position
  FROM candidates
)"""

REDEMPTION_RESEND_CHANGES_SQL = ALL_CTES + "," + _VERSIONS + """
SELECT txn_id, count(*) AS versions, min(ingestion_timestamp) AS first_seen,
       max(ingestion_timestamp) AS last_seen,
       upper(trim(arg_min_null(status, (ingestion_timestamp, source_file_name, coalesce(source_file_row_number, -1),
                                   coalesce(array_position, -1), status IS NOT NULL, status)), ' ')) AS first_status,
       upper(trim(arg_max_null(status, (ingestion_timestamp, source_file_name, coalesce(source_file_row_number, -1),
                                   coalesce(array_position, -1), status IS NOT NULL, status)), ' ')) AS last_status,
       count(DISTINCT (member_id, txn_date, partner, miles_redeemed, status)) > 1 AS changed
FROM versions WHERE txn_id IS NOT NULL
GROUP BY txn_id HAVING count(*) > 1"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT first_status, last_status, count(*) AS transactions,
       count(*) FILTER (WHERE changed) AS changed_transactions
FROM (""" + REDEMPTION_RESEND_CHANGES_SQL + """) GROUP BY ALL"""

TXN_ID_MEMBER_CONFLICTS_SQL = ALL_CTES + "," + _VERSIONS + """
, t AS (
  SELECT trim(txn_id, ' ') AS txn_id, nullif(trim(member_id, ' '), '') AS member_id FROM versions
)
SELECT txn_id, list_sort(list_distinct(list(member_id) FILTER (WHERE member_id IS NOT NULL))) AS member_ids,
       count(*) AS versions
FROM t WHERE txn_id IS NOT NULL AND txn_id <> ''
GROUP BY txn_id HAVING count(DISTINCT member_id) > 1"""

REDEMPTION_ARRIVAL_LAG_SQL = ALL_CTES + """
, l AS (SELECT date_diff('day', txn_date, CAST(ingestion_timestamp AS DATE)) AS lag, miles_redeemed
        FROM stg_redemptions)
SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7'
            WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket,
       count(*) AS transactions, CAST(sum(miles_redeemed) AS DECIMAL(38,0)) AS total_miles,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1"""

QUARANTINE_REASON_SUMMARY_SQL = ALL_CTES + """
SELECT 'quarantine_members' AS table_name, quarantine_reason, count(*) AS rows,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM quarantine_members GROUP BY ALL
UNION ALL
SELECT 'quarantine_redemptions', quarantine_reason, count(*), min(ingestion_timestamp),
       max(ingestion_timestamp)
FROM quarantine_redemptions GROUP BY ALL"""

ROUTING_RECONCILIATION_SQL = ALL_CTES + """
SELECT 'member' AS stage, 'clean_kept' AS outcome, (SELECT count(*) FROM stg_members) AS rows
UNION ALL SELECT 'member', 'clean_superseded',
  (SELECT count(*) FROM m_routed WHERE routing = 'clean') - (SELECT count(*) FROM stg_members)
UNION ALL SELECT 'member', 'quarantined', (SELECT count(*) FROM m_routed WHERE routing = 'quarantined')
UNION ALL SELECT 'member', 'unrouted', (SELECT count(*) FROM m_routed WHERE routing = 'unrouted')
UNION ALL SELECT 'redemption', 'clean_kept', (SELECT count(*) FROM stg_redemptions)
UNION ALL SELECT 'redemption', 'clean_superseded',
  (SELECT count(*) FROM r_attached WHERE known) - (SELECT count(*) FROM stg_redemptions)
UNION ALL SELECT 'redemption', 'quarantined', (SELECT count(*) FROM r_routed WHERE routing = 'quarantined')
UNION ALL SELECT 'redemption', 'orphan', (SELECT count(*) FROM r_attached WHERE NOT known)
UNION ALL SELECT 'redemption', 'unrouted', (SELECT count(*) FROM r_routed WHERE routing = 'unrouted')"""

MEMBER_REDEMPTION_TOTALS_SQL = ALL_CTES + """
SELECT member_id, member_country, count(*) AS transactions,
       count(*) FILTER (WHERE redemption_status = 'COMPLETED') AS completed_transactions,
       CAST(sum(miles_redeemed) AS DECIMAL(38,0)) AS total_miles,
       CAST(coalesce(sum(miles_redeemed) FILTER (WHERE redemption_status = 'COMPLETED'), 0) AS DECIMAL(38,0))
         AS completed_miles,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM fct GROUP BY member_id, member_country"""

MONTHLY_REDEMPTIONS_BY_PARTNER_TYPE_SQL = ALL_CTES + """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, partner_type, redemption_status,
       count(*) AS transactions, CAST(sum(miles_redeemed) AS DECIMAL(38,0)) AS total_miles,
       count(DISTINCT member_id) AS members
FROM fct GROUP BY ALL"""

DORMANT_REDEEMERS_SQL = ALL_CTES + f"""
SELECT s.member_id, s.country, s.last_flight_date,
       CAST(date_diff('day', s.last_flight_date, {AS_OF}) AS INTEGER) AS days_since_last_flight,
       count(*) AS transactions, CAST(sum(f.miles_redeemed) AS DECIMAL(38,0)) AS total_miles,
       max(f.txn_date) AS last_txn_date
FROM stg_members s JOIN fct f USING (member_id)
WHERE s.stale_member = 'Y'
GROUP BY s.member_id, s.country, s.last_flight_date"""

NEW_ROWS_SINCE_WATERMARK_SQL = REDEMPTION_LANDING_ONLY + """
SELECT * FROM flattened
WHERE ingestion_timestamp > (
  SELECT coalesce(max(load_timestamp), TIMESTAMP '1970-01-01 00:00:00') FROM load_history
  WHERE status IN ('LOADED', 'PARTIALLY_LOADED'))"""

CHECK_SEED_ALIASES_SQL = """
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY raw_country_code) AS copies,
         count(DISTINCT country_name) OVER (PARTITION BY standard_country_code) AS names
  FROM country_aliases
)
SELECT DISTINCT raw_country_code, rule FROM (
  SELECT raw_country_code, 'not_null' AS rule FROM s
    WHERE coalesce(raw_country_code, '') = '' OR coalesce(standard_country_code, '') = ''
       OR coalesce(country_name, '') = ''
  UNION ALL SELECT raw_country_code, 'unique_alias' FROM s WHERE copies > 1
  UNION ALL SELECT raw_country_code, 'not_normalised' FROM s
    WHERE raw_country_code IS DISTINCT FROM upper(trim(raw_country_code, ' '))
  UNION ALL SELECT raw_country_code, 'bad_standard_code' FROM s
    WHERE NOT coalesce(regexp_full_match(standard_country_code, '[A-Z]{3}'), false)
  UNION ALL SELECT raw_country_code, 'name_conflict' FROM s WHERE names > 1
)"""

REPEATED_FILE_DELIVERIES_SQL = """
WITH d AS (SELECT file_path, delivered_at, regexp_extract(file_path, '[^/]*$') AS base_name FROM feed_files),
g AS (
  SELECT base_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
         max(delivered_at) AS last_delivered_at, list_sort(list(file_path)) AS paths
  FROM d GROUP BY base_name HAVING count(*) > 1
),
lines AS (SELECT * FROM member_lines UNION ALL SELECT * FROM redemption_lines),
per_line AS (
  SELECT d.base_name, l.line_number, count(*) AS copies, count(DISTINCT l.line) AS texts
  FROM lines l JOIN d USING (file_path) WHERE d.base_name IN (SELECT base_name FROM g)
  GROUP BY ALL
)
SELECT g.*, NOT EXISTS (SELECT 1 FROM per_line p WHERE p.base_name = g.base_name
                        AND (p.copies <> g.deliveries OR p.texts > 1)) AS identical_content
FROM g"""

# The checks over correctly built tables return no rows.
CHECK_REDEMPTIONS_HAVE_MEMBER_SQL = ALL_CTES + """
SELECT txn_id, member_id FROM stg_redemptions WHERE member_id NOT IN (SELECT member_id FROM stg_members)"""
CHECK_CLEAN_NOT_QUARANTINED_SQL = MEMBER_ONLY + """
SELECT s.source_file_name, s.source_file_row_number, s.member_id
FROM stg_members s JOIN quarantine_members q USING (source_file_name, source_file_row_number)"""
CHECK_TABLE_CONTRACT_SQL = MEMBER_ONLY + """
SELECT member_id, column_name, value_length, max_length FROM (
  SELECT member_id, unnest([
    {'column_name': 'member_name', 'value_length': length(member_name), 'max_length': 255},
    {'column_name': 'member_id', 'value_length': length(member_id), 'max_length': 18},
    {'column_name': 'tier_code', 'value_length': length(tier_code), 'max_length': 5},
    {'column_name': 'agent_name', 'value_length': length(agent_name), 'max_length': 255},
    {'column_name': 'state', 'value_length': length(state), 'max_length': 5},
    {'column_name': 'country', 'value_length': length(country), 'max_length': 3},
    {'column_name': 'is_active', 'value_length': length(is_active), 'max_length': 1},
    {'column_name': 'stale_member', 'value_length': length(stale_member), 'max_length': 1}], recursive := true)
  FROM stg_members
) WHERE value_length > max_length"""

INGESTION_AUDIT_LOG_SQL = """
WITH stats AS (
  SELECT file_path, count(*) FILTER (WHERE line_number > 1) AS parsed,
         count(*) FILTER (WHERE line_number > 1) AS loaded, CAST(NULL AS BIGINT) AS first_error_line
  FROM member_lines GROUP BY file_path
  UNION ALL
  SELECT file_path, count(*),
         count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
         min(line_number) FILTER (WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
  FROM redemption_lines GROUP BY file_path
),
files AS (
  SELECT f.*, coalesce(s.parsed, 0) AS parsed, coalesce(s.loaded, 0) AS loaded, s.first_error_line,
         CASE f.feed WHEN 'member' THEN 'member_landing' ELSE 'redemption_landing' END AS target_table
  FROM feed_files f LEFT JOIN stats s USING (file_path)
)
SELECT (SELECT coalesce(max(log_id), 0) FROM load_history)
         + row_number() OVER (ORDER BY load_run_at, target_table, file_path) AS log_id,
       CASE feed WHEN 'member' THEN 'BATCH_MBR_' ELSE 'BATCH_RED_' END || strftime(load_run_at, '%Y%m%d_%H%M%S')
         AS batch_id,
       target_table, file_path AS source_file_name,
       CASE WHEN parsed = loaded THEN 'LOADED' WHEN loaded = 0 THEN 'FAILED' ELSE 'PARTIALLY_LOADED' END AS status,
       parsed AS rows_parsed, loaded AS rows_loaded, parsed - loaded AS errors_seen, first_error_line
FROM files"""

COUNTRY_MEMBER_TABLES_SQL = MEMBER_ONLY + """
SELECT *, CASE country WHEN 'IND' THEN 'table_india' WHEN 'USA' THEN 'table_usa'
                       WHEN 'CAN' THEN 'table_canada' WHEN 'AUS' THEN 'table_australia'
                       WHEN 'PHL' THEN 'table_philippines' END AS mart_table
FROM stg_members WHERE country IN ('IND', 'USA', 'CAN', 'AUS', 'PHL')"""

_SUMMARY = """
summary AS (
  SELECT member_country, partner, partner_type, redemption_status FROM fct GROUP BY ALL
)"""

_NOT_NULL_COUNTS = """
nn AS (
  SELECT 'raw_redemption_feed' AS table_name, unnest([
      {'c': 'txn_id', 'n': count(*) FILTER (WHERE txn_id IS NULL)},
      {'c': 'member_id', 'n': count(*) FILTER (WHERE member_id IS NULL)},
      {'c': 'ingestion_timestamp', 'n': count(*) FILTER (WHERE ingestion_timestamp IS NULL)},
      {'c': 'source_file_name', 'n': count(*) FILTER (WHERE source_file_name IS NULL)}]) AS x
  FROM raw_redemption_feed
  UNION ALL
  SELECT 'stg_members', unnest([
      {'c': 'member_id', 'n': count(*) FILTER (WHERE member_id IS NULL)},
      {'c': 'member_name', 'n': count(*) FILTER (WHERE member_name IS NULL)},
      {'c': 'enrollment_date', 'n': count(*) FILTER (WHERE enrollment_date IS NULL)},
      {'c': 'country', 'n': count(*) FILTER (WHERE country IS NULL)},
      {'c': 'tier_code', 'n': count(*) FILTER (WHERE tier_code IS NULL)},
      {'c': 'is_active', 'n': count(*) FILTER (WHERE is_active IS NULL)}])
  FROM stg_members
  UNION ALL
  SELECT 'stg_redemptions', unnest([
      {'c': 'txn_id', 'n': count(*) FILTER (WHERE txn_id IS NULL)},
      {'c': 'member_id', 'n': count(*) FILTER (WHERE member_id IS NULL)},
      {'c': 'txn_date', 'n': count(*) FILTER (WHERE txn_date IS NULL)},
      {'c': 'miles_redeemed', 'n': count(*) FILTER (WHERE miles_redeemed IS NULL)},
      {'c': 'status', 'n': count(*) FILTER (WHERE status IS NULL)}])
  FROM stg_redemptions
  UNION ALL
  SELECT 'fct_member_redemptions', unnest([
      {'c': 'txn_id', 'n': count(*) FILTER (WHERE txn_id IS NULL)},
      {'c': 'member_id', 'n': count(*) FILTER (WHERE member_id IS NULL)},
      {'c': 'partner', 'n': count(*) FILTER (WHERE partner IS NULL)},
      {'c': 'partner_type', 'n': count(*) FILTER (WHERE partner_type IS NULL)},
      {'c': 'redemption_status', 'n': count(*) FILTER (WHERE redemption_status IS NULL)}])
  FROM fct
  UNION ALL
  SELECT 'agg_country_redemption_summary', unnest([
      {'c': 'member_country', 'n': count(*) FILTER (WHERE member_country IS NULL)},
      {'c': 'partner', 'n': count(*) FILTER (WHERE partner IS NULL)},
      {'c': 'partner_type', 'n': count(*) FILTER (WHERE partner_type IS NULL)},
      {'c': 'redemption_status', 'n': count(*) FILTER (WHERE redemption_status IS NULL)}])
  FROM summary
)"""

CHECK_NOT_NULL_SQL = ALL_CTES + "," + _SUMMARY + "," + _NOT_NULL_COUNTS + """
SELECT table_name, x.c AS column_name, x.n AS failures FROM nn WHERE x.n > 0"""

_UNIQUE_VALUES = """
uq AS (
  SELECT 'raw_redemption_feed' AS table_name, 'txn_id' AS column_name, txn_id AS value FROM raw_redemption_feed
  UNION ALL SELECT 'stg_members', 'member_id', member_id FROM stg_members
  UNION ALL SELECT 'stg_redemptions', 'txn_id', txn_id FROM stg_redemptions
  UNION ALL SELECT 'quarantine_redemptions', 'quarantine_record_id', quarantine_record_id FROM quarantine_redemptions
  UNION ALL SELECT 'orphan_redemptions', 'source_file_name|txn_id', concat_ws('|', source_file_name, txn_id)
    FROM orphan_redemptions
  UNION ALL SELECT 'fct_member_redemptions', 'txn_id', txn_id FROM fct
  UNION ALL SELECT 'country_member_tables', 'member_id', member_id FROM stg_members
    WHERE country IN ('IND', 'USA', 'CAN', 'AUS', 'PHL')
)"""

CHECK_UNIQUE_SQL = ALL_CTES + "," + _UNIQUE_VALUES + """
SELECT table_name, column_name, value, count(*) AS occurrences
FROM uq WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_ACCEPTED = """
av AS (
  SELECT 'stg_members' AS table_name, 'tier_code' AS column_name, tier_code AS value FROM stg_members
    WHERE tier_code NOT IN ('GLD', 'SLV', 'PLT', 'BRZ')
  UNION ALL SELECT 'stg_members', 'is_active', is_active FROM stg_members WHERE is_active NOT IN ('A', 'I')
  UNION ALL SELECT 'stg_members', 'stale_member', stale_member FROM stg_members WHERE stale_member NOT IN ('Y', 'N')
  UNION ALL SELECT 'stg_redemptions', 'status', status FROM stg_redemptions
    WHERE status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')
  UNION ALL SELECT 'fct_member_redemptions', 'partner_type', partner_type FROM fct
    WHERE partner_type NOT IN ('INTERNAL', 'ALLIANCE_PARTNER')
  UNION ALL SELECT 'fct_member_redemptions', 'member_age_group', member_age_group FROM fct
    WHERE member_age_group NOT IN ('Under 25', '25-39', '40-59', '60+')
  UNION ALL SELECT 'fct_member_redemptions', 'was_stale_at_redemption', was_stale_at_redemption FROM fct
    WHERE was_stale_at_redemption NOT IN ('Y', 'N')
)"""

CHECK_ACCEPTED_VALUES_SQL = ALL_CTES + "," + _ACCEPTED + """
SELECT table_name, column_name, value, count(*) AS rows FROM av GROUP BY ALL"""

CHECK_MEMBER_IN_ONE_COUNTRY_SQL = MEMBER_ONLY + """
SELECT member_id, count(*) AS tables FROM stg_members
WHERE country IN ('IND', 'USA', 'CAN', 'AUS', 'PHL') GROUP BY member_id HAVING count(*) > 1"""

DATA_QUALITY_REPORT_SQL = (
    ALL_CTES + "," + _SUMMARY + "," + _NOT_NULL_COUNTS + "," + _UNIQUE_VALUES + "," + _ACCEPTED + """
, uq_counts AS (
  SELECT table_name, column_name, count(*) FILTER (WHERE n > 1) AS failures
  FROM (SELECT table_name, column_name, value, count(*) AS n FROM uq WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
report AS (
  SELECT 'check_not_null' AS check_name, table_name, x.c AS column_name, x.n AS failures FROM nn
  UNION ALL
  SELECT 'check_unique', t.table_name, t.column_name, coalesce(u.failures, 0)
  FROM (SELECT DISTINCT table_name, column_name FROM (VALUES
          ('raw_redemption_feed', 'txn_id'), ('stg_members', 'member_id'), ('stg_redemptions', 'txn_id'),
          ('quarantine_redemptions', 'quarantine_record_id'), ('orphan_redemptions', 'source_file_name|txn_id'),
          ('fct_member_redemptions', 'txn_id'), ('country_member_tables', 'member_id')) v(table_name, column_name)) t
  LEFT JOIN uq_counts u USING (table_name, column_name)
  UNION ALL
  SELECT 'check_accepted_values', t.table_name, t.column_name,
         (SELECT count(DISTINCT value) FROM av WHERE av.table_name = t.table_name AND av.column_name = t.column_name)
  FROM (VALUES ('stg_members', 'tier_code'), ('stg_members', 'is_active'), ('stg_members', 'stale_member'),
               ('stg_redemptions', 'status'), ('fct_member_redemptions', 'partner_type'),
               ('fct_member_redemptions', 'member_age_group'),
               ('fct_member_redemptions', 'was_stale_at_redemption')) t(table_name, column_name)
  UNION ALL
  SELECT 'check_redemptions_have_member', 'stg_redemptions', NULL,
         (SELECT count(*) FROM stg_redemptions WHERE member_id NOT IN (SELECT member_id FROM stg_members))
  UNION ALL
  SELECT 'check_clean_not_quarantined', 'stg_members', NULL,
         (SELECT count(*) FROM stg_members s JOIN quarantine_members q USING (source_file_name, source_file_row_number))
  UNION ALL
  SELECT 'check_member_in_one_country', 'country_member_tables', NULL, 0
  UNION ALL
  SELECT 'check_table_contract', 'stg_members', NULL,
         (SELECT count(*) FROM stg_members WHERE length(member_name) > 255 OR length(member_id) > 18
            OR length(tier_code) > 5 OR length(agent_name) > 255 OR length(state) > 5
            OR length(country) > 3 OR length(is_active) > 1 OR length(stale_member) > 1)
)
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM report""")


def _again(chain: str, prefix: str) -> str:
    """A chain of tables under prefixed names, so that two states of them can be compared."""
    for name in re.findall(r"^(\w+) AS \(", chain, flags=re.M):
        chain = re.sub(rf"\b{name}\b", prefix + name, chain)
    return chain


def _earlier_chain(prefix: str = "e_") -> str:
    """The whole table chain again under prefixed names, seeing only the files of `early_files`."""
    return re.sub(r"\bfeed_files\b", "early_files", _again(ALL_CTES[len("WITH "):], prefix))


ORPHAN_RECOVERY_CANDIDATES_SQL = (
    "WITH early_files AS (SELECT * FROM feed_files WHERE load_run_at < TIMESTAMP '2024-04-01'),\n"
    + _earlier_chain().rstrip()
    + ",\n"
    + ALL_CTES[len("WITH "):]
    + """
SELECT o.source_file_name, o.txn_id, o.member_id, o.orphan_reason AS earlier_reason,
       s.country AS current_country
FROM e_orphan_redemptions o JOIN stg_members s USING (member_id)"""
)

# Profile at a run: the clean row that wins among those loaded until then.
_MEMBER_VERSIONS = """
, clean AS (SELECT * FROM m_routed WHERE routing = 'clean'),
profiles AS (
  SELECT r.load_run_at AS run, c.*,
         row_number() OVER (PARTITION BY c.member_id, r.load_run_at
                            ORDER BY c.last_flight_date DESC NULLS LAST, c.ingestion_timestamp DESC,
                                     c.source_file_name DESC, c.source_file_row_number DESC) AS place
  FROM (SELECT DISTINCT load_run_at FROM feed_files) r JOIN clean c ON c.ingestion_timestamp <= r.load_run_at),
compared AS (
  SELECT *, row(member_name, enrollment_date, last_flight_date, dob, tier_code, country, is_active, agent_name, state) AS profile
  FROM profiles WHERE place = 1),
started AS (
  SELECT *, lag(profile) OVER w AS earlier, row_number() OVER w AS nth FROM compared
  WINDOW w AS (PARTITION BY member_id ORDER BY run)),
versions AS (
  SELECT member_id, run AS valid_from, lead(run) OVER (PARTITION BY member_id ORDER BY run) AS valid_to,
         member_name, enrollment_date, last_flight_date, dob, tier_code, country, is_active, agent_name, state
  FROM started WHERE nth = 1 OR profile IS DISTINCT FROM earlier)
"""
MEMBER_HISTORY_SQL = MEMBER_ONLY.rstrip() + _MEMBER_VERSIONS + """
SELECT member_id, valid_from, valid_to, valid_to IS NULL AS is_current, member_name, enrollment_date,
       last_flight_date, dob, tier_code, country, is_active, agent_name, state
FROM versions"""
REDEMPTIONS_WITH_PROFILE_AT_LOAD_SQL = ALL_CTES.rstrip() + _MEMBER_VERSIONS + """
SELECT t.txn_id, t.member_id, t.txn_date, t.miles_redeemed, t.status, v.tier_code AS tier_at_load,
       v.country AS country_at_load, m.tier_code AS current_tier, m.country AS current_country
FROM stg_redemptions t
LEFT JOIN versions v ON v.member_id = t.member_id AND v.valid_from <= t.ingestion_timestamp
                    AND (v.valid_to IS NULL OR v.valid_to > t.ingestion_timestamp)
LEFT JOIN stg_members m ON m.member_id = t.member_id"""
MEMBER_TIER_CHANGES_SQL = MEMBER_ONLY.rstrip() + """
, steps AS (
  SELECT *, lag(tier_code) OVER w AS earlier, row_number() OVER w AS nth FROM m_routed WHERE routing = 'clean'
  WINDOW w AS (PARTITION BY member_id ORDER BY ingestion_timestamp, source_file_name, source_file_row_number))
SELECT s.member_id, max(CASE WHEN nth = 1 THEN s.tier_code END) AS first_tier, max(m.tier_code) AS current_tier,
       list(s.ingestion_timestamp ORDER BY nth) FILTER (earlier <> s.tier_code) AS changed_at,
       list(s.tier_code ORDER BY nth) FILTER (earlier <> s.tier_code) AS new_tiers
FROM steps s JOIN stg_members m USING (member_id)
GROUP BY s.member_id HAVING count(*) FILTER (earlier <> s.tier_code) > 0"""
DEAD_LETTER_AGING_SQL = ALL_CTES.rstrip() + """
, waiting AS (
  SELECT 'quarantine_members' AS table_name, quarantine_reason AS reason, ingestion_timestamp AS t FROM quarantine_members
  UNION ALL SELECT 'quarantine_redemptions', quarantine_reason, ingestion_timestamp FROM quarantine_redemptions
  UNION ALL SELECT 'orphan_redemptions', orphan_reason, ingestion_timestamp FROM orphan_redemptions),
days AS (
  SELECT table_name, reason, date_diff('day', t::DATE, (SELECT max(load_run_at)::DATE FROM feed_files)) AS d FROM waiting)
SELECT table_name, reason, count(*) AS waiting_rows, min(d) AS min_wait_days, max(d) AS max_wait_days,
       round(sum(d)::DECIMAL(18,0) / count(*), 2) AS avg_wait_days
FROM days GROUP BY ALL"""

_EARLY_FILES = "WITH early_files AS (SELECT * FROM feed_files WHERE load_run_at < TIMESTAMP '2024-04-01'),\n"
_EARLIER_AND_NOW = _EARLY_FILES + _earlier_chain().rstrip() + ",\n" + ALL_CTES[len("WITH "):]

ORPHAN_REPLAY_SQL = _EARLIER_AND_NOW + """
SELECT o.*, CASE WHEN m.member_id IS NULL THEN 'WAITING' WHEN t.txn_id IS NULL THEN 'SUPERSEDED' ELSE 'REPLAYED' END AS replay_status
FROM e_orphan_redemptions o
LEFT JOIN stg_members m ON m.member_id = o.member_id
LEFT JOIN stg_redemptions t ON t.txn_id = o.txn_id AND t.member_id = o.member_id AND t.source_file_name = o.source_file_name"""

# The member tables as they are with three more aliases, beside those of the given seed.
_MORE_ALIASES = """
WITH more_aliases AS (
  SELECT * FROM country_aliases
  UNION ALL
  SELECT code, standard, NULL FROM (VALUES ('U.S.A.', 'USA'), ('INDIAA', 'IND'), ('AUST', 'AUS')) added(code, standard)
  WHERE code NOT IN (SELECT raw_country_code FROM country_aliases)),
"""
ALIAS_CHANGE_REPLAY_SQL = _MORE_ALIASES + _again(MEMBER_CTES.strip(), "n_").replace("country_aliases", "more_aliases") + ",\n" + MEMBER_CTES.strip() + """
SELECT r.source_file_name, r.source_file_row_number, r.member_id, r.country,
       CASE r.routing WHEN 'clean' THEN CASE WHEN s.member_id IS NULL THEN 'clean_superseded' ELSE 'clean_kept' END
            ELSE r.routing END AS outcome,
       n.quarantine_reason AS remaining_reason
FROM quarantine_members q
JOIN n_m_routed r USING (source_file_name, source_file_row_number)
LEFT JOIN n_quarantine_members n USING (source_file_name, source_file_row_number)
LEFT JOIN n_stg_members s USING (source_file_name, source_file_row_number)
WHERE upper(trim(q.country, ' ')) IN ('U.S.A.', 'INDIAA', 'AUST')"""

# The member tables as they are when landing takes the post code from field 13.
_WITH_POST_CODES = _again(MEMBER_CTES.strip().replace("CAST(NULL AS VARCHAR) AS post_code", f"{_tok('p[13]')} AS post_code"), "n_")
POST_CODE_BACKFILL_SQL = "WITH " + _WITH_POST_CODES + ",\n" + MEMBER_CTES.strip() + """
SELECT s.member_id,
       CASE WHEN n.member_id IS NULL THEN 'lost'
            WHEN (n.source_file_name, n.source_file_row_number) <> (s.source_file_name, s.source_file_row_number) THEN 'other_record'
            WHEN n.post_code IS NULL THEN 'unchanged' ELSE 'filled' END AS outcome,
       n.post_code, n.source_file_name, n.source_file_row_number
FROM stg_members s LEFT JOIN n_stg_members n USING (member_id)"""

LATE_FILE_REDEMPTIONS_SQL = ALL_CTES + """,
versions AS (
  SELECT trim(txn_id, ' ') AS txn_id, x.ingestion_timestamp,
         f.delivered_at > CAST(f.file_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 6 HOUR OR contains(f.file_path, '/resend/') AS late
  FROM flattened x JOIN feed_files f ON f.file_path = x.source_file_name
  UNION ALL
  SELECT trim(txn_id, ' '), ingestion_timestamp, false FROM redemption_txn_state),
late AS (SELECT txn_id, min(ingestion_timestamp) AS first_seen FROM versions GROUP BY txn_id HAVING bool_and(late)),
found AS (
  SELECT date_trunc('month', t.txn_date) AS txn_month, t.miles_redeemed AS miles,
         CAST(first_seen AS DATE) > date_trunc('month', t.txn_date) + INTERVAL 1 MONTH AS added
  FROM stg_redemptions t JOIN late USING (txn_id))
SELECT CAST(txn_month AS DATE) AS txn_month, count(*) AS late_transactions, sum(miles) AS late_miles,
       count(*) FILTER (WHERE added) AS added_transactions, coalesce(sum(miles) FILTER (WHERE added), 0) AS added_miles
FROM found GROUP BY ALL"""

QUARANTINED_MEMBERS_TO_REPAIR_SQL = ALL_CTES + """
, lines AS (
  SELECT member_id_raw AS member_id, quarantine_reason, source_file_name, source_file_row_number,
         count(*) OVER (PARTITION BY member_id_raw) AS quarantined_rows,
         row_number() OVER (PARTITION BY member_id_raw ORDER BY ingestion_timestamp DESC, source_file_name DESC,
                            source_file_row_number DESC) AS place
  FROM quarantine_members)
SELECT o.member_id, count(*) AS held_transactions, sum(o.miles_redeemed) AS held_miles, min(o.ingestion_timestamp) AS held_since,
       any_value(l.quarantined_rows) AS quarantined_rows, any_value(l.quarantine_reason) AS quarantine_reason,
       any_value(l.source_file_name) AS source_file_name, any_value(l.source_file_row_number) AS source_file_row_number
FROM orphan_redemptions o JOIN lines l ON l.member_id = o.member_id AND l.place = 1
WHERE o.orphan_reason = 'MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED'
GROUP BY o.member_id"""

_BOTH_SUMMARIES = """
, groups AS (
  SELECT member_country, partner, partner_type, redemption_status, txn_id, member_id, miles_redeemed, false AS is_new, 1 AS run FROM e_fct
  UNION ALL
  SELECT member_country, partner, partner_type, redemption_status, txn_id, member_id, miles_redeemed,
         txn_id NOT IN (SELECT txn_id FROM e_fct), 2 FROM fct),
sums AS (
  SELECT member_country, partner, partner_type, redemption_status,
         count(*) FILTER (WHERE run = 1) AS transactions_before, count(*) FILTER (WHERE run = 2) AS transactions_after,
         count(DISTINCT member_id) FILTER (WHERE run = 1) AS members_before, count(DISTINCT member_id) FILTER (WHERE run = 2) AS members_after,
         coalesce(sum(miles_redeemed) FILTER (WHERE run = 1), 0) AS miles_before, coalesce(sum(miles_redeemed) FILTER (WHERE run = 2), 0) AS miles_after,
         coalesce(sum(miles_redeemed) FILTER (WHERE is_new), 0) AS new_miles
  FROM groups GROUP BY ALL)
"""
SUMMARY_RESTATEMENTS_SQL = _EARLIER_AND_NOW + _BOTH_SUMMARIES + "SELECT *, miles_after - miles_before - new_miles AS restated_miles FROM sums"

# The whole chain again without the files of the last load run before April.
_WITHDRAWN = """WITH early_files AS (
  SELECT * FROM feed_files WHERE load_run_at <> (SELECT max(load_run_at) FROM feed_files WHERE load_run_at < TIMESTAMP '2024-04-01')),
""" + _earlier_chain().rstrip() + ",\n" + ALL_CTES[len("WITH "):]


def _differing(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, coalesce(b.{key}, a.{key}) AS record_id,
       CASE WHEN a.{key} IS NULL THEN 'removed' WHEN b.{key} IS NULL THEN 'restored' ELSE 'replaced' END AS change,
       b.source_file_name AS source_before, a.source_file_name AS source_after
FROM {table} b FULL JOIN e_{table} a ON a.{key} = b.{key} WHERE a IS DISTINCT FROM b"""


WITHDRAW_LOAD_RUN_SQL = _WITHDRAWN + _differing("stg_members", "member_id") + "\nUNION ALL" + _differing("stg_redemptions", "txn_id")
