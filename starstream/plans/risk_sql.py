"""Reference SQL (DuckDB dialect) stating what the risk queries return."""

_B64 = "'^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$'"

SCORES = """(
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN TRY(json_type(value)) = 'OBJECT' THEN json_extract_string(value, '$.customer') END AS customer,
         CASE WHEN TRY(json_type(value)) = 'OBJECT' THEN TRY_CAST(json_extract(value, '$.score') AS FLOAT) END
           AS score,
         CASE WHEN TRY(json_type(value)) = 'OBJECT'
              THEN TRY_CAST(json_extract_string(value, '$.riskDate') AS DATE) END AS riskDate
  FROM score_feed)"""

_ELEMENT = ("CASE WHEN TRY(json_type(value)) = 'OBJECT' "
            "THEN json_extract_string(value, '$.zSetEntries[0].element') END")

_DECODED = (f"CASE WHEN regexp_matches({_ELEMENT}, {_B64}) "
            f"THEN TRY(decode(from_base64({_ELEMENT}))) END")

CUSTOMERS = f"""(
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN TRY(json_type(t)) = 'OBJECT' THEN json_extract_string(t, '$.customerName') END AS customerName,
         CASE WHEN TRY(json_type(t)) = 'OBJECT' THEN json_extract_string(t, '$.email') END AS email,
         CASE WHEN TRY(json_type(t)) = 'OBJECT' THEN json_extract_string(t, '$.phone') END AS phone,
         CASE WHEN TRY(json_type(t)) = 'OBJECT'
              THEN TRY_CAST(json_extract_string(t, '$.birthDay') AS DATE) END AS birthDay
  FROM (SELECT *, {_DECODED} AS t FROM profile_feed))"""

BIRTH_YEARS = f"""(
  SELECT *, lpad(CAST(year(birthDay) AS VARCHAR), 4, '0') AS birthYear FROM {CUSTOMERS} c
  WHERE email IS NOT NULL AND birthDay IS NOT NULL)"""

RISK_SCORES_SQL = f'SELECT "partition", "offset", customer, score FROM {SCORES} s'

CUSTOMER_CHANGE_DECODE_SQL = (f'SELECT "partition", "offset", customerName, email, phone, birthDay '
                              f'FROM {CUSTOMERS} c')

CUSTOMER_BIRTH_YEARS_SQL = f"SELECT email, birthYear FROM {BIRTH_YEARS} b"

RISK_JOIN_SQL = f"""
SELECT s.customer, s.score, b.email, b.birthYear
FROM {SCORES} s JOIN {BIRTH_YEARS} b ON s.customer = b.email
"""

RISK_JOIN_BOUNDED_SQL = f"""
SELECT s.customer, s.score, b.email, b.birthYear
FROM {SCORES} s JOIN {BIRTH_YEARS} b ON s.customer = b.email
 AND s."timestamp" BETWEEN b."timestamp" - INTERVAL 24 HOUR AND b."timestamp" + INTERVAL 24 HOUR
"""

RISK_TOPIC_COUNTS_SQL = """
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE TRY(json_type(value)) = 'OBJECT') AS parsed,
       count(DISTINCT "partition") AS partitions
FROM (SELECT topic, "partition", value FROM profile_feed UNION ALL
      SELECT topic, "partition", value FROM score_feed)
GROUP BY topic
"""

LATEST_CUSTOMER_RISK_SQL = f"""
WITH c AS (SELECT email, arg_max(birthYear, row("timestamp", "partition", "offset")) AS birthYear
           FROM {BIRTH_YEARS} b GROUP BY email),
s AS (SELECT customer, arg_max(row(score, riskDate), row("timestamp", "partition", "offset")) AS m,
             count(*) AS scores
      FROM {SCORES} x WHERE customer IS NOT NULL AND score IS NOT NULL GROUP BY customer)
SELECT c.email, c.birthYear, struct_extract(s.m, 1) AS score, struct_extract(s.m, 2) AS riskDate, s.scores
FROM c JOIN s ON s.customer = c.email
"""

RISK_BY_BIRTH_YEAR_SQL = f"""
SELECT birthYear, count(*) AS customers, avg(score::DOUBLE) AS average_score, min(score) AS lowest_score,
       max(score) AS highest_score
FROM ({LATEST_CUSTOMER_RISK_SQL}) l GROUP BY birthYear
"""

CUSTOMER_FEED_REJECTS_SQL = f"""
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
    CASE WHEN TRY(json_type(value)) IS DISTINCT FROM 'OBJECT'
              OR TRY(json_type(value, '$.zSetEntries')) IS DISTINCT FROM 'ARRAY' THEN 'bad_envelope'
         WHEN json_array_length(value, '$.zSetEntries') = 0 THEN 'no_entries'
         WHEN e IS NULL OR NOT regexp_matches(e, {_B64}) OR t IS NULL THEN 'bad_base64'
         WHEN TRY(json_type(t)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN NOT (json_exists(t, '$.customerName') OR json_exists(t, '$.email')
                   OR json_exists(t, '$.phone') OR json_exists(t, '$.birthDay')) THEN 'not_customer'
         WHEN json_extract_string(t, '$.email') IS NULL
              OR TRY_CAST(json_extract_string(t, '$.birthDay') AS DATE) IS NULL THEN 'incomplete'
    END AS reason
  FROM (SELECT *, {_ELEMENT} AS e, {_DECODED} AS t FROM profile_feed))
WHERE reason IS NOT NULL
"""
