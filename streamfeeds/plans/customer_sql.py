"""The tables about customers stated in DuckDB SQL, over the stored topics as views; for tests."""

# Risk events with their messages' place; scored_at needs a date, a time and a zone.
_EVENTS = """
sent AS (SELECT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS ts,
                CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS s
         FROM risk_topic),
events AS (
  SELECT topic, partition, "offset", ts, json_extract_string(s, '$.customer') AS customer,
         CASE WHEN json_type(s, '$.score') = 'DOUBLE' THEN CAST(CAST(json_extract(s, '$.score') AS DOUBLE) AS VARCHAR)
              ELSE json_extract_string(s, '$.score') END AS score,
         CASE WHEN regexp_full_match(json_extract_string(s, '$.riskDate'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})')
              THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(s, '$.riskDate') AS TIMESTAMPTZ))) END AS scored_at
  FROM sent)
"""

# Customer records with their messages' place.
_RECORDS = """
envelopes AS (
  SELECT partition, "offset", make_timestamp(epoch_us(timestamp)) AS ts,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.zSetEntries[0].element') END AS el
  FROM change_topic),
members AS (
  SELECT partition, "offset", ts, CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                                       THEN decode(from_base64(el)) END AS m
  FROM envelopes),
records AS (
  SELECT partition, "offset", ts, json_extract_string(c, '$.email') AS email,
         json_extract_string(c, '$.customerName') AS customerName, json_extract_string(c, '$.phone') AS phone,
         json_extract_string(c, '$.birthDay') AS birthDay
  FROM (SELECT *, CASE WHEN json_valid(m) AND json_type(m) = 'OBJECT' THEN m END AS c FROM members)),
profiles AS (SELECT *, split_part(birthDay, '-', 1) AS birthYear FROM records WHERE email IS NOT NULL AND birthDay IS NOT NULL)
"""

CUSTOMER_CURRENT_RISK = "WITH " + _EVENTS + "," + _RECORDS + """
SELECT e.customer, e.score, e.scored_at, p.birthYear
FROM (SELECT * FROM events WHERE customer IS NOT NULL AND score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer
                                 ORDER BY scored_at DESC NULLS LAST, ts DESC, partition DESC, "offset" DESC) = 1) e
JOIN (SELECT * FROM profiles
      QUALIFY row_number() OVER (PARTITION BY email ORDER BY ts DESC, partition DESC, "offset" DESC) = 1) p
  ON e.customer = p.email
"""

CUSTOMER_PROFILE_HISTORY = "WITH " + _RECORDS + """,
writes AS (SELECT *, {'a': customerName, 'b': phone, 'c': birthDay} AS profile FROM records WHERE email IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY email, ts ORDER BY partition DESC, "offset" DESC) = 1),
starts AS (SELECT * FROM writes
           WINDOW w AS (PARTITION BY email ORDER BY ts)
           QUALIFY row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w)
SELECT email, ts AS valid_from, lead(ts) OVER (PARTITION BY email ORDER BY ts) AS valid_to, customerName, phone, birthDay
FROM starts
"""

# Every profile not later than the event, of which the latest counts.
RISK_BIRTH_YEAR_AS_OF = "WITH " + _EVENTS + "," + _RECORDS + """
SELECT e.topic, e.partition, e."offset", e.customer, e.score, e.scored_at, p.birthYear, p.ts AS profile_at
FROM events e LEFT JOIN profiles p ON e.customer = p.email AND p.ts <= e.scored_at
WHERE e.customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.topic, e.partition, e."offset"
                           ORDER BY p.ts DESC NULLS LAST, p.partition DESC, p."offset" DESC) = 1
"""

RISK_EVENTS_UNMATCHED = "WITH " + _EVENTS + "," + _RECORDS + """
SELECT topic, partition, "offset", customer, score,
       CASE WHEN customer IS NULL THEN 'no customer'
            WHEN customer IN (SELECT email FROM records WHERE email IS NOT NULL) THEN 'no birth day'
            WHEN lower(trim(customer, ' ')) IN (SELECT lower(trim(email, ' ')) FROM profiles) THEN 'other spelling'
            ELSE 'no profile' END AS reason
FROM events
WHERE customer IS NULL OR customer NOT IN (SELECT email FROM profiles)
"""
