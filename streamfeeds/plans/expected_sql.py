"""The jobs' results stated in DuckDB SQL, over the tables as views of their names.

The tests run these with DuckDB and compare the multisets of rows with the
Spark jobs of the same name. The two share no parser: Spark decodes the
messages with its JSON and base64 readers, DuckDB with its own.
"""

# Lines holding 'a' and, separately, 'b'.
LINE_SUBSTRING_COUNTS = """
SELECT count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b
FROM app_log_lines
"""

# Lines mentioning a customer risk at any level.
RISK_LINE_COUNT = """
SELECT count(*) FILTER (WHERE contains(value, 'Risk for customer')) AS risk_lines
FROM app_log_lines
"""

RISK_LINES = """
SELECT value FROM app_log_lines WHERE contains(value, 'Risk for customer')
"""

# Document lines (split at line feeds) holding 'a' and, separately, 'b'.
DOCUMENT_LINE_COUNTS = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM lines
"""

# The JSON fragment of each INFO risk line.
LOG_RISK_JSON_TEXT = """
SELECT CASE WHEN strpos(value, '{') > 0 THEN '{' || split_part(value, '{', 2) END AS json
FROM app_log_lines
WHERE contains(value, 'INFO: Risk for customer: ')
"""

# Typed risk records of INFO risk lines. The fragment is cut at its first '}'
# because the JSON reader ignores text after a complete object; the risk
# fields hold no braces.
LOG_RISK_EXTRACT = """
WITH frag AS (
  SELECT split_part(value, '{', 2) AS body
  FROM app_log_lines
  WHERE contains(value, 'INFO: Risk for customer: ')
),
obj AS (
  SELECT CASE WHEN strpos(body, '}') > 0 AND json_valid('{' || split_part(body, '}', 1) || '}')
              THEN '{' || split_part(body, '}', 1) || '}' END AS s
  FROM frag
)
SELECT json_extract_string(s, '$.customer') AS customer,
       CASE WHEN json_type(s, '$.score') = 'DOUBLE'
            THEN CAST(CAST(json_extract(s, '$.score') AS DOUBLE) AS VARCHAR)
            ELSE json_extract_string(s, '$.score') END AS score,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(s, '$.riskDate'),
                                      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T| |$)', 1), '') AS DATE) AS riskDate
FROM obj
"""

# Risk messages decoded into customer, score and riskDate, one row per message.
RISK_TOPIC_EVENTS_DATED = """
WITH m AS (SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                       THEN decode(value) END AS s
           FROM risk_topic)
SELECT json_extract_string(s, '$.customer') AS customer,
       CASE WHEN json_type(s, '$.score') = 'DOUBLE'
            THEN CAST(CAST(json_extract(s, '$.score') AS DOUBLE) AS VARCHAR)
            ELSE json_extract_string(s, '$.score') END AS score,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(s, '$.riskDate'),
                                      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T| |$)', 1), '') AS DATE) AS riskDate
FROM m
"""

RISK_TOPIC_EVENTS = "SELECT customer, score FROM (" + RISK_TOPIC_EVENTS_DATED + ")"

RISK_EVENTS_BY_SQL = RISK_TOPIC_EVENTS

RISK_MESSAGE_TEXT = "SELECT decode(value) AS value FROM risk_topic"

_ENVELOPES = """
WITH e AS (SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                       THEN decode(value) END AS s
           FROM change_topic)
"""

# Declared envelope fields and the number of sorted-set entries.
CHANGE_ENVELOPES = _ENVELOPES + """
SELECT json_extract_string(s, '$.key') AS key,
       json_extract_string(s, '$.value') AS value,
       json_extract_string(s, '$.expiredType') AS expiredType,
       json_extract_string(s, '$.expiredValue') AS expiredValue,
       json_extract_string(s, '$.existType') AS existType,
       json_extract_string(s, '$.ch') AS ch,
       CASE json_type(s, '$.incr') WHEN 'BOOLEAN' THEN CAST(json_extract_string(s, '$.incr') AS BOOLEAN) END AS incr,
       CASE WHEN json_type(s, '$.zSetEntries') = 'ARRAY'
            THEN CAST(json_array_length(s, '$.zSetEntries') AS INTEGER) END AS n_entries
FROM e
"""

# Set key and the still-encoded first member.
CHANGE_FIRST_ELEMENTS = _ENVELOPES + """
SELECT json_extract_string(s, '$.key') AS key,
       json_extract_string(s, '$.zSetEntries[0].element') AS customer
FROM e
"""

# Set key and the first member decoded from strict padded base64.
CHANGE_FEED_DECODE = _ENVELOPES + """,
f AS (SELECT json_extract_string(s, '$.key') AS key,
             json_extract_string(s, '$.zSetEntries[0].element') AS el
      FROM e)
SELECT key,
       CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
            THEN decode(from_base64(el)) END AS customer
FROM f
"""

CHANGE_PAYLOAD_PUBLISH = "SELECT customer AS value FROM (" + CHANGE_FEED_DECODE + ")"

# birthDay and email of each decoded member.
CUSTOMER_RECORDS = """
WITH d AS (""" + CHANGE_FEED_DECODE + """),
c AS (SELECT CASE WHEN json_valid(customer) AND json_type(customer) = 'OBJECT' THEN customer END AS c FROM d)
SELECT json_extract_string(c, '$.birthDay') AS birthDay,
       json_extract_string(c, '$.email') AS email
FROM c
"""

# Email and the text of birthDay before its first '-'.
CUSTOMER_BIRTH_YEARS = """
WITH r AS (""" + CUSTOMER_RECORDS + """)
SELECT email, split_part(birthDay, '-', 1) AS birthYear
FROM r
WHERE birthDay IS NOT NULL AND email IS NOT NULL
"""

# Every risk event paired with every birth-year record of its email.
RISK_BIRTH_YEAR_JOIN = """
WITH l AS (""" + RISK_TOPIC_EVENTS + """),
r AS (""" + CUSTOMER_BIRTH_YEARS + """)
SELECT l.customer, l.score, r.email, r.birthYear
FROM l JOIN r ON l.customer = r.email
"""

# Risk records of log lines paired with birth years by email.
LOG_RISK_BIRTH_YEARS = """
WITH l AS (""" + LOG_RISK_EXTRACT + """),
r AS (""" + CUSTOMER_BIRTH_YEARS + """)
SELECT l.customer, l.score, r.email, r.birthYear
FROM l JOIN r ON l.customer = r.email
"""

# Keyed messages of the enriched risk events; null members are left out.
CUSTOMER_RISK_PUBLISH = """
WITH j AS (""" + RISK_BIRTH_YEAR_JOIN + """)
SELECT customer AS key,
       '{' || concat_ws(',',
           '"customer":' || to_json(customer),
           '"score":' || to_json(score),
           '"email":' || to_json(email),
           '"birthYear":' || to_json(birthYear)) || '}' AS value
FROM j
"""

LOG_STREAM_RAW = "SELECT value FROM app_log_lines"
