-- What llm.jobs.filter_interactions returns (DuckDB).
WITH judged AS (
  SELECT d.doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words, l.quality, l.toxic,
         (len(words) < 50)::INT + 2 * (100 * len(list_distinct(words)) < 65 * len(words))::INT
         + 4 * (100 * len(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * length(t))::INT
         + 8 * regexp_matches(t, '[#$%&*|]')::INT
         + 16 * (d.doc_id > min(d.doc_id) OVER (PARTITION BY coalesce(text, '')))::INT AS failed
  FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x, unnest([1, 2, 4, 8, 16]) AS bit),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE a.bit + b.bit + c.bit + d.bit + e.bit = 31 AND len(list_distinct([a.bit, b.bit, c.bit, d.bit, e.bit])) = 5
),
steps AS (
  SELECT filter_order, step, bits[step] AS bit, coalesce(list_sum(bits[:step - 1]), 0)::INT AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley
FROM (
SELECT part, filter_order, step,
       count(*) FILTER (failed & (bit | before) = 0) AS kept,
       count(*) FILTER (failed & bit > 0 AND failed & before = 0) AS removed,
       count(*) FILTER (failed & bit > 0 AND failed & before > 0) AS redundant,
       count(*) FILTER (failed = bit) AS unique_fails,
       count(*) FILTER (failed & bit > 0 AND failed & before = 0 AND quality = 1) AS good_lost,
       count(*) FILTER (failed & bit > 0 AND failed & before = 0 AND toxic = 1) AS toxic_lost
FROM judged, steps GROUP BY ALL
)
