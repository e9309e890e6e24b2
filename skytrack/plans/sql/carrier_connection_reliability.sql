-- Per pair of carriers: same-day ORD -> X -> JFK connections and how many stay under 30 minutes of total delay.
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled <> 1 AND diverted <> 1 AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
f AS (SELECT * FROM legs WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM legs WHERE dest = 'JFK' AND origin <> 'ORD'),
pairs AS (
  SELECT f.carrier AS first_carrier, s.carrier AS second_carrier, f.arr_delay + s.arr_delay AS total_delay
  FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time)
SELECT first_carrier, second_carrier, count(*) AS n_pairs,
       count(*) FILTER (WHERE total_delay < 30) AS n_reliable,
       count(*) FILTER (WHERE total_delay < 30) / count(*) AS reliable_share
FROM pairs
WHERE total_delay IS NOT NULL AND first_carrier IS NOT NULL AND second_carrier IS NOT NULL
GROUP BY ALL
