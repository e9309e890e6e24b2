WITH legs AS (
  SELECT *, cancelled = 1 OR diverted = 1 AS broken FROM flights
  WHERE cancelled IS NOT NULL AND diverted IS NOT NULL AND year * 12 + month BETWEEN 2007 * 12 + 6 AND 2008 * 12 + 5),
pairs AS (
  SELECT f.dest AS hub, f.broken OR s.broken AS broken,
         (s.crs_dep_time // 100) * 60 + s.crs_dep_time % 100 + s.dep_delay
           <= (f.crs_arr_time // 100) * 60 + f.crs_arr_time % 100 + f.arr_delay AS missed
  FROM legs f JOIN legs s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.crs_dep_time > f.crs_arr_time
  WHERE f.origin = 'ORD' AND f.dest <> 'JFK' AND f.crs_arr_time > f.crs_dep_time AND s.dest = 'JFK' AND s.origin <> 'ORD')
SELECT hub, count(*) AS n_planned, count(*) FILTER (broken) AS n_broken,
       count(*) FILTER (NOT broken AND missed) AS n_missed,
       count(*) FILTER (broken OR missed) / count(*) AS failed_share
FROM pairs
WHERE broken OR missed IS NOT NULL
GROUP BY hub
