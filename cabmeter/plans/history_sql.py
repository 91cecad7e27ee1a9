"""DuckDB reference SQL for the trip history and its reports, used by the tests."""

from __future__ import annotations


def _int(n: int) -> str:
    return f"CASE WHEN regexp_full_match(trim(p[{n}]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[{n}]) AS INTEGER) END"


def _amount(n: int) -> str:
    return f"TRY_CAST(trim(p[{n}]) AS DECIMAL(12,2))"


def _time(n: int) -> str:
    return f"timezone('UTC', try_strptime(trim(p[{n}]), '%Y-%m-%d %H:%M:%S'))"


HISTORY_CTE = f"""
s AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM trip_file_lines),
history AS (
  SELECT file_name, line_no, {_int(1)} AS vendor_id, {_time(2)} AS pickup_time, {_time(3)} AS dropoff_time,
    {_int(4)} AS passenger_count, {_amount(5)} AS trip_distance, {_int(6)} AS rate_code, p[7] AS store_and_fwd_flag,
    {_int(8)} AS pickup_id, {_int(9)} AS dropoff_id, {_int(10)} AS payment_type, {_amount(11)} AS fare_amount,
    {_amount(12)} AS extra, {_amount(13)} AS mta_tax, {_amount(14)} AS tip_amount, {_amount(15)} AS tolls_amount,
    {_amount(16)} AS improvement_surcharge, {_amount(17)} AS total_amount
  FROM s WHERE len(p) >= 17 AND {_time(2)} IS NOT NULL),
utc AS (SELECT *, timezone('UTC', pickup_time) AS t FROM history)"""

TRIP_HISTORY_LOAD_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

ROUTE_TRAVEL_TIMES_SQL = f"""WITH {HISTORY_CTE},
r AS (SELECT pickup_id, dropoff_id, epoch(dropoff_time)::BIGINT - epoch(pickup_time)::BIGINT AS s FROM history
      WHERE pickup_id < 264 AND dropoff_id < 264 AND pickup_id <> dropoff_id AND dropoff_time >= pickup_time),
o AS (SELECT *, row_number() OVER (PARTITION BY pickup_id, dropoff_id ORDER BY s) AS i,
             count(*) OVER (PARTITION BY pickup_id, dropoff_id) AS n FROM r)
SELECT pickup_id, dropoff_id, coalesce(any_value(a.zone), 'null') || ' - ' || coalesce(any_value(b.zone), 'null') AS route,
       count(*) AS trips, min(s) FILTER (WHERE 2 * i >= n) AS median_s, min(s) FILTER (WHERE 10 * i >= 9 * n) AS p90_s
FROM o LEFT JOIN zones a ON a.location_id = pickup_id LEFT JOIN zones b ON b.location_id = dropoff_id
GROUP BY pickup_id, dropoff_id"""

PICKUP_CALENDAR_SQL = f"""WITH {HISTORY_CTE},
days AS (SELECT isodow(t) AS weekday, count(DISTINCT t::DATE) AS days FROM utc GROUP BY ALL)
SELECT pickup_id, isodow(t)::INTEGER AS weekday, hour(t)::INTEGER AS hour, any_value(zone) AS zone, count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS revenue, count(*) / any_value(days) AS trips_per_day
FROM utc JOIN days ON days.weekday = isodow(t) LEFT JOIN zones ON location_id = pickup_id
WHERE pickup_id < 264 GROUP BY pickup_id, isodow(t), hour(t)"""

DAILY_ACCOUNTS_SQL = f"""WITH {HISTORY_CTE},
b AS (SELECT t::DATE AS day, payment_type, total_amount < 0 AS refund, coalesce(fare_amount, 0) AS f, coalesce(tip_amount, 0) AS i,
             coalesce(tolls_amount, 0) AS o, coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(improvement_surcharge, 0) AS c,
             coalesce(total_amount, 0) AS a FROM utc),
scopes AS (SELECT 'payment' AS scope, * FROM b UNION ALL SELECT 'day', * REPLACE (NULL AS payment_type) FROM b
           UNION ALL SELECT 'all', * REPLACE (NULL AS payment_type, NULL AS day) FROM b)
SELECT scope, day, payment_type, count(*) AS trips, count(*) FILTER (WHERE refund) AS refunds, sum(f)::DECIMAL(22,2) AS fares,
       sum(i)::DECIMAL(22,2) AS tips, sum(o)::DECIMAL(22,2) AS tolls, sum(c)::DECIMAL(22,2) AS charges,
       sum(a)::DECIMAL(22,2) AS total, sum(a - f - i - o - c)::DECIMAL(22,2) AS unexplained
FROM scopes GROUP BY scope, day, payment_type"""

TAXI_BALANCE_SQL = f"""WITH {HISTORY_CTE},
ends AS (SELECT pickup_id AS location_id, pickup_time AS tm, 1 AS dep, 0 AS arr FROM history
         UNION ALL SELECT dropoff_id, dropoff_time, 0, 1 FROM history),
h AS (SELECT location_id, to_timestamp(epoch(tm)::BIGINT // 3600 * 3600) AS hour_start, sum(dep)::BIGINT AS departures,
             sum(arr)::BIGINT AS arrivals FROM ends WHERE location_id < 264 AND tm IS NOT NULL GROUP BY ALL)
SELECT h.location_id, hour_start, zone, departures, arrivals,
       (sum(arrivals - departures) OVER (PARTITION BY h.location_id ORDER BY hour_start))::BIGINT AS balance
FROM h LEFT JOIN zones z ON z.location_id = h.location_id"""

ORACLES = {
    "trip_history_load": TRIP_HISTORY_LOAD_SQL,
    "route_travel_times": ROUTE_TRAVEL_TIMES_SQL,
    "pickup_calendar": PICKUP_CALENDAR_SQL,
    "daily_accounts": DAILY_ACCOUNTS_SQL,
    "taxi_balance": TAXI_BALANCE_SQL,
}

# The plain forecast of the last seven dates: a zone's mean trips in each hour over all earlier dates.
PLAIN_FORECAST_SQL = f"""WITH {HISTORY_CTE},
t AS (SELECT pickup_id, t::DATE AS day, hour(t)::INTEGER AS hour FROM utc WHERE pickup_id < 264),
tested AS (SELECT DISTINCT day FROM t ORDER BY day DESC LIMIT 7),
past AS (SELECT * FROM t WHERE day < (SELECT min(day) FROM tested)),
slots AS (SELECT pickup_id, day, h.hour::INTEGER AS hour FROM (SELECT DISTINCT pickup_id FROM past), tested, range(24) h(hour)),
usual AS (SELECT pickup_id, hour, count(*) / (SELECT count(DISTINCT day) FROM past) AS forecast FROM past GROUP BY ALL),
real AS (SELECT pickup_id, day, hour, count(*) AS trips FROM t GROUP BY ALL)
SELECT pickup_id, day, hour, coalesce(trips, 0) AS trips, coalesce(forecast, 0) AS forecast
FROM slots LEFT JOIN real USING (pickup_id, day, hour) LEFT JOIN usual USING (pickup_id, hour)"""
