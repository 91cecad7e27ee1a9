"""DuckDB reference SQL for the jobs whose result plain SQL can state exactly.

Each constant computes one job's result over the record tables registered as
views under their own names. They are slow, single-node restatements used only
to test the Spark jobs; the shared fragments below restate the record parse.
"""

from __future__ import annotations

# Distinct trip records and their typed trip fields (trip fields exclude the
# trailing ingest stamp; lists are 1-based in DuckDB).
_INT = "regexp_full_match(trim({x}), '[+-]?[0-9]+')"
TRIPS_CTE = f"""
rec AS (SELECT DISTINCT topic_partition, topic_offset, record_key, value, record_ts FROM trip_records),
split_rec AS (SELECT *, string_split(value, ',') AS parts FROM rec),
trips AS (
  SELECT topic_partition, topic_offset,
    CASE WHEN len(parts) > 8 AND {_INT.format(x='parts[8]')} THEN TRY_CAST(trim(parts[8]) AS INTEGER) END AS pickup_id,
    CASE WHEN len(parts) > 9 AND {_INT.format(x='parts[9]')} THEN TRY_CAST(trim(parts[9]) AS INTEGER) END AS dropoff_id,
    CASE WHEN len(parts) > 17 THEN TRY_CAST(trim(parts[17]) AS DECIMAL(12,2)) END AS total_amount,
    CASE WHEN {_INT.format(x='parts[len(parts)]')} THEN TRY_CAST(trim(parts[len(parts)]) AS BIGINT) END AS produced_ms,
    record_ts AS event_time
  FROM split_rec)"""

VALID_CTE = TRIPS_CTE + """,
valid AS (SELECT * FROM trips WHERE pickup_id < 264 AND dropoff_id < 264 AND pickup_id <> dropoff_id),
counts AS (SELECT pickup_id, dropoff_id, count(*) AS trips FROM valid GROUP BY ALL),
top3 AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_id, dropoff_id) AS INTEGER) AS rank, *
         FROM counts QUALIFY rank <= 3),
labelled AS (
  SELECT t.*, pz.zone AS pickup_zone, dz.zone AS dropoff_zone,
         coalesce(pz.zone, 'null') || ' - ' || coalesce(dz.zone, 'null') AS route
  FROM top3 t LEFT JOIN zones pz ON pz.location_id = t.pickup_id LEFT JOIN zones dz ON dz.location_id = t.dropoff_id)"""

TRIP_PARSE_SQL = f"WITH {TRIPS_CTE} SELECT * FROM trips"

REDELIVERY_DEDUP_SQL = """
SELECT topic_partition, topic_offset, any_value(record_key) AS record_key, any_value(value) AS value,
       any_value(record_ts) AS record_ts, count(*) AS delivered
FROM trip_records GROUP BY topic_partition, topic_offset"""

KNOWN_PICKUPS_SQL = f"WITH {TRIPS_CTE} SELECT * FROM trips WHERE pickup_id < 264"

VALID_ROUTES_SQL = f"WITH {VALID_CTE} SELECT * FROM valid"

ROUTE_COUNTS_SQL = f"WITH {VALID_CTE} SELECT * FROM counts"

TOP_ROUTES_SQL = f"WITH {VALID_CTE} SELECT rank, pickup_id, dropoff_id, trips FROM top3"

ROUTE_LABELS_SQL = f"""WITH {VALID_CTE}
SELECT c.*, pz.zone AS pickup_zone, dz.zone AS dropoff_zone,
       coalesce(pz.zone, 'null') || ' - ' || coalesce(dz.zone, 'null') AS route
FROM counts c LEFT JOIN zones pz ON pz.location_id = c.pickup_id LEFT JOIN zones dz ON dz.location_id = c.dropoff_id"""

TOP_ROUTES_REPORT_SQL = f"""WITH {VALID_CTE},
wide AS (
  SELECT max(route) FILTER (WHERE rank = 1) AS mostFreqDriven1, max(trips::VARCHAR) FILTER (WHERE rank = 1) AS mostFreqDriven1Freq,
         max(route) FILTER (WHERE rank = 2) AS mostFreqDriven2, max(trips::VARCHAR) FILTER (WHERE rank = 2) AS mostFreqDriven2Freq,
         max(route) FILTER (WHERE rank = 3) AS mostFreqDriven3, max(trips::VARCHAR) FILTER (WHERE rank = 3) AS mostFreqDriven3Freq,
         count(*) AS filled
  FROM labelled)
SELECT mostFreqDriven1, mostFreqDriven1Freq, mostFreqDriven2, mostFreqDriven2Freq, mostFreqDriven3, mostFreqDriven3Freq,
       json_object('mostFreqDriven1', mostFreqDriven1, 'mostFreqDriven1Freq', mostFreqDriven1Freq,
                   'mostFreqDriven2', mostFreqDriven2, 'mostFreqDriven2Freq', mostFreqDriven2Freq,
                   'mostFreqDriven3', mostFreqDriven3, 'mostFreqDriven3Freq', mostFreqDriven3Freq)::VARCHAR AS payload
FROM wide WHERE filled = 3"""

_SLOT = "coalesce(max(pickup_id::VARCHAR || ',' || dropoff_id::VARCHAR || ',' || trips::VARCHAR) FILTER (WHERE rank = {r}), ',0') || ';'"
LEADERBOARD_PACK_SQL = f"""WITH {VALID_CTE}
SELECT {_SLOT.format(r=1)} || {_SLOT.format(r=2)} || {_SLOT.format(r=3)} AS board FROM top3"""

TOP_ROUTES_PER_HOUR_SQL = f"""WITH {TRIPS_CTE},
valid AS (SELECT * FROM trips WHERE pickup_id < 264 AND dropoff_id < 264 AND pickup_id <> dropoff_id),
hourly AS (SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, pickup_id, dropoff_id, count(*) AS trips
           FROM valid GROUP BY ALL),
top3 AS (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY trips DESC, pickup_id, dropoff_id) AS INTEGER) AS rank,
                pickup_id, dropoff_id, trips FROM hourly QUALIFY rank <= 3),
boards AS (SELECT hour_start, {_SLOT.format(r=1)} || {_SLOT.format(r=2)} || {_SLOT.format(r=3)} AS board FROM top3 GROUP BY hour_start)
SELECT t.hour_start, t.rank, t.pickup_id, t.dropoff_id, t.trips,
       coalesce(pz.zone, 'null') || ' - ' || coalesce(dz.zone, 'null') AS route, b.board
FROM top3 t JOIN boards b USING (hour_start)
LEFT JOIN zones pz ON pz.location_id = t.pickup_id LEFT JOIN zones dz ON dz.location_id = t.dropoff_id"""

# Hopping windows: a record at second s lies in the windows starting at s-9 .. s.
WINDOW_TRIPS_CTE = TRIPS_CTE + """,
win AS (SELECT t.*, epoch_us(event_time) // 1000000 - r.i AS ws FROM trips t, range(10) r(i))"""

THROUGHPUT_WINDOWS_SQL = f"""WITH {WINDOW_TRIPS_CTE}
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS records FROM win GROUP BY ws"""

TURNOVER_WINDOWS_SQL = f"""WITH {WINDOW_TRIPS_CTE}
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS turnover FROM win GROUP BY ws"""

PICKUP_DEMAND_WINDOWS_SQL = f"""WITH {WINDOW_TRIPS_CTE}
SELECT pickup_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS trips
FROM win WHERE pickup_id < 264 GROUP BY pickup_id, ws"""

PICKUP_DEMAND_REPORT_SQL = f"""WITH {WINDOW_TRIPS_CTE}
SELECT pickup_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS trips,
       pickup_id::VARCHAR AS record_key, count(*)::VARCHAR AS value
FROM win WHERE pickup_id < 264 GROUP BY pickup_id, ws"""

BUSIEST_PICKUP_ZONES_PER_WINDOW_SQL = f"""WITH {WINDOW_TRIPS_CTE},
d AS (SELECT pickup_id, ws, count(*) AS trips FROM win WHERE pickup_id < 264 GROUP BY pickup_id, ws)
SELECT to_timestamp(ws) AS window_start,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY trips DESC, pickup_id) AS INTEGER) AS rank, pickup_id, trips
FROM d QUALIFY rank <= 3"""

PICKUP_DEMAND_PEAKS_SQL = f"""WITH {WINDOW_TRIPS_CTE},
d AS (SELECT pickup_id, ws, count(*) AS trips FROM win WHERE pickup_id < 264 GROUP BY pickup_id, ws),
p AS (SELECT pickup_id, max(trips) AS peak_trips, count(*) AS windows, CAST(sum(trips) / 10 AS BIGINT) AS total_pickups
      FROM d GROUP BY pickup_id),
f AS (SELECT d.pickup_id, to_timestamp(min(d.ws)) AS peak_window_start FROM d JOIN p USING (pickup_id)
      WHERE d.trips = p.peak_trips GROUP BY d.pickup_id)
SELECT p.pickup_id, z.zone, p.peak_trips, f.peak_window_start, p.windows, p.total_pickups
FROM p JOIN f USING (pickup_id) LEFT JOIN zones z ON z.location_id = p.pickup_id"""

HIGH_DEMAND_PERIODS_SQL = f"""WITH {WINDOW_TRIPS_CTE},
d AS (SELECT pickup_id, ws, count(*) AS trips FROM win WHERE pickup_id < 264 GROUP BY pickup_id, ws HAVING count(*) >= 3),
apart AS (SELECT *, coalesce(ws > lag(ws) OVER (PARTITION BY pickup_id ORDER BY ws) + 10, true)::INTEGER AS new FROM d),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY pickup_id ORDER BY ws) AS period FROM apart),
periods AS (SELECT pickup_id, min(ws) AS a, max(ws) + 10 AS b, max(trips) AS peak_trips FROM numbered GROUP BY pickup_id, period)
SELECT p.pickup_id, to_timestamp(a) AS period_start, to_timestamp(b) AS period_end, any_value(zone) AS zone,
       any_value(peak_trips) AS peak_trips, count(*) AS pickups
FROM periods p JOIN trips t ON t.pickup_id = p.pickup_id AND epoch_us(event_time) >= a * 1000000 AND epoch_us(event_time) < b * 1000000
LEFT JOIN zones ON location_id = p.pickup_id GROUP BY p.pickup_id, a, b"""

# Running window values at 500 ms commits (a record's commit is the next
# multiple of 500 ms after its time; all records of a commit share one second).
UPDATES_CTE = TRIPS_CTE + """,
commits AS (SELECT (epoch_us(event_time) // 1000 // 500 + 1) * 500 AS emit_ms, epoch_us(event_time) // 1000000 AS sec,
                   total_amount FROM trips),
per_commit AS (SELECT emit_ms, sec - r.i AS ws, count(*) AS n, sum(total_amount) AS s
               FROM commits, range(10) r(i) GROUP BY ALL),
updates AS (SELECT emit_ms, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
                   CAST(sum(n) OVER (PARTITION BY ws ORDER BY emit_ms) AS BIGINT) AS records,
                   CAST(coalesce(sum(s) OVER (PARTITION BY ws ORDER BY emit_ms), 0) AS DECIMAL(22,2)) AS turnover_sum
            FROM per_commit),
gauged AS (SELECT *, greatest(0, max(records) OVER (ORDER BY emit_ms, window_start ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)) AS throughput,
                  CAST(greatest(0, max(turnover_sum) OVER (ORDER BY emit_ms, window_start ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)) AS DECIMAL(22,2)) AS turnover
           FROM updates)"""

WINDOW_UPDATES_SQL = f"WITH {UPDATES_CTE} SELECT emit_ms, window_start, window_end, records FROM updates"

THROUGHPUT_GAUGE_SQL = f"WITH {UPDATES_CTE} SELECT emit_ms, window_start, window_end, records, throughput FROM gauged"

TURNOVER_GAUGE_SQL = f"WITH {UPDATES_CTE} SELECT emit_ms, window_start, window_end, turnover_sum, turnover FROM gauged"

# Last row per 2 s tick, then every tick from the first to the last, gaps repeating.
_TICKS = """,
last_in_tick AS (SELECT (emit_ms // 2000 + 1) * 2000 AS tick, {v} AS v FROM gauged
                 QUALIFY row_number() OVER (PARTITION BY (emit_ms // 2000 + 1) * 2000 ORDER BY emit_ms DESC, window_start DESC) = 1),
all_ticks AS (SELECT range AS tick FROM range((SELECT min(tick) FROM last_in_tick), (SELECT max(tick) FROM last_in_tick) + 1, 2000)),
filled AS (SELECT a.tick, last_value(l.v IGNORE NULLS) OVER (ORDER BY a.tick) AS v
           FROM all_ticks a LEFT JOIN last_in_tick l USING (tick))"""

LATEST_PER_TICK_SQL = f"""WITH {UPDATES_CTE}{_TICKS.format(v='throughput')}
SELECT to_timestamp(tick // 1000) AS tick_end, v AS throughput FROM filled"""

THROUGHPUT_REPORT_SQL = f"""WITH {UPDATES_CTE}{_TICKS.format(v='throughput')}
SELECT to_timestamp(tick // 1000) AS tick_end, v AS throughput, json_object('throughput', v)::VARCHAR AS payload FROM filled"""

TURNOVER_REPORT_SQL = f"""WITH {UPDATES_CTE}{_TICKS.format(v='turnover')}
SELECT to_timestamp(tick // 1000) AS tick_end, v AS turnover, json_object('turnover', v)::VARCHAR AS payload FROM filled"""

# --- result topics ---------------------------------------------------------------------

RECORD_SOURCE_SQL = """
SELECT DISTINCT topic_partition, topic_offset, record_key, value, record_ts AS event_time
FROM result_records WHERE topic = 'throughput'"""

_BOARDS_CTE = """
b AS (SELECT DISTINCT topic_partition, topic_offset, value, consumed_ms FROM result_records WHERE topic = 'most-freq-driven'),
seg AS (SELECT topic_partition, topic_offset, consumed_ms, value, CAST(s.i AS INTEGER) AS rank,
               string_split(string_split(value, ';')[s.i], ',') AS f
        FROM b, range(1, 4) s(i) WHERE len(string_split(value, ';')) >= s.i),
slots AS (SELECT topic_partition, topic_offset, consumed_ms, value, rank,
                 TRY_CAST(trim(f[1]) AS INTEGER) AS pickup_id, TRY_CAST(trim(f[2]) AS INTEGER) AS dropoff_id,
                 TRY_CAST(trim(f[3]) AS BIGINT) AS trips
          FROM seg WHERE len(f) = 3 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                     AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+')),
full_boards AS (
  SELECT topic_partition, topic_offset, any_value(consumed_ms) AS consumed_ms, any_value(value) AS value,
         max(pickup_id) FILTER (WHERE rank = 1) AS pickup1, max(dropoff_id) FILTER (WHERE rank = 1) AS dropoff1, max(trips) FILTER (WHERE rank = 1) AS trips1,
         max(pickup_id) FILTER (WHERE rank = 2) AS pickup2, max(dropoff_id) FILTER (WHERE rank = 2) AS dropoff2, max(trips) FILTER (WHERE rank = 2) AS trips2,
         max(pickup_id) FILTER (WHERE rank = 3) AS pickup3, max(dropoff_id) FILTER (WHERE rank = 3) AS dropoff3, max(trips) FILTER (WHERE rank = 3) AS trips3
  FROM slots GROUP BY topic_partition, topic_offset HAVING count(*) = 3)"""

LEADERBOARD_UNPACK_SQL = f"WITH {_BOARDS_CTE} SELECT topic_partition, topic_offset, rank, pickup_id, dropoff_id, trips FROM slots"

_LABEL = "coalesce(p{n}.zone, 'null') || ' - ' || coalesce(d{n}.zone, 'null')"
_LABELLED_BOARDS = _BOARDS_CTE + f""",
labelled AS (
  SELECT fb.*, {_LABEL.format(n=1)} AS mostFreqDriven1, trips1::VARCHAR AS mostFreqDriven1Freq,
         {_LABEL.format(n=2)} AS mostFreqDriven2, trips2::VARCHAR AS mostFreqDriven2Freq,
         {_LABEL.format(n=3)} AS mostFreqDriven3, trips3::VARCHAR AS mostFreqDriven3Freq
  FROM full_boards fb
  LEFT JOIN zones p1 ON p1.location_id = fb.pickup1 LEFT JOIN zones d1 ON d1.location_id = fb.dropoff1
  LEFT JOIN zones p2 ON p2.location_id = fb.pickup2 LEFT JOIN zones d2 ON d2.location_id = fb.dropoff2
  LEFT JOIN zones p3 ON p3.location_id = fb.pickup3 LEFT JOIN zones d3 ON d3.location_id = fb.dropoff3)"""

_BOARD_COLS = ("mostFreqDriven1, mostFreqDriven1Freq, mostFreqDriven2, mostFreqDriven2Freq, "
               "mostFreqDriven3, mostFreqDriven3Freq")
_BOARD_JSON = ("json_object('mostFreqDriven1', mostFreqDriven1, 'mostFreqDriven1Freq', mostFreqDriven1Freq, "
               "'mostFreqDriven2', mostFreqDriven2, 'mostFreqDriven2Freq', mostFreqDriven2Freq, "
               "'mostFreqDriven3', mostFreqDriven3, 'mostFreqDriven3Freq', mostFreqDriven3Freq)::VARCHAR")

LEADERBOARD_REPORT_SQL = f"WITH {_LABELLED_BOARDS} SELECT topic_partition, topic_offset, {_BOARD_COLS} FROM labelled"

LEADERBOARD_ORDER_VIOLATIONS_SQL = f"""WITH {_BOARDS_CTE}
SELECT topic_partition, topic_offset, consumed_ms,
       CAST(CASE WHEN trips2 > trips1 THEN 2 WHEN trips3 > trips2 THEN 3 END AS INTEGER) AS first_bad_slot, value AS board
FROM full_boards WHERE trips2 > trips1 OR trips3 > trips2"""

_NINE = "pickup1, dropoff1, trips1, pickup2, dropoff2, trips2, pickup3, dropoff3, trips3"
LEADERBOARD_CHANGES_SQL = f"""WITH {_BOARDS_CTE},
ordered AS (SELECT *, lag(struct_pack({_NINE})) OVER (ORDER BY consumed_ms, topic_partition, topic_offset) AS prev
            FROM full_boards),
changed AS (SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_NINE}))
SELECT row_number() OVER (ORDER BY consumed_ms, topic_partition, topic_offset) AS change_no, consumed_ms, {_NINE}
FROM changed"""

_CONSUMER_TICKS = """,
last_in_tick AS (SELECT (consumed_ms // 2000 + 1) * 2000 AS tick, {cols} FROM {src}
                 QUALIFY row_number() OVER (PARTITION BY (consumed_ms // 2000 + 1) * 2000
                                            ORDER BY consumed_ms DESC, topic_partition DESC, topic_offset DESC) = 1),
all_ticks AS (SELECT range AS tick FROM range((SELECT min(tick) FROM last_in_tick), (SELECT max(tick) FROM last_in_tick) + 1, 2000)),
filled AS (SELECT a.tick, {fill} FROM all_ticks a LEFT JOIN last_in_tick l USING (tick))"""


def _fill(cols: list[str]) -> str:
    return ", ".join(f"last_value(l.{c} IGNORE NULLS) OVER (ORDER BY a.tick) AS {c}" for c in cols)


THROUGHPUT_TOPIC_CONSUMER_SQL = """WITH
r AS (SELECT DISTINCT topic_partition, topic_offset, value, consumed_ms FROM result_records WHERE topic = 'throughput'),
k AS (SELECT topic_partition, topic_offset, consumed_ms, TRY_CAST(trim(value) AS BIGINT) AS v FROM r
      WHERE regexp_full_match(trim(value), '[+-]?[0-9]+') AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL),
g AS (SELECT *, greatest(0, max(v) OVER (ORDER BY consumed_ms, topic_partition, topic_offset
                                          ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)) AS throughput FROM k)""" + \
    _CONSUMER_TICKS.format(cols="throughput", src="g", fill=_fill(["throughput"])) + """
SELECT to_timestamp(tick // 1000) AS tick_end, throughput, json_object('throughput', throughput)::VARCHAR AS payload FROM filled"""

PIPED_LATENCY_RECORDS_SQL = """WITH
p AS (SELECT DISTINCT topic_partition, topic_offset, value, consumed_ms FROM result_records WHERE topic = 'piped-taxi-data'),
s AS (SELECT *, string_split(value, ',') AS f FROM p),
st AS (SELECT topic_partition, topic_offset,
              CASE WHEN len(f) >= 2 AND regexp_full_match(trim(f[len(f) - 1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[len(f) - 1]) AS BIGINT) END AS produced_ms,
              CASE WHEN regexp_full_match(trim(f[len(f)]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[len(f)]) AS BIGINT) END AS processed_ms,
              consumed_ms FROM s)
SELECT topic_partition, topic_offset, produced_ms, processed_ms, consumed_ms,
       greatest(0.0, (consumed_ms - processed_ms) / 1000.0::DOUBLE) AS latency_processed,
       (consumed_ms - produced_ms) / 1000.0::DOUBLE AS latency_consumed
FROM st WHERE produced_ms IS NOT NULL AND processed_ms IS NOT NULL"""

LOAD_TEST_REPORT_SQL = f"""WITH
delays AS ({PIPED_LATENCY_RECORDS_SQL}),
placed AS (SELECT DISTINCT topic_partition, topic_offset, epoch_us(record_ts) // 60000000 AS m FROM result_records WHERE topic = 'piped-taxi-data'),
b AS (SELECT m, count(*) AS samples, quantile_disc(latency_consumed, 0.5) AS consumed_median, quantile_disc(latency_consumed, 0.99) AS consumed_p99,
             quantile_disc(latency_processed, 0.5) AS processed_median, quantile_disc(latency_processed, 0.99) AS processed_p99
      FROM delays JOIN placed USING (topic_partition, topic_offset) GROUP BY m),
rec AS (SELECT DISTINCT topic_partition, topic_offset, record_ts FROM trip_records),
seconds AS (SELECT epoch_us(record_ts) // 1000000 AS s, count(*) AS n FROM rec GROUP BY s),
a AS (SELECT s // 60 AS m, sum(n) AS records, max(n) AS peak_second FROM seconds GROUP BY m)
SELECT to_timestamp(m * 60) AS minute_start, coalesce(records, 0)::BIGINT AS records, coalesce(peak_second, 0) AS peak_second,
       coalesce(samples, 0) AS samples, consumed_median, consumed_p99, processed_median, processed_p99
FROM a FULL JOIN b USING (m)"""

CONSUMER_LAG_REPORT_SQL = """WITH
r AS (SELECT DISTINCT topic, topic_partition, topic_offset, record_ts, consumed_ms FROM result_records),
l AS (SELECT topic, consumed_ms - epoch_us(record_ts) // 1000 AS lag_ms FROM r)
SELECT topic, count(*) AS records, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms)::DOUBLE AS avg_lag_ms, count(*) FILTER (WHERE lag_ms < 0) AS negative_lags
FROM l GROUP BY topic"""

# --- data quality ----------------------------------------------------------------------

_REASON = """CASE WHEN produced_ms IS NULL THEN 'no_stamp'
     WHEN len(parts) - 1 < 17 THEN 'too_few_fields'
     WHEN pickup_id IS NULL THEN 'bad_pickup'
     WHEN dropoff_id IS NULL THEN 'bad_dropoff'
     WHEN total_amount IS NULL THEN 'bad_amount' END"""

RECORD_QUARANTINE_SQL = f"""WITH {TRIPS_CTE},
j AS (SELECT t.*, s.parts, s.value FROM trips t JOIN split_rec s USING (topic_partition, topic_offset))
SELECT topic_partition, topic_offset, {_REASON} AS reason, CAST(len(parts) AS INTEGER) AS field_count, value
FROM j WHERE {_REASON} IS NOT NULL"""

_LATE_CTE = """
lr AS (SELECT DISTINCT topic_partition, topic_offset, record_ts FROM trip_records),
clocked AS (SELECT *, max(record_ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM lr),
late AS (SELECT topic_partition, topic_offset, record_ts, (epoch_us(clock) - epoch_us(record_ts)) // 1000 AS behind_ms
         FROM clocked WHERE (epoch_us(clock) - epoch_us(record_ts)) // 1000 > 0)"""

LATE_ARRIVAL_REPORT_SQL = f"WITH {_LATE_CTE} SELECT * FROM late"

INGEST_QUALITY_BY_HOUR_SQL = f"""WITH {TRIPS_CTE}, {_LATE_CTE},
flags AS (
  SELECT t.topic_partition, t.topic_offset, t.event_time,
         ({_REASON}) IS NOT NULL AS rejected,
         coalesce(pickup_id >= 264 OR dropoff_id >= 264, false) AS unknown_zone,
         late.behind_ms IS NOT NULL AS is_late
  FROM trips t JOIN split_rec s USING (topic_partition, topic_offset)
  LEFT JOIN late USING (topic_partition, topic_offset)),
deliveries AS (SELECT to_timestamp(epoch_us(record_ts) // 3600000000 * 3600) AS hour_start, count(*) AS deliveries
               FROM trip_records GROUP BY ALL),
per_hour AS (SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, count(*) AS records,
                    count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE is_late) AS late,
                    count(*) FILTER (WHERE unknown_zone) AS unknown_zone FROM flags GROUP BY ALL)
SELECT hour_start, d.deliveries, p.records, d.deliveries - p.records AS repeats, p.rejected, p.late, p.unknown_zone
FROM per_hour p JOIN deliveries d USING (hour_start)"""

ORPHAN_ZONE_TRIPS_SQL = f"""WITH {TRIPS_CTE},
sides AS (SELECT 'pickup' AS side, pickup_id AS location_id FROM trips UNION ALL
          SELECT 'dropoff' AS side, dropoff_id AS location_id FROM trips)
SELECT side, location_id, count(*) AS trips FROM sides
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM zones)
GROUP BY side, location_id"""

ZONE_DIMENSION_LOAD_SQL = """
SELECT location_id, borough, zone, service_zone, location_id >= 264 AS is_unknown,
       count(*) OVER (PARTITION BY zone) AS name_count
FROM zones"""

EVERY_NTH_SAMPLE_SQL = """WITH
r AS (SELECT DISTINCT topic_partition, topic_offset, record_ts, value FROM trip_records),
n AS (SELECT row_number() OVER (ORDER BY record_ts, topic_partition, topic_offset) AS seq, * FROM r)
SELECT seq, topic_partition, topic_offset, record_ts, value FROM n WHERE seq % 100 = 0"""

ORACLES = {
    "trip_parse": TRIP_PARSE_SQL,
    "redelivery_dedup": REDELIVERY_DEDUP_SQL,
    "known_pickups": KNOWN_PICKUPS_SQL,
    "valid_routes": VALID_ROUTES_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "route_labels": ROUTE_LABELS_SQL,
    "top_routes_report": TOP_ROUTES_REPORT_SQL,
    "leaderboard_pack": LEADERBOARD_PACK_SQL,
    "top_routes_per_hour": TOP_ROUTES_PER_HOUR_SQL,
    "throughput_windows": THROUGHPUT_WINDOWS_SQL,
    "turnover_windows": TURNOVER_WINDOWS_SQL,
    "pickup_demand_windows": PICKUP_DEMAND_WINDOWS_SQL,
    "pickup_demand_report": PICKUP_DEMAND_REPORT_SQL,
    "busiest_pickup_zones_per_window": BUSIEST_PICKUP_ZONES_PER_WINDOW_SQL,
    "pickup_demand_peaks": PICKUP_DEMAND_PEAKS_SQL,
    "high_demand_periods": HIGH_DEMAND_PERIODS_SQL,
    "window_updates": WINDOW_UPDATES_SQL,
    "throughput_gauge": THROUGHPUT_GAUGE_SQL,
    "turnover_gauge": TURNOVER_GAUGE_SQL,
    "latest_per_tick": LATEST_PER_TICK_SQL,
    "throughput_report": THROUGHPUT_REPORT_SQL,
    "turnover_report": TURNOVER_REPORT_SQL,
    "record_source": RECORD_SOURCE_SQL,
    "leaderboard_unpack": LEADERBOARD_UNPACK_SQL,
    "leaderboard_report": LEADERBOARD_REPORT_SQL,
    "leaderboard_order_violations": LEADERBOARD_ORDER_VIOLATIONS_SQL,
    "leaderboard_changes": LEADERBOARD_CHANGES_SQL,
    "throughput_topic_consumer": THROUGHPUT_TOPIC_CONSUMER_SQL,
    "piped_latency_records": PIPED_LATENCY_RECORDS_SQL,
    "load_test_report": LOAD_TEST_REPORT_SQL,
    "consumer_lag_report": CONSUMER_LAG_REPORT_SQL,
    "record_quarantine": RECORD_QUARANTINE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "ingest_quality_by_hour": INGEST_QUALITY_BY_HOUR_SQL,
    "orphan_zone_trips": ORPHAN_ZONE_TRIPS_SQL,
    "zone_dimension_load": ZONE_DIMENSION_LOAD_SQL,
    "every_nth_sample": EVERY_NTH_SAMPLE_SQL,
}

ZONE_HOURLY_SUMMARY_SQL = f"""WITH {TRIPS_CTE}
SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, t.pickup_id, z.zone,
       count(*) AS trips, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       count(*) FILTER (WHERE total_amount < 0) AS refunds
FROM trips t LEFT JOIN zones z ON z.location_id = t.pickup_id
WHERE t.pickup_id < 264 GROUP BY ALL"""

ORACLES["zone_hourly_summary"] = ZONE_HOURLY_SUMMARY_SQL

PARTITION_BALANCE_BY_HOUR_SQL = """WITH
r AS (SELECT DISTINCT topic_partition, topic_offset, record_ts FROM trip_records),
p AS (SELECT to_timestamp(epoch_us(record_ts) // 3600000000 * 3600) AS hour_start, topic_partition, count(*) AS records
      FROM r GROUP BY ALL)
SELECT hour_start, topic_partition, records, records / sum(records) OVER (PARTITION BY hour_start) AS share FROM p"""

ORACLES["partition_balance_by_hour"] = PARTITION_BALANCE_BY_HOUR_SQL
