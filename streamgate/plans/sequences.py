"""Per-device sequence reports: trips, episodes, fuel, position jumps and smoothing.

All of them order a device's readings in time.  They use the bucketed
operators of ``streamgate.operators.sequences`` so that a device sending a
large share of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.functions.numeric import haversine_km, on_globe
from streamgate.functions.timefmt import seconds_between, utc_date
from streamgate.operators import dimensions
from streamgate.operators.sequences import run_start, sessionize, time_bucket, with_previous
from streamgate.operators.smoothing import ewma
from streamgate.plans import core, dims, layers, reports

TRIP_GAP_SECONDS = 300
EPISODE_GAP_SECONDS = 300
REFUEL_RISE = 20.0
JUMP_KMH = 300.0
EWMA_ALPHA = 0.2
DEVICE = ("device_id",)


def _trips(clean: DataFrame) -> DataFrame:
    """Clean readings with ``trip_start``: a new trip after more than five minutes of silence."""
    return sessionize(clean, DEVICE, "ts", TRIP_GAP_SECONDS * 1_000_000, time_bucket("ts"), name="trip_start")


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips (event-time sessions with a five-minute gap) per device."""
    trips = _trips(core.clean_table(spark, data_dir).select("device_id", "ts", "engine_temp"))
    return trips.groupBy("device_id", "trip_start").agg(
        F.max("ts").alias("trip_end"), F.count(F.lit(1)).alias("readings"), F.max("engine_temp").alias("max_engine_temp")
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, duration, mean speed and fuel used per trip."""
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "speed", "fuel_pct", "latitude", "longitude")
    trips = _trips(clean)
    legs = with_previous(trips, DEVICE, "ts", ("latitude", "longitude", "trip_start"), time_bucket("ts"))
    same_trip = F.col("prev_trip_start") == F.col("trip_start")
    both_on_globe = on_globe(F.col("latitude"), F.col("longitude")) & on_globe(F.col("prev_latitude"), F.col("prev_longitude"))
    leg_km = F.when(
        same_trip & both_on_globe,
        haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")),
    )
    # Times are unique within a device, so the fuel level at the first and last of them needs no sorted structs.
    fuelled = F.when(F.col("fuel_pct").isNotNull(), F.col("ts"))
    return legs.groupBy("device_id", "trip_start").agg(
        F.coalesce(F.sum(leg_km), F.lit(0.0)).alias("distance_km"),
        seconds_between(F.max("ts"), F.col("trip_start")).alias("duration_s"),
        F.avg("speed").alias("avg_speed"),
        (F.min_by("fuel_pct", fuelled) - F.max_by("fuel_pct", fuelled)).alias("fuel_used"),
    ).select("device_id", "trip_start", "distance_km", "duration_s", "avg_speed", "fuel_used")


def depot_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active vehicles, trips and driving hours per depot and UTC day of trip start."""
    trips = device_trips(spark, data_dir)
    depots = dims.vehicle_current(spark, data_dir).select("device_id", "depot")
    return (
        trips.join(depots, "device_id")
        .groupBy(utc_date(F.col("trip_start")).alias("date"), "depot")
        .agg(
            F.count_distinct("device_id").alias("active_vehicles"),
            F.count(F.lit(1)).alias("trips"),
            (F.sum(seconds_between(F.col("trip_end"), F.col("trip_start"))) / F.lit(3600.0)).alias("driving_hours"),
        )
    )


def driver_hours_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that each driver's trips cover per UTC day, and hours booked on two vehicles at once.

    A trip belongs to the driver whom the vehicle's version in force at its
    start names.  Trips are split at midnight.  Their starts and ends, in order,
    tell how many vehicles are on the road at any time, so overlaps count once.
    """
    versions = dims.vehicle_history(spark, data_dir).select("device_id", "driver_id", "valid_from", "valid_to")
    trips = dimensions.as_of(device_trips(spark, data_dir), versions, "device_id", "trip_start").where(F.col("driver_id").isNotNull())
    days = F.explode(F.sequence(utc_date(F.col("trip_start")), utc_date(F.col("trip_end")))).alias("date")
    split = trips.select("driver_id", "device_id", "trip_start", "trip_end", days)
    midnight, day = F.unix_micros(F.col("date").cast("timestamp")), 86_400_000_000
    start, end = F.greatest(F.unix_micros("trip_start"), midnight), F.least(F.unix_micros("trip_end"), midnight + day)
    parts = split.select("driver_id", "date", "device_id", start.alias("start"), end.alias("end")).where("end > start")

    changes = parts.select("driver_id", "date", "device_id", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("vehicles")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("vehicles")))).alias("change"))
    moments = changes.groupBy("driver_id", "date", "change.at").agg(F.sum("change.vehicles").alias("vehicles"))
    by_time = Window.partitionBy("driver_id", "date").orderBy("at")
    spans = moments.select("driver_id", "date", F.sum("vehicles").over(by_time).alias("on_road"), (F.lead("at").over(by_time) - F.col("at")).alias("micros"))

    def hours(vehicles: int) -> Column:
        return F.sum(F.when(F.col("on_road") >= vehicles, F.col("micros")).otherwise(0)) / F.lit(3_600_000_000.0)

    covered = spans.groupBy("driver_id", "date").agg(hours(1).alias("driving_hours"), hours(2).alias("overlap_hours"))
    return covered.join(parts.groupBy("driver_id", "date").agg(F.count_distinct("device_id").alias("vehicles")), ["driver_id", "date"])


def _breaching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of listed vehicles flagged ``breach`` against the current limit."""
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "engine_temp")
    limits = dims.vehicle_current(spark, data_dir).select("device_id", "max_safe_temp")
    joined = clean.join(limits, "device_id")
    return joined.withColumn("breach", F.coalesce(F.col("engine_temp") > F.col("max_safe_temp"), F.lit(False)))


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive over-limit readings with no gap above five minutes."""
    paired = with_previous(_breaching(spark, data_dir), DEVICE, "ts", ("breach",), time_bucket("ts"))
    starts = (
        F.col("prev_ts").isNull()
        | ~F.col("prev_breach")
        | (seconds_between(F.col("ts"), F.col("prev_ts")) > EPISODE_GAP_SECONDS)
    )
    hot = paired.where("breach")
    episodes = run_start(hot, DEVICE, "ts", starts, time_bucket("ts"), name="episode_start")
    return episodes.groupBy("device_id", "episode_start").agg(
        F.max("ts").alias("episode_end"), F.count(F.lit(1)).alias("readings"), F.max("engine_temp").alias("peak_temp")
    )


def first_alert_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounced alerts: a breaching reading whose previous reading did not breach (or is absent)."""
    paired = with_previous(_breaching(spark, data_dir), DEVICE, "ts", ("breach",), time_bucket("ts"))
    first = F.col("breach") & (F.col("prev_ts").isNull() | ~F.col("prev_breach"))
    return paired.where(first).select("ts", "device_id", "engine_temp", "max_safe_temp")


def _fuel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "fuel_pct").where(F.col("fuel_pct").isNotNull())
    return with_previous(clean, DEVICE, "ts", ("fuel_pct",), time_bucket("ts"))


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuelling: fuel rising by more than twenty points between consecutive readings."""
    pairs = _fuel_pairs(spark, data_dir)
    return pairs.where(F.col("fuel_pct") - F.col("prev_fuel_pct") > REFUEL_RISE).select(
        "device_id", "ts", F.col("prev_fuel_pct").alias("fuel_before"), F.col("fuel_pct").alias("fuel_after")
    )


def fuel_burn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel used per device and UTC day: drops between consecutive same-day readings, refills ignored."""
    pairs = _fuel_pairs(spark, data_dir).withColumn("date", utc_date(F.col("ts")))
    same_day = F.col("prev_ts").isNotNull() & (utc_date(F.col("prev_ts")) == F.col("date"))
    drop = F.when(same_day, F.greatest(F.lit(0.0), F.col("prev_fuel_pct") - F.col("fuel_pct"))).otherwise(F.lit(0.0))
    return pairs.groupBy("device_id", "date").agg(
        F.sum(drop).alias("fuel_used_pct"), F.count(F.lit(1)).alias("readings")
    )


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive on-globe readings whose implied travel speed exceeds 300 km/h."""
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "latitude", "longitude")
    located = clean.where(on_globe(F.col("latitude"), F.col("longitude")))
    pairs = with_previous(located, DEVICE, "ts", ("latitude", "longitude"), time_bucket("ts"))
    gap_h = seconds_between(F.col("ts"), F.col("prev_ts")) / F.lit(3600.0)
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    scored = pairs.where(F.col("prev_ts").isNotNull() & (F.col("ts") > F.col("prev_ts"))).select(
        "device_id", "ts", "prev_ts", dist.alias("distance_km"), (dist / gap_h).alias("implied_kmh")
    )
    return scored.where(F.col("implied_kmh") > JUMP_KMH)


def temp_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted engine temperature per device (alpha 0.2), one row per reading."""
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "engine_temp")
    return ewma(clean, "device_id", "ts", "engine_temp", EWMA_ALPHA, time_bucket("ts")).select(
        "device_id", "ts", "engine_temp", "ewma"
    )


STUCK_MIN_READINGS = 10


def sensor_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least ten consecutive readings of a device with the very same engine temperature.

    A stuck or saturated sensor (for example one pinned at its ceiling)
    passes every range rule; a long run of identical values gives it away.
    """
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "engine_temp")
    paired = with_previous(clean, DEVICE, "ts", ("engine_temp",), time_bucket("ts"))
    starts = F.col("prev_ts").isNull() | ~F.col("prev_engine_temp").eqNullSafe(F.col("engine_temp"))
    runs = run_start(paired, DEVICE, "ts", starts, time_bucket("ts"), name="run_start")
    return (
        runs.groupBy("device_id", "run_start")
        .agg(F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("readings"), F.first("engine_temp").alias("engine_temp"))
        .where(F.col("readings") >= STUCK_MIN_READINGS)
    )

# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the sequence reports return, by plain windows over whole
# devices (fine for checking, not how the jobs run); tests compare with it.

_WITH = "WITH " + layers.PARSED_READINGS_CTE + reports.CURRENT_VEHICLES_CTE

_TRIPS_CTE = """
, ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev_ts FROM clean
), flagged AS (
    SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 300000000 THEN 1 ELSE 0 END AS new_trip FROM ordered
), trips AS (
    SELECT *, max(CASE WHEN new_trip = 1 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS trip_start
    FROM flagged
)
"""

DEVICE_TRIPS_SQL = _WITH + _TRIPS_CTE + """
SELECT device_id, trip_start AT TIME ZONE 'UTC' AS trip_start, max(ts) AT TIME ZONE 'UTC' AS trip_end,
       count(*) AS readings, max(engine_temp) AS max_engine_temp
FROM trips GROUP BY device_id, trip_start
"""

TRIP_SUMMARY_SQL = _WITH + _TRIPS_CTE + """
, legs AS (
    SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(trip_start) OVER w AS ptrip
    FROM trips WINDOW w AS (PARTITION BY device_id ORDER BY ts)
)
SELECT device_id, trip_start AT TIME ZONE 'UTC' AS trip_start,
       coalesce(sum(CASE WHEN ptrip = trip_start AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                          AND plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180
                    THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
                         + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) END), 0.0) AS distance_km,
       (epoch_us(max(ts)) - epoch_us(trip_start)) / 1e6 AS duration_s,
       avg(speed) AS avg_speed,
       arg_min(fuel_pct, ts) FILTER (WHERE fuel_pct IS NOT NULL) - arg_max(fuel_pct, ts) FILTER (WHERE fuel_pct IS NOT NULL) AS fuel_used
FROM legs GROUP BY device_id, trip_start
"""

DEPOT_DAILY_UTILISATION_SQL = _WITH + _TRIPS_CTE + """
, per_trip AS (SELECT device_id, trip_start, max(ts) AS trip_end FROM trips GROUP BY 1, 2)
SELECT CAST(t.trip_start AT TIME ZONE 'UTC' AS DATE) AS date, v.depot, count(DISTINCT t.device_id) AS active_vehicles,
       count(*) AS trips, sum(epoch_us(t.trip_end) - epoch_us(t.trip_start)) / 1e6 / 3600.0 AS driving_hours
FROM per_trip t JOIN current_vehicles v ON t.device_id = v.device_id GROUP BY 1, 2
"""

DRIVER_HOURS_DAILY_SQL = _WITH + _TRIPS_CTE + f"""
, versions AS ({dims.VEHICLE_HISTORY_SQL}),
per_trip AS (SELECT device_id, trip_start AT TIME ZONE 'UTC' AS s, max(ts) AT TIME ZONE 'UTC' AS e FROM trips GROUP BY device_id, trip_start),
driven AS (
    SELECT v.driver_id, t.* FROM per_trip t JOIN versions v
    ON v.device_id = t.device_id AND v.valid_from <= t.s AND (v.valid_to IS NULL OR t.s < v.valid_to) WHERE v.driver_id IS NOT NULL
),
parts AS (
    SELECT driver_id, device_id, CAST(d AS DATE) AS date, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS d FROM driven)
    WHERE least(e, d + INTERVAL 1 DAY) > greatest(s, d)
),
edges AS (SELECT driver_id, date, s AS t FROM parts UNION SELECT driver_id, date, e FROM parts),
spans AS (SELECT *, lead(t) OVER (PARTITION BY driver_id, date ORDER BY t) AS n FROM edges),
open AS (
    SELECT p.driver_id, p.date, x.t, x.n, count(DISTINCT device_id) AS vehicles FROM spans x JOIN parts p
    ON p.driver_id = x.driver_id AND p.date = x.date AND p.s <= x.t AND p.e >= x.n WHERE x.n IS NOT NULL GROUP BY ALL
)
SELECT o.driver_id, o.date, sum(epoch_us(n) - epoch_us(t)) / 3.6e9 AS driving_hours,
       coalesce(sum(epoch_us(n) - epoch_us(t)) FILTER (WHERE vehicles > 1), 0) / 3.6e9 AS overlap_hours,
       (SELECT count(DISTINCT device_id) FROM parts p WHERE p.driver_id = o.driver_id AND p.date = o.date) AS vehicles
FROM open o GROUP BY o.driver_id, o.date
"""

_BREACH_CTE = """
, breaching AS (
    SELECT device_id, ts, engine_temp, max_safe_temp, coalesce(engine_temp > max_safe_temp, false) AS breach,
           lag(ts) OVER w AS prev_ts, lag(coalesce(engine_temp > max_safe_temp, false)) OVER w AS prev_breach
    FROM cv WINDOW w AS (PARTITION BY device_id ORDER BY ts)
)
"""

OVERHEAT_EPISODES_SQL = _WITH + _BREACH_CTE + """
, starts AS (
    SELECT *, max(CASE WHEN prev_ts IS NULL OR NOT prev_breach OR epoch_us(ts) - epoch_us(prev_ts) > 300000000 THEN ts END)
              OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode_start
    FROM breaching WHERE breach
)
SELECT device_id, episode_start AT TIME ZONE 'UTC' AS episode_start, max(ts) AT TIME ZONE 'UTC' AS episode_end,
       count(*) AS readings, max(engine_temp) AS peak_temp
FROM starts GROUP BY device_id, episode_start
"""

FIRST_ALERT_PER_EPISODE_SQL = _WITH + _BREACH_CTE + """
SELECT ts AT TIME ZONE 'UTC' AS ts, device_id, engine_temp, max_safe_temp FROM breaching
WHERE breach AND (prev_ts IS NULL OR NOT prev_breach)
"""

_FUEL_CTE = """
, fuel AS (
    SELECT device_id, ts, fuel_pct, lag(fuel_pct) OVER w AS prev_fuel, lag(ts) OVER w AS prev_ts
    FROM clean WHERE fuel_pct IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY ts)
)
"""

REFUEL_EVENTS_SQL = _WITH + _FUEL_CTE + """
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, prev_fuel AS fuel_before, fuel_pct AS fuel_after
FROM fuel WHERE fuel_pct - prev_fuel > 20
"""

FUEL_BURN_DAILY_SQL = _WITH + _FUEL_CTE + """
SELECT device_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       sum(CASE WHEN prev_ts IS NOT NULL AND CAST(prev_ts AT TIME ZONE 'UTC' AS DATE) = CAST(ts AT TIME ZONE 'UTC' AS DATE)
                THEN greatest(0.0, prev_fuel - fuel_pct) ELSE 0.0 END) AS fuel_used_pct,
       count(*) AS readings
FROM fuel GROUP BY 1, 2
"""

GPS_JUMPS_SQL = _WITH + """
, located AS (
    SELECT device_id, ts, latitude, longitude, lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    WINDOW w AS (PARTITION BY device_id ORDER BY ts)
), scored AS (
    SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
              + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) AS distance_km,
           (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 / 3600.0 AS gap_h
    FROM located WHERE prev_ts IS NOT NULL AND ts > prev_ts
)
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, prev_ts AT TIME ZONE 'UTC' AS prev_ts, distance_km, distance_km / gap_h AS implied_kmh
FROM scored WHERE distance_km / gap_h > 300
"""

SENSOR_STUCK_VALUES_SQL = _WITH + """
, marked AS (
    SELECT device_id, ts, engine_temp,
           CASE WHEN lag(ts) OVER w IS NULL OR lag(engine_temp) OVER w IS DISTINCT FROM engine_temp THEN 1 ELSE 0 END AS starts
    FROM clean WINDOW w AS (PARTITION BY device_id ORDER BY ts)
), runs AS (
    SELECT *, max(CASE WHEN starts = 1 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run_start
    FROM marked
)
SELECT device_id, run_start AT TIME ZONE 'UTC' AS run_start, max(ts) AT TIME ZONE 'UTC' AS run_end, count(*) AS readings,
       any_value(engine_temp) AS engine_temp
FROM runs GROUP BY device_id, run_start HAVING count(*) >= 10
"""
