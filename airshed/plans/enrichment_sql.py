"""Reference SQL (DuckDB dialect) for the enrichment jobs.

These state the results of ``plans.enrichment`` the direct way, by
materialising every joined row, over views named after the input tables.
The tests run them in DuckDB and compare with the Spark plans, which reach
the same results without the fan-out join.
"""

from airshed.functions.parsing import DAY_PATTERN, DECIMAL_PATTERN

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _day(col: str) -> str:
    t = _TRIM.format(col)
    return f"CASE WHEN regexp_full_match({t}, '{DAY_PATTERN}') THEN try_cast(substr({t}, 1, 10) AS DATE) END"


def _decimal(col: str) -> str:
    t = _TRIM.format(col)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN try_cast({t} AS DOUBLE) END"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


TYPED_READINGS_SQL = f"""
SELECT reading_id, station_id, {_day('date')} AS date, {_decimal('aqi')} AS aqi,
       {_nan('co2_ppm')} AS co2_ppm, {_nan('pm25')} AS pm25, {_nan('pm10')} AS pm10, {_nan('o3')} AS o3,
       received_at
FROM air_quality
"""

TYPED_WEATHER_SQL = f"""
SELECT weather_id, station_id, city, {_nan('lat')} AS lat, {_nan('lon')} AS lon, {_day('date')} AS date,
       {_nan('temp_c')} AS temp_c, {_nan('temp_f')} AS temp_f, {_nan('humidity')} AS humidity,
       {_nan('precip_mm')} AS precip_mm
FROM weather
"""

RENEWABLE_SHARES_SQL = f"""
SELECT line_no, city, {_decimal('renewable_share')} AS renewable_share FROM renewables
"""


def _median(col: str, source: str) -> str:
    """Exact median of a column: mean of the two middle values, null when none."""
    return f"""(SELECT (min(v) FILTER (WHERE rn = (n + 1) // 2) + min(v) FILTER (WHERE rn = n // 2 + 1)) / 2
      FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn, count(*) OVER () AS n
            FROM {source} WHERE {col} IS NOT NULL))"""


JOINED_ROWS_CTE = f"""
typed_readings AS ({TYPED_READINGS_SQL}),
typed_weather AS ({TYPED_WEATHER_SQL}),
shares AS ({RENEWABLE_SHARES_SQL}),
joined AS (
  SELECT r.reading_id, r.station_id, r.date, r.aqi, r.co2_ppm, r.pm25, r.pm10, r.o3,
         coalesce(w.city, 'Unknown') AS city, w.lat, w.lon, w.temp_c, w.humidity, w.precip_mm, w.temp_f,
         w.weather_id
  FROM typed_readings r LEFT JOIN typed_weather w
    ON r.station_id IS NOT DISTINCT FROM w.station_id AND r.date IS NOT DISTINCT FROM w.date
),
joined_shares AS (
  SELECT j.*, s.renewable_share, s.line_no FROM joined j LEFT JOIN shares s ON j.city = s.city
)
"""

JOINED_COLUMN_MEDIANS_SQL = f"""
WITH {JOINED_ROWS_CTE}
SELECT (SELECT count(*) FROM joined_shares) AS joined_rows,
       {_median('temp_c', 'joined_shares')} AS median_temp_c,
       {_median('humidity', 'joined_shares')} AS median_humidity,
       {_median('precip_mm', 'joined_shares')} AS median_precip_mm,
       {_median('renewable_share', 'joined_shares')} AS median_renewable_share
"""

ENRICHED_CTE = f"""
{JOINED_ROWS_CTE},
medians AS ({JOINED_COLUMN_MEDIANS_SQL.replace('WITH ' + JOINED_ROWS_CTE, '')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY reading_id, weather_id, line_no) AS rk
  FROM joined_shares
),
enriched AS (
  SELECT station_id, date, aqi, co2_ppm, pm25, pm10, o3, city, lat, lon,
         coalesce(temp_c, m.median_temp_c) AS temp_c,
         coalesce(humidity, m.median_humidity) AS humidity,
         coalesce(precip_mm, m.median_precip_mm) AS precip_mm,
         coalesce(renewable_share, m.median_renewable_share) AS renewable_share,
         temp_f
  FROM ranked, medians m WHERE rk = 1
)
"""

ENRICHED_STATION_DAYS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

DAILY_CITY_CTE = f"""
{ENRICHED_CTE},
daily0 AS (
  SELECT city, date, avg(aqi) AS avg_aqi, avg(co2_ppm) AS avg_co2_ppm
  FROM enriched WHERE date IS NOT NULL GROUP BY city, date
),
daily1 AS (
  SELECT *, avg(avg_co2_ppm) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS co2_7d_ma
  FROM daily0
),
daily_city AS (
  SELECT city, date, avg_aqi, avg_co2_ppm, co2_7d_ma,
         coalesce(co2_7d_ma - lag(co2_7d_ma) OVER (PARTITION BY city ORDER BY date), 0.0) AS co2_7d_delta
  FROM daily1
),
city_share AS (SELECT city, min(renewable_share) AS renewable_share FROM enriched GROUP BY city)
"""

DAILY_CITY_KPIS_SQL = f"WITH {DAILY_CITY_CTE} SELECT * FROM daily_city"

AQI_CATEGORY_COUNTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT city,
       CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for SG' ELSE 'Unhealthy+' END AS aqi_bucket,
       count(*) AS days_in_bucket
FROM enriched GROUP BY ALL
"""

_FLAG = (
    "CASE WHEN renewable_share >= 0.5 AND avg_aqi <= 100 THEN 'Aligned' ELSE 'Needs Improvement' END"
)

CLEAN_ENERGY_ALIGNMENT_SQL = f"""
WITH {DAILY_CITY_CTE},
latest AS (
  SELECT city, avg_aqi FROM (
    SELECT city, avg_aqi, row_number() OVER (PARTITION BY city ORDER BY date DESC) AS rk FROM daily_city)
  WHERE rk = 1
)
SELECT l.city, l.avg_aqi, s.renewable_share, {_FLAG} AS clean_energy_alignment
FROM latest l LEFT JOIN city_share s USING (city)
"""

DAILY_ALIGNMENT_FLAGS_SQL = f"""
WITH {DAILY_CITY_CTE}
SELECT d.city, d.date, d.avg_aqi, s.renewable_share, {_FLAG} AS clean_energy_alignment
FROM daily_city d LEFT JOIN city_share s USING (city)
"""

FINAL_ENRICHED_DATASET_SQL = f"""
WITH {DAILY_CITY_CTE}
SELECT e.*, d.avg_aqi, d.co2_7d_ma, d.co2_7d_delta
FROM enriched e LEFT JOIN daily_city d ON e.city = d.city AND e.date = d.date
"""
