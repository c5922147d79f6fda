"""Expected results in SQL (DuckDB dialect) for the plot survey jobs.

Each constant states, over views named after the stored tables, what the job of the same
name returns. The test suite runs both and compares them; the Spark jobs do not use these.
"""

_MATCH = "elevation >= 2749.32 AND cover_type IN (1, 2)"

_PLOT_COLUMNS = ("plot_id, elevation, aspect, slope, horiz_dist_hydrology, vert_dist_hydrology, "
                 "horiz_dist_roadways, hillshade_9am, hillshade_noon, hillshade_3pm, "
                 "horiz_dist_fire_points, wilderness_area, soil_type, cover_type")

PLOTS_INGEST_SQL = f"SELECT {_PLOT_COLUMNS} FROM cover_plots"

PLOTS_SHAPE_SQL = "SELECT count(*) AS ROWS, CAST(14 AS INTEGER) AS COLUMNS FROM cover_plots"

ELEVATION_SUMMARY_SQL = """
SELECT min(elevation) AS Minimum, max(elevation) AS Maximum, avg(elevation) AS Mean,
       stddev_samp(elevation) AS StandardDeviation,
       CAST(max(elevation) AS BIGINT) - CAST(min(elevation) AS BIGINT) AS Range
FROM cover_plots
"""

ELEVATION_COVER_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_MATCH}) AS matched FROM cover_plots"

ELEVATION_SHARE_OF_ALL_SQL = f"""
SELECT CAST(100 * count(*) FILTER (WHERE {_MATCH}) AS DOUBLE) / nullif(count(*), 0) AS percent
FROM cover_plots
"""

ELEVATION_SHARE_WITHIN_COVER_SQL = f"""
SELECT CAST(100 * count(*) FILTER (WHERE {_MATCH}) AS DOUBLE)
       / nullif(count(*) FILTER (WHERE cover_type IN (1, 2)), 0) AS percent
FROM cover_plots
"""

SURVEY_PROFILE_REPORT_SQL = f"""
SELECT count(*) AS rows, CAST(14 AS INTEGER) AS columns,
       min(elevation) AS min_elevation, max(elevation) AS max_elevation,
       avg(elevation) AS mean_elevation, stddev_samp(elevation) AS sd_elevation,
       CAST(max(elevation) AS BIGINT) - CAST(min(elevation) AS BIGINT) AS range_elevation,
       count(*) FILTER (WHERE {_MATCH}) AS matched,
       CAST(100 * count(*) FILTER (WHERE {_MATCH}) AS DOUBLE) / nullif(count(*), 0)
         AS percent_of_all,
       CAST(100 * count(*) FILTER (WHERE {_MATCH}) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE cover_type IN (1, 2)), 0) AS percent_within_cover
FROM cover_plots
"""

WILDERNESS_DISTRIBUTION_SQL = """
SELECT wilderness_area, count(*) AS plots FROM cover_plots GROUP BY 1
"""

_NUMERIC_KEYS = """
SELECT DISTINCT CASE WHEN regexp_full_match(trim(cover_type_key, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(cover_type_key, ' ' || chr(9) || chr(13)) AS INTEGER) END AS code,
                cover_type_label
FROM cover_types
"""

COVER_LABEL_ELEVATION_SQL = f"""
WITH m AS (SELECT cover_type, avg(elevation) AS avg_elevation FROM cover_plots GROUP BY 1)
SELECT k.cover_type_label, m.avg_elevation
FROM m JOIN ({_NUMERIC_KEYS}) k ON m.cover_type = k.code
"""

UNMATCHED_COVER_CODES_SQL = f"""
SELECT cover_type, count(*) AS plots FROM cover_plots
WHERE cover_type IS NULL
   OR cover_type NOT IN (SELECT code FROM ({_NUMERIC_KEYS}) WHERE code IS NOT NULL)
GROUP BY 1
"""

PLOTS_SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES
  (1, 'plot_id', 'bigint'), (2, 'elevation', 'int'), (3, 'aspect', 'int'), (4, 'slope', 'int'),
  (5, 'horiz_dist_hydrology', 'int'), (6, 'vert_dist_hydrology', 'int'),
  (7, 'horiz_dist_roadways', 'int'), (8, 'hillshade_9am', 'int'), (9, 'hillshade_noon', 'int'),
  (10, 'hillshade_3pm', 'int'), (11, 'horiz_dist_fire_points', 'int'),
  (12, 'wilderness_area', 'string'), (13, 'soil_type', 'string'), (14, 'cover_type', 'int'))
  AS s(position, column_name, data_type)
JOIN (
  UNPIVOT (SELECT count(*) - count(plot_id) AS plot_id, count(*) - count(elevation) AS elevation,
                  count(*) - count(aspect) AS aspect, count(*) - count(slope) AS slope,
                  count(*) - count(horiz_dist_hydrology) AS horiz_dist_hydrology,
                  count(*) - count(vert_dist_hydrology) AS vert_dist_hydrology,
                  count(*) - count(horiz_dist_roadways) AS horiz_dist_roadways,
                  count(*) - count(hillshade_9am) AS hillshade_9am,
                  count(*) - count(hillshade_noon) AS hillshade_noon,
                  count(*) - count(hillshade_3pm) AS hillshade_3pm,
                  count(*) - count(horiz_dist_fire_points) AS horiz_dist_fire_points,
                  count(*) - count(wilderness_area) AS wilderness_area,
                  count(*) - count(soil_type) AS soil_type,
                  count(*) - count(cover_type) AS cover_type
           FROM cover_plots)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count) n USING (column_name)
ORDER BY position
"""

ELEVATION_BY_AREA_COVER_SQL = """
WITH p AS (SELECT lower(trim(wilderness_area)) AS area, cover_type, elevation FROM cover_plots)
SELECT CASE grouping(area, cover_type) WHEN 0 THEN 'pair' WHEN 1 THEN 'area' ELSE 'total' END
         AS level,
       area, cover_type, count(*) AS plots, avg(elevation) AS avg_elevation
FROM p GROUP BY ROLLUP (area, cover_type)
"""

ELEVATION_HISTOGRAM_SQL = """
SELECT CAST(floor(elevation / 100.0) * 100 AS INTEGER) AS bin_start, count(*) AS plots
FROM cover_plots WHERE elevation IS NOT NULL GROUP BY 1
"""

COVER_AREA_CROSSTAB_SQL = """
WITH p AS (SELECT lower(trim(wilderness_area)) AS area, cover_type, count(*) AS plots
           FROM cover_plots GROUP BY 1, 2)
SELECT area, cover_type, plots, plots / sum(plots) OVER (PARTITION BY area) AS share FROM p
"""

ELEVATION_QUANTILES_SQL = """
SELECT cover_type, count(*) AS n,
       quantile_cont(elevation, 0.25) AS q1, quantile_cont(elevation, 0.5) AS median,
       quantile_cont(elevation, 0.75) AS q3
FROM cover_plots WHERE elevation IS NOT NULL GROUP BY 1
"""

_FEATURES = ["elevation", "aspect", "slope", "horiz_dist_hydrology", "vert_dist_hydrology",
             "horiz_dist_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
             "horiz_dist_fire_points"]

ELEVATION_SKEW_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean,
       quantile_cont({c}, 0.5) AS median,
       CASE WHEN count({c}) > 0 AND var_pop({c}) > 0 THEN
         avg(power({c} - (SELECT avg({c}) FROM cover_plots), 3)) / power(var_pop({c}), 1.5) END
         AS skewness,
       avg({c}) > quantile_cont({c}, 0.5) AS mean_above_median
FROM cover_plots""" for c in _FEATURES)

_ATTRIBUTES = [("wilderness_area", "lower(trim(wilderness_area))"), ("soil_type", "soil_type"),
               ("cover_type", "CAST(cover_type AS VARCHAR)")]

COVER_AREA_ASSOCIATION_SQL = "WITH x AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS attribute, {expr} AS g, elevation FROM cover_plots "
    f"WHERE elevation IS NOT NULL AND {expr} IS NOT NULL" for name, expr in _ATTRIBUTES) + """),
m AS (SELECT attribute, avg(elevation) AS mu, count(*) AS rows FROM x GROUP BY 1),
gs AS (SELECT attribute, g, count(*) AS n, avg(elevation) AS mg FROM x GROUP BY 1, 2),
b AS (SELECT gs.attribute, count(*) AS groups, sum(n * power(mg - mu, 2)) AS between_ss
      FROM gs JOIN m ON gs.attribute = m.attribute GROUP BY 1),
t AS (SELECT x.attribute, sum(power(elevation - mu, 2)) AS total_ss
      FROM x JOIN m ON x.attribute = m.attribute GROUP BY 1)
SELECT m.attribute, b.groups, m.rows, b.between_ss / nullif(t.total_ss, 0) AS eta_squared
FROM m JOIN b ON m.attribute = b.attribute JOIN t ON m.attribute = t.attribute
"""

PLOTS_DEDUP_SQL = f"SELECT DISTINCT {_PLOT_COLUMNS} FROM cover_plots"

PLOTS_VALIDATE_SQL = f"""
WITH d AS (SELECT DISTINCT {_PLOT_COLUMNS} FROM cover_plots),
k AS (SELECT DISTINCT code FROM ({_NUMERIC_KEYS}) WHERE code IS NOT NULL)
SELECT plot_id,
  CASE WHEN elevation IS NULL OR elevation < 0 THEN 'elevation'
       WHEN aspect IS NULL OR aspect NOT BETWEEN 0 AND 359 THEN 'aspect'
       WHEN hillshade_9am IS NULL OR hillshade_9am NOT BETWEEN 0 AND 254
         OR hillshade_noon IS NULL OR hillshade_noon NOT BETWEEN 0 AND 254
         OR hillshade_3pm IS NULL OR hillshade_3pm NOT BETWEEN 0 AND 254 THEN 'hillshade'
       WHEN cover_type IS NULL OR cover_type NOT IN (SELECT code FROM k) THEN 'cover_type'
  END AS reason
FROM d WHERE reason IS NOT NULL
"""
