"""Expected-result SQL (DuckDB dialect) stating what each deterministic job returns.

Each constant is a complete query over views named after the input tables
(``sim_vehicles``, ``target_vehicles``, ...).  They are written from the job
definitions, independently of the Spark plans, and the test suite compares
every job with its statement.  Shared steps are written once as CTE fragments
and composed, so one definition of, say, the crosswalk serves every query that
builds on it.  Numeric literals are cast to DOUBLE so that DuckDB does not do
decimal arithmetic.
"""

from __future__ import annotations

GRID = "range(2005, 2101, 5)"
SERIES_KEYS = "region, sector, mode, size_class, technology, fuel, variable"
BASE_KEYS = "ucd_region, ucd_sector, mode, size_class, ucd_technology, ucd_fuel, variable, unit"
BASE_KEY_LIST = [k.strip() for k in BASE_KEYS.split(",")]
YEARS = list(range(2005, 2101, 5))
YEAR_COLS = ", ".join(f"y{y}" for y in YEARS)


def _size_class(col: str) -> str:
    return (f"CASE {col} WHEN 'Compact' THEN 'Compact Car' WHEN 'Midsize' THEN 'Midsize Car' "
            f"WHEN 'Midsize SUV' THEN 'Large Car' WHEN 'Pickup' THEN 'Large Car' WHEN 'Small SUV' THEN 'Large Car' END")


def _fuel(col: str) -> str:
    return (f"CASE WHEN {col} = 'BEV' THEN 'Electricity' WHEN {col} = 'FCEV' THEN 'Hydrogen' "
            f"WHEN {col} IN ('Liquids', 'Hybrid Liquids') THEN 'Liquids' WHEN {col} IS NOT NULL THEN 'Natural Gas' END")


def _economy_intensity(col: str) -> str:
    return f"(121.3::DOUBLE / NULLIF({col} * 1.60934::DOUBLE, 0))"


def _strict_avg(col: str, cond: str = "TRUE") -> str:
    return (f"CASE WHEN count(CASE WHEN {cond} THEN {col} END) = count(CASE WHEN {cond} THEN 1 END) "
            f"THEN avg(CASE WHEN {cond} THEN {col} END) END")


def _nse(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _with(*ctes: str) -> str:
    """A WITH clause of the given fragments, each shared fragment listed once."""
    unique = list(dict.fromkeys(ctes))
    return "WITH " + ",\n".join(unique) + "\n"


TARGET_DETAILS = {
    "Battery Electric Vehicle (200-mile range)": "BEV",
    "Battery Electric Vehicle (300-mile range)": "BEV",
    "Battery Electric Vehicle (400-mile range)": "BEV",
    "Hydrogen Fuel Cell Electric Vehicle": "FCEV",
    "Gasoline Power Split Hybrid Electric Vehicle": "Hybrid Liquids",
    "Gasoline ICE Vehicle (spark ignition with turbo)": "Liquids",
    "Compressed Natural Gas Conventional Vehicle": "NG",
}
_DETAIL_LIST = ", ".join(f"'{d}'" for d in TARGET_DETAILS)
_DETAIL_CASE = "CASE vehicle_detail " + " ".join(f"WHEN '{d}' THEN '{t}'" for d, t in TARGET_DETAILS.items()) + " END"

# ---- shared fragments -------------------------------------------------------------

DEFLATE = """deflate AS (
  SELECT (SELECT index_value FROM price_index WHERE year = 2005) / (SELECT index_value FROM price_index WHERE year = 2023) AS f23,
         (SELECT index_value FROM price_index WHERE year = 2005) / (SELECT index_value FROM price_index WHERE year = 2022) AS f22)"""

XW_DETAILS = """xw_details AS (
  SELECT vehicle_class, CASE WHEN vehicle_detail = 'Conv CI' THEN 'Conventional CI' ELSE vehicle_detail END AS powertrain, tech_code
  FROM detail_map WHERE vehicle_class = 'LDV' AND tech_code <> 'not_selected')"""
XW_PAIRS = """xw_pairs AS (
  SELECT DISTINCT tech_code, technology FROM passenger_tech_map WHERE code_class IN ('Compact', 'Midsize', 'Pickup', 'SUV'))"""
XW_RAW = """xw_raw AS (
  SELECT d.vehicle_class, d.powertrain, d.tech_code, p.technology
  FROM xw_details d LEFT JOIN xw_pairs p ON d.tech_code IS NOT DISTINCT FROM p.tech_code)"""
CROSSWALK_CTE = """crosswalk AS (
  SELECT vehicle_class, powertrain, tech_code,
         CASE WHEN powertrain = 'SplitHEV' THEN 'Hybrid Liquids' ELSE technology END AS technology, 'Passenger' AS sector
  FROM xw_raw WHERE NOT coalesce(contains(powertrain, 'EREVPHEV'), FALSE))"""
XW = [XW_DETAILS, XW_PAIRS, XW_RAW, CROSSWALK_CTE]

PREPARED = [DEFLATE, *XW, f"""prep0 AS (
  SELECT s.run_id, s.progress, s.model_year, {_size_class('s.vehicle_class')} AS size_class, s.powertrain,
         x.technology, x.sector, s.msrp_2023usd * (SELECT f23 FROM deflate) AS price, s.fe_mpgge, s.elec_wh_per_mile
  FROM sim_vehicles s JOIN crosswalk x ON s.powertrain IS NOT DISTINCT FROM x.powertrain
  WHERE s.progress IN ('Low', 'High') AND s.performance = 'Base')""", """prepared AS (
  SELECT * FROM prep0
  UNION ALL
  SELECT run_id, progress, model_year, 'Light Truck and SUV', powertrain, technology, sector, price, fe_mpgge, elec_wh_per_mile
  FROM prep0 WHERE size_class = 'Large Car')"""]

MEANS = [*PREPARED, f"""measures AS (
  SELECT progress, 'USA' AS region, sector, 'LDV_4W' AS mode, size_class, technology, {_fuel('technology')} AS fuel,
         model_year AS year, price, fe_mpgge, elec_wh_per_mile
  FROM prepared)""", f"""cell_means AS (
  SELECT progress, region, sector, mode, size_class, technology, fuel, year,
         {_strict_avg('price')} AS purchase,
         {_strict_avg('price * 0.09::DOUBLE')} AS other,
         {_strict_avg("CASE WHEN fuel = 'Electricity' THEN elec_wh_per_mile * 0.0036::DOUBLE / 1.60934::DOUBLE ELSE " + _economy_intensity('fe_mpgge') + " END")} AS intensity
  FROM measures GROUP BY ALL)""", """means_long AS (
  SELECT progress, region, sector, mode, size_class, technology, fuel, 'Capital costs (purchase)' AS variable, year, purchase AS value FROM cell_means
  UNION ALL SELECT progress, region, sector, mode, size_class, technology, fuel, 'Capital costs (other)', year, other FROM cell_means
  UNION ALL SELECT progress, region, sector, mode, size_class, technology, fuel, 'intensity', year, intensity FROM cell_means)"""]

_PK = ["progress", "region", "sector", "mode", "size_class", "technology", "fuel", "variable"]
_PKS = ", ".join(_PK)

SIM_GRID_CTES = [*MEANS, f"""completed AS (
  SELECT {_PKS}, year FROM (SELECT DISTINCT {_PKS} FROM means_long) k, (SELECT unnest({GRID}) AS year) g
  UNION
  SELECT {_PKS}, year FROM means_long)""", f"""sim_grid AS (
  SELECT c.*, m.value FROM completed c LEFT JOIN means_long m ON {_nse('c', 'm', _PK)} AND c.year = m.year)"""]


def _fill(source: str, keys: str, hold_ends: bool, name: str) -> str:
    """Window fill of (keys, year, value) rows: interior interpolation, optional held ends."""
    ends = ", v0, v1" if hold_ends else ""
    return f"""{name} AS (
  SELECT {keys}, year,
         CASE WHEN n_known >= 2 THEN coalesce(value,
              CASE WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN
                   CASE WHEN t1 = t0 THEN v0 ELSE v0 + (v1 - v0) * ((year - t0)::DOUBLE / (t1 - t0)) END END{ends}) END AS value
  FROM (
    SELECT {keys}, year, value,
           last_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER wf AS t0,
           last_value(value IGNORE NULLS) OVER wf AS v0,
           last_value(CASE WHEN value IS NOT NULL THEN year END IGNORE NULLS) OVER wb AS t1,
           last_value(value IGNORE NULLS) OVER wb AS v1,
           count(value) OVER (PARTITION BY {keys}) AS n_known
    FROM {source}
    WINDOW wf AS (PARTITION BY {keys} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wb AS (PARTITION BY {keys} ORDER BY year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"""


SERIES = [*SIM_GRID_CTES, _fill("sim_grid", _PKS, True, "series")]

TARGET_NORM = [DEFLATE, f"""tsel AS (
  SELECT scenario, year, {_size_class('vehicle_class')} AS size_class, {_DETAIL_CASE} AS technology, metric, value
  FROM target_vehicles
  WHERE vehicle_weight_category = 'Light Duty'
    AND metric IN ('Modeled Vehicle Price (2022$)', 'Fuel Economy (mi/gge)')
    AND vehicle_detail IN ({_DETAIL_LIST}))""", f"""tmeans AS (
  SELECT scenario, year, size_class, technology,
         {_strict_avg('value', "metric = 'Modeled Vehicle Price (2022$)'")} AS price,
         {_strict_avg('value', "metric = 'Fuel Economy (mi/gge)'")} AS economy
  FROM tsel GROUP BY ALL)""", f"""target_norm AS (
  SELECT scenario, year, size_class, technology, 'Capital costs (purchase)' AS variable, price * (SELECT f22 FROM deflate) AS value FROM tmeans
  UNION ALL
  SELECT scenario, year, size_class, technology, 'intensity', {_economy_intensity('economy')} FROM tmeans)"""]

PAIRED = [*SERIES, *TARGET_NORM[1:], """paired AS (
  SELECT s.region, s.sector, s.mode, s.size_class, s.technology, s.fuel, s.variable, s.year,
         s.value AS sim_value, t.value AS target_value
  FROM series s JOIN target_norm t
    ON s.size_class IS NOT DISTINCT FROM t.size_class AND s.technology IS NOT DISTINCT FROM t.technology
   AND s.variable IS NOT DISTINCT FROM t.variable AND s.year IS NOT DISTINCT FROM t.year
  WHERE s.progress = 'Low' AND t.scenario = 'Mid' AND t.value IS NOT NULL)"""]

RATIOS = [*PAIRED, f"""ratios0 AS (
  SELECT {SERIES_KEYS}, target_value / NULLIF(sim_value, 0) AS ratio FROM paired WHERE year = 2023)""", """ratios AS (
  SELECT * FROM ratios0
  UNION ALL
  SELECT region, sector, mode, 'Light Truck and SUV', technology, fuel, variable, ratio FROM ratios0 WHERE size_class = 'Large Car')"""]

_SK = [k.strip() for k in SERIES_KEYS.split(",")]

SPLICED = [*RATIOS, f"""history AS (
  SELECT s.region, s.sector, s.mode, s.size_class, s.technology, s.fuel, s.variable, s.year, s.value * r.ratio AS value
  FROM series s JOIN ratios r ON {_nse('s', 'r', _SK)}
  WHERE s.progress = 'Low' AND s.year <= 2023 AND s.variable <> 'Capital costs (other)')""", f"""later0 AS (
  SELECT {SERIES_KEYS}, year, target_value AS value FROM paired WHERE year <> 2023)""", """later AS (
  SELECT * FROM later0
  UNION ALL
  SELECT region, sector, mode, 'Light Truck and SUV', technology, fuel, variable, year, value FROM later0 WHERE size_class = 'Large Car')""", f"""spliced AS (
  SELECT year, region AS ucd_region, sector AS ucd_sector, mode, size_class, technology AS ucd_technology, fuel AS ucd_fuel,
         variable, value, CASE WHEN variable = 'intensity' THEN 'MJ/vkm' ELSE '2005$/veh' END AS unit
  FROM (SELECT * FROM history UNION ALL SELECT * FROM later)
  WHERE year IN (SELECT unnest({GRID})))""", """update_rows AS (
  SELECT * FROM spliced
  UNION ALL
  SELECT year, ucd_region, ucd_sector, mode, size_class, ucd_technology, ucd_fuel, 'Capital costs (other)', value * 0.09::DOUBLE, unit
  FROM spliced WHERE variable = 'Capital costs (purchase)')"""]

WIDE = [*SPLICED, f"""wide AS (
  SELECT {BASE_KEYS}, {", ".join(f"max(CASE WHEN year = {y} THEN value END) AS y{y}" for y in YEARS)}
  FROM update_rows GROUP BY ALL)"""]

_BASE_MATCH = " AND ".join(f"b.{k} IS NOT DISTINCT FROM w.{k}" for k in BASE_KEY_LIST)

HIERARCHY_USA = """hier AS (SELECT size_class, rev_size_class FROM size_class_map WHERE ucd_region = 'USA' AND mode = 'LDV_4W')"""

TARGET_FACTORS = [*TARGET_NORM, HIERARCHY_USA, f"""tf_means AS (
  SELECT t.year, h.rev_size_class AS subsector, t.technology, t.variable,
         {_strict_avg('t.value', "t.scenario = 'Mid'")} AS mid,
         {_strict_avg('t.value', "t.scenario = 'Advanced'")} AS advanced,
         {_strict_avg('t.value', "t.scenario = 'Conservative'")} AS conservative
  FROM target_norm t JOIN hier h ON t.size_class = h.size_class
  GROUP BY ALL)""", """target_factors AS (
  SELECT year, 'trn_pass_road_LDV_4W' AS supplysector, subsector, technology,
         CASE WHEN variable = 'intensity' THEN 'coefficient' ELSE 'input.cost' END AS variable,
         round_even(advanced / NULLIF(mid, 0), 3) AS factor_advanced,
         round_even(conservative / NULLIF(mid, 0), 3) AS factor_conservative
  FROM tf_means)"""]

SOURCE_FACTORS = [*SERIES, f"""sf_pairs AS (
  SELECT h.{SERIES_KEYS.replace(', ', ', h.')}, h.year, h.value AS high, l.value AS low
  FROM series h JOIN series l ON {_nse('h', 'l', _SK)} AND h.year = l.year
  WHERE h.progress = 'High' AND l.progress = 'Low')""", """sf_means AS (
  SELECT m.rev_size_class AS subsector, p.technology, p.variable, p.year,
         CASE WHEN count(p.high) = count(*) THEN avg(p.high) END AS high,
         CASE WHEN count(p.low) = count(*) THEN avg(p.low) END AS low
  FROM sf_pairs p JOIN size_class_map m ON m.ucd_region = 'USA' AND p.region = m.ucd_region AND p.mode = m.mode AND p.size_class = m.size_class
  WHERE p.variable IN ('intensity', 'Capital costs (purchase)')
  GROUP BY ALL)""", """source_factors AS (
  SELECT 'HiTech' AS scenario, 'trn_pass_road_LDV_4W' AS supplysector, subsector, technology,
         CASE WHEN variable = 'intensity' THEN 'coefficient' ELSE 'input.cost' END AS variable,
         CAST(year AS VARCHAR) AS value, round_even(high / NULLIF(low, 0), 3) AS adj_factor, CAST(NULL AS INTEGER) AS rule_number
  FROM sf_means)"""]

CONTROL = [*TARGET_FACTORS, """control AS (
  SELECT * FROM scenario_rules
  UNION ALL
  SELECT 'HiTech', supplysector, subsector, technology, variable, CAST(year AS VARCHAR), factor_advanced, CAST(NULL AS INTEGER)
  FROM target_factors WHERE year <> 2023
  UNION ALL
  SELECT 'IRA', supplysector, subsector, technology, variable, CAST(year AS VARCHAR), factor_conservative, CAST(NULL AS INTEGER)
  FROM target_factors WHERE year <> 2023)"""]

# ---- one statement per job --------------------------------------------------------

BUILD_CROSSWALK = _with(*XW) + "SELECT * FROM crosswalk"

FREIGHT_CROSSWALK = """WITH d AS (
  SELECT vehicle_class, CASE WHEN vehicle_detail = 'Conv CI' THEN 'Conventional CI' ELSE vehicle_detail END AS powertrain, tech_code
  FROM detail_map WHERE vehicle_class = 'MHDV' AND tech_code <> 'not_selected'),
f AS (SELECT CASE WHEN contains(tech_code, 'BEV') THEN 'BEV' ELSE tech_code END AS tech_code, technology FROM freight_tech_map),
p AS (SELECT DISTINCT tech_code, technology FROM f WHERE tech_code IN (SELECT tech_code FROM d))
SELECT d.vehicle_class, d.powertrain, d.tech_code,
       CASE WHEN d.powertrain = 'SplitHEV' THEN 'Hybrid Liquids' ELSE p.technology END AS technology, 'Freight' AS sector
FROM d LEFT JOIN p ON d.tech_code IS NOT DISTINCT FROM p.tech_code
WHERE NOT coalesce(contains(d.powertrain, 'EREVPHEV'), FALSE)"""

CROSSWALK_AMBIGUITY = _with(XW_DETAILS, XW_PAIRS, XW_RAW) + """SELECT powertrain, count(DISTINCT technology) AS n_technologies,
       coalesce(list_sort(list_distinct(list(technology) FILTER (WHERE technology IS NOT NULL))), []) AS technologies
FROM xw_raw GROUP BY powertrain
HAVING count(DISTINCT technology) >= 2 OR count(*) > count(technology)"""

PREPARE_SOURCE = _with(*PREPARED) + "SELECT * FROM prepared"

SIM_GRID = _with(*SIM_GRID_CTES) + f"SELECT {_PKS}, year, value FROM sim_grid"

BUILD_SERIES = _with(*SERIES) + f"SELECT {_PKS}, year, value FROM series"

NORMALIZE_TARGET = _with(*TARGET_NORM) + "SELECT * FROM target_norm"

COMPARE_SOURCES = _with(*PAIRED) + f"""SELECT {SERIES_KEYS}, year, 'sim' AS source, sim_value AS value FROM paired
UNION ALL SELECT {SERIES_KEYS}, year, 'target', target_value FROM paired"""

SOURCE_GAP_BY_YEAR = _with(*PAIRED) + f"""SELECT {SERIES_KEYS}, year, sim_value, target_value,
       target_value / NULLIF(sim_value, 0) AS ratio FROM paired"""

ANCHOR_RATIOS = _with(*RATIOS) + "SELECT * FROM ratios"

ANCHOR_GAP_CHECK = _with(*RATIOS) + f"""SELECT DISTINCT s.region, s.sector, s.mode, s.size_class, s.technology, s.fuel, s.variable,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ratios q WHERE {_nse('s', 'q', _SK)}) THEN 'missing' ELSE 'null' END AS reason
FROM series s
WHERE s.progress = 'Low' AND s.year <= 2023 AND s.variable <> 'Capital costs (other)'
  AND NOT EXISTS (SELECT 1 FROM ratios r WHERE {_nse('s', 'r', _SK)} AND r.ratio IS NOT NULL)"""

SPLICE_SERIES = _with(*SPLICED) + "SELECT * FROM spliced"

# The splice on yearly steps from 2015 to 2050, in dollars of 2022, joined in 2025, with target years filled in between.
_YEARLY = {
    GRID: "range(2015, 2051)",
    "WHERE year = 2005)": "WHERE year = 2022)",
    "FROM paired WHERE year = 2023": "FROM paired WHERE year = 2025",
    "s.year <= 2023": "s.year <= 2025",
    "2005$/veh": "2022$/veh",
    "SELECT " + SERIES_KEYS + ", year, target_value AS value FROM paired WHERE year <> 2023": f"""
  SELECT {SERIES_KEYS}, y AS year,
         CASE WHEN y = k.year THEN k.value ELSE k.value + (next_value - k.value) * ((y - k.year)::DOUBLE / (next_year - k.year)) END AS value
  FROM (SELECT DISTINCT {SERIES_KEYS} FROM series WHERE progress = 'Low') s
  JOIN (SELECT size_class AS c, technology AS t, variable AS v, year, value,
               lead(year) OVER (PARTITION BY size_class, technology, variable ORDER BY year) AS next_year,
               lead(value) OVER (PARTITION BY size_class, technology, variable ORDER BY year) AS next_value
        FROM target_norm WHERE scenario = 'Mid' AND value IS NOT NULL) k
    ON s.size_class IS NOT DISTINCT FROM k.c AND s.technology IS NOT DISTINCT FROM k.t AND s.variable = k.v
  JOIN (SELECT unnest(range(2026, 2051)) AS y) g ON y = k.year OR (y > k.year AND y < next_year)""",
}


def _replaced(text: str, changes: dict[str, str]) -> str:
    for old, new in changes.items():
        text = text.replace(old, new)
    return text


YEARLY_ASSUMPTIONS = _replaced(_with(*SPLICED), _YEARLY) + f"SELECT year, {BASE_KEYS}, value FROM update_rows"

PIVOT_DUPLICATE_CHECK = _with(*SPLICED) + f"""SELECT {BASE_KEYS}, year, count(*) AS n FROM update_rows GROUP BY ALL HAVING count(*) > 1"""

WIDE_UPDATE_TABLE = _with(*WIDE) + "SELECT * FROM wide"

ASSUMPTIONS_TABLE = _with(*WIDE) + f"""SELECT * FROM base_assumptions b WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE {_BASE_MATCH})
UNION ALL SELECT * FROM wide"""

BASE_ROWS_KEPT = _with(*WIDE) + f"""SELECT * FROM base_assumptions b WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE {_BASE_MATCH})"""

UPSERT_REPORT = _with(*WIDE) + f"""SELECT w.{BASE_KEYS.replace(', ', ', w.')},
       CASE WHEN count(b.ucd_region) > 0 THEN 'replace' ELSE 'insert' END AS action, count(b.ucd_region) AS removed
FROM wide w LEFT JOIN base_assumptions b ON {_BASE_MATCH}
GROUP BY ALL"""

ASSUMPTIONS_CHANGES = _with(*WIDE, f"""base_means AS (
  SELECT {BASE_KEYS}, {", ".join(f"avg(y{y}) AS y{y}" for y in YEARS)} FROM base_assumptions GROUP BY ALL)""") + "\nUNION ALL\n".join(
    f"""SELECT w.{BASE_KEYS.replace(', ', ', w.')}, {y} AS year, b.y{y} AS base_value, w.y{y} AS new_value,
       w.y{y} / NULLIF(b.y{y}, 0) AS ratio
FROM wide w JOIN base_means b ON {_BASE_MATCH}""" for y in YEARS)

TREND_PANELS = _with(*SPLICED) + """SELECT variable, ucd_technology, size_class,
       list({'year': year, 'value': value} ORDER BY year) AS points
FROM spliced WHERE size_class IS DISTINCT FROM 'Light Truck and SUV'
GROUP BY ALL"""

SCENARIO_FACTORS = _with(*TARGET_FACTORS) + "SELECT * FROM target_factors"

SOURCE_SCENARIO_FACTORS = _with(*SOURCE_FACTORS) + "SELECT * FROM source_factors"

COMPARE_FACTORS = _with(*SOURCE_FACTORS, *TARGET_FACTORS) + """SELECT s.subsector, s.technology, t.year, s.variable, 'sim' AS source, s.adj_factor AS value
FROM source_factors s JOIN target_factors t ON s.supplysector = t.supplysector AND CAST(s.value AS INTEGER) = t.year
  AND s.subsector = t.subsector AND s.technology = t.technology AND s.variable = t.variable
UNION ALL
SELECT s.subsector, s.technology, t.year, s.variable, 'target', t.factor_advanced
FROM source_factors s JOIN target_factors t ON s.supplysector = t.supplysector AND CAST(s.value AS INTEGER) = t.year
  AND s.subsector = t.subsector AND s.technology = t.technology AND s.variable = t.variable"""

CONTROL_TABLE = _with(*CONTROL) + "SELECT * FROM control"

FACTOR_RANGES = _with(*TARGET_FACTORS) + """SELECT scenario, variable, count(*) AS n_rows, count(*) - count(factor) AS n_null,
       min(factor) AS min_factor, max(factor) AS max_factor
FROM (SELECT 'HiTech' AS scenario, variable, factor_advanced AS factor FROM target_factors WHERE year <> 2023
      UNION ALL SELECT 'IRA', variable, factor_conservative FROM target_factors WHERE year <> 2023)
GROUP BY ALL"""

CONTROL_RULE_CONFLICTS = _with(*CONTROL) + """SELECT scenario, supplysector, subsector, technology, variable, value,
       count(*) AS n_rows, count(DISTINCT adj_factor) AS n_factors
FROM control GROUP BY ALL HAVING count(*) >= 2"""

PROGRESS_PAIR_CHECK = _with(*SERIES) + f"""SELECT h.region, h.sector, h.mode, h.size_class, h.technology, h.fuel, h.variable, h.year,
       count(l.year) AS n_low
FROM series h LEFT JOIN series l ON l.progress = 'Low' AND {_nse('h', 'l', _SK)} AND h.year = l.year
WHERE h.progress = 'High'
GROUP BY ALL HAVING count(l.year) <> 1"""

SERIES_COVERAGE = _with(*SIM_GRID_CTES) + f"""SELECT {_PKS}, count(*) AS n_years, count(value) AS n_known,
       min(CASE WHEN value IS NOT NULL THEN year END) AS first_known,
       max(CASE WHEN value IS NOT NULL THEN year END) AS last_known, count(value) >= 2 AS filled
FROM sim_grid GROUP BY ALL"""

HIERARCHY_GAP_CHECK = _with(*SERIES, *TARGET_NORM[1:]) + """, classes AS (
  SELECT DISTINCT 'target' AS source, size_class FROM target_norm
  UNION SELECT DISTINCT 'sim', size_class FROM series),
parents AS (
  SELECT size_class, count(*) AS matches, count(rev_size_class) AS named FROM size_class_map
  WHERE ucd_region = 'USA' AND mode = 'LDV_4W' GROUP BY size_class)
SELECT source, size_class, matches, problem FROM (
  SELECT c.source, c.size_class, coalesce(p.matches, 0) AS matches,
         CASE WHEN coalesce(p.matches, 0) = 0 THEN 'missing' WHEN p.matches > 1 THEN 'repeated' WHEN p.named = 0 THEN 'null' END AS problem
  FROM classes c LEFT JOIN parents p ON c.size_class = p.size_class)
WHERE problem IS NOT NULL"""

TARGET_SCENARIO_WIDE = _with(*TARGET_NORM) + """SELECT year, size_class, technology, variable,
       max(CASE WHEN scenario = 'Mid' THEN value END) AS mid,
       max(CASE WHEN scenario = 'Advanced' THEN value END) AS advanced,
       max(CASE WHEN scenario = 'Conservative' THEN value END) AS conservative
FROM target_norm WHERE scenario IN ('Mid', 'Advanced', 'Conservative') GROUP BY ALL"""

REPEATED_RUNS = """SELECT run_id, count(*) AS copies, min(exported_at) AS first_export, max(exported_at) AS last_export
FROM sim_vehicles GROUP BY run_id HAVING count(*) >= 2"""

SIM_CELL_MEANS = f"""SELECT model_year, vehicle_class, powertrain, progress, performance, count(*) AS n_runs,
       {_strict_avg('msrp_2023usd')} AS mean_msrp, {_strict_avg('fe_mpgge')} AS mean_fe_mpgge,
       {_strict_avg('elec_wh_per_mile')} AS mean_elec_wh_per_mile
FROM sim_vehicles GROUP BY ALL"""

LOOKUP_TECHNOLOGY = _with(*XW) + """SELECT s.run_id, s.model_year, s.vehicle_class, s.powertrain, x.technology, x.sector
FROM sim_vehicles s LEFT JOIN crosswalk x ON s.powertrain IS NOT DISTINCT FROM x.powertrain"""

SIM_ROW_METRICS = _with(DEFLATE, *XW) + f"""SELECT run_id, model_year, size_class, technology, fuel, price_2005, price_2005 * 0.09::DOUBLE AS other_cost,
       CASE WHEN fuel = 'Electricity' THEN CASE WHEN elec_wh_per_mile <> 0 THEN elec_wh_per_mile * 0.0036::DOUBLE / 1.60934::DOUBLE END
            WHEN fuel IS NOT NULL THEN {_economy_intensity('fe_mpgge')} END AS intensity
FROM (SELECT s.run_id, s.model_year, {_size_class('s.vehicle_class')} AS size_class, x.technology, {_fuel('x.technology')} AS fuel,
             s.msrp_2023usd * (SELECT f23 FROM deflate) AS price_2005, s.fe_mpgge, s.elec_wh_per_mile
      FROM sim_vehicles s LEFT JOIN crosswalk x ON s.powertrain IS NOT DISTINCT FROM x.powertrain)"""

SIM_REJECTS = _with(*XW) + f"""SELECT reason, count(*) AS n_rows, count(*) FILTER (WHERE msrp_2023usd IS NULL) AS n_null_price
FROM (SELECT msrp_2023usd,
             CASE WHEN progress IS NULL OR progress NOT IN ('Low', 'High') THEN 'progress'
                  WHEN performance IS NULL OR performance <> 'Base' THEN 'performance'
                  WHEN powertrain IS NULL OR powertrain NOT IN (SELECT powertrain FROM crosswalk WHERE powertrain IS NOT NULL) THEN 'powertrain'
                  WHEN {_size_class('vehicle_class')} IS NULL THEN 'unmapped_class'
                  ELSE 'selected' END AS reason
      FROM sim_vehicles)
GROUP BY reason"""

TARGET_REJECTS = f"""SELECT reason, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM (SELECT value,
             CASE WHEN vehicle_weight_category IS DISTINCT FROM 'Light Duty' THEN 'weight_category'
                  WHEN metric IS NULL OR metric NOT IN ('Modeled Vehicle Price (2022$)', 'Fuel Economy (mi/gge)') THEN 'metric'
                  WHEN vehicle_detail IS NULL OR vehicle_detail NOT IN ({_DETAIL_LIST}) THEN 'detail'
                  WHEN {_size_class('vehicle_class')} IS NULL THEN 'unmapped_class'
                  ELSE 'selected' END AS reason
      FROM target_vehicles)
GROUP BY reason"""

CLASS_RECODE_SUMMARY = f"""SELECT 'sim' AS source, vehicle_class AS raw_class, {_size_class('vehicle_class')} AS size_class, count(*) AS n_rows
FROM sim_vehicles GROUP BY vehicle_class
UNION ALL
SELECT 'target', vehicle_class, {_size_class('vehicle_class')}, count(*)
FROM target_vehicles WHERE vehicle_weight_category = 'Light Duty' GROUP BY vehicle_class"""

DETAIL_RECODE_SUMMARY = f"""SELECT vehicle_detail,
       CASE WHEN contains(vehicle_detail, 'Battery Electric Vehicle') THEN 'BEV'
            WHEN vehicle_detail = 'Hydrogen Fuel Cell Electric Vehicle' THEN 'FCEV'
            WHEN vehicle_detail = 'Gasoline Power Split Hybrid Electric Vehicle' THEN 'Hybrid Liquids'
            WHEN vehicle_detail = 'Gasoline ICE Vehicle (spark ignition with turbo)' THEN 'Liquids'
            WHEN vehicle_detail = 'Compressed Natural Gas Conventional Vehicle' THEN 'NG' END AS technology,
       coalesce(vehicle_detail IN ({_DETAIL_LIST}), FALSE) AS selected, count(*) AS n_rows
FROM target_vehicles GROUP BY vehicle_detail"""

DEFLATE_TARGET_PRICES = _with(DEFLATE) + """SELECT vehicle_weight_category, scenario, year, vehicle_class, vehicle_detail, sample_id,
       value * (SELECT f22 FROM deflate) AS price_2005
FROM target_vehicles WHERE metric = 'Modeled Vehicle Price (2022$)'"""

BASE_LONG = "\nUNION ALL\n".join(f"SELECT {BASE_KEYS}, {y} AS year, y{y} AS value FROM base_assumptions" for y in YEARS)

BASE_KEY_REPEATS = f"""SELECT {BASE_KEYS}, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT {BASE_KEYS}, {YEAR_COLS}, count(*) AS copies FROM base_assumptions GROUP BY ALL)
GROUP BY ALL HAVING sum(copies) >= 2"""

_BASE_LONG_MEANS = f"""base_series AS (
  {" UNION ALL ".join(f"SELECT {BASE_KEYS}, {y} AS year, avg(y{y}) AS value FROM base_assumptions GROUP BY ALL" for y in YEARS)})"""

INTERPOLATE_INNER = _with(_BASE_LONG_MEANS, _fill("base_series", BASE_KEYS, False, "filled")) + "SELECT * FROM filled"

FILL_BASE_GAPS = _with(_BASE_LONG_MEANS, _fill("base_series", BASE_KEYS, True, "filled")) + "SELECT * FROM filled"

BASE_PARENT_MEANS = f"""SELECT b.ucd_region, b.ucd_sector, m.rev_mode, m.rev_size_class, b.ucd_technology, b.ucd_fuel, b.variable, b.unit,
       count(*) AS n_rows, {", ".join(_strict_avg(f"b.y{y}") + f" AS y{y}" for y in YEARS)}
FROM base_assumptions b JOIN size_class_map m ON b.ucd_region = m.ucd_region AND b.mode = m.mode AND b.size_class = m.size_class
GROUP BY ALL"""

READ_SIM_EXPORT = """SELECT model_year, vehicle_class, powertrain, progress, performance, curb_weight_kg, msrp_2023usd, fe_mpgge,
       elec_wh_per_mile FROM sim_vehicles"""
READ_TARGET_CSV = "SELECT * FROM target_vehicles"
READ_ANNOTATED_RULES = "SELECT * FROM scenario_rules"
READ_BASE_ANNOTATED = "SELECT * FROM base_assumptions"


def _text_field(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'NA' WHEN regexp_matches({col}, '[,\"\\r\\n]') OR starts_with({col}, '#') OR {col} = '' "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END")


def _double_field(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'NA' WHEN {col} = floor({col}) AND abs({col}) < 1e15 "
            f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END")


WRITE_ANNOTATED_RULES = _with(*CONTROL) + f"""SELECT line, count(*) AS copies FROM (
  SELECT concat_ws(',', {_text_field('scenario')}, {_text_field('supplysector')}, {_text_field('subsector')},
                   {_text_field('technology')}, {_text_field('variable')}, {_text_field('value')},
                   {_double_field('adj_factor')}, coalesce(CAST(rule_number AS VARCHAR), 'NA')) AS line
  FROM control)
GROUP BY line"""

LATE_EXPORTS = """WITH f AS (SELECT study, min(exported_at) AS first_export FROM sim_vehicles GROUP BY study)
SELECT s.study, count(*) AS n_rows, min(f.first_export) AS first_export,
       count(*) FILTER (WHERE s.exported_at > f.first_export + INTERVAL 20 DAY) AS n_late,
       max((epoch_us(s.exported_at) - epoch_us(f.first_export)) / 86400000000.0) AS max_delay_days
FROM sim_vehicles s JOIN f ON s.study = f.study
GROUP BY s.study"""

# ---- trucks, reviews and the high-progress table ------------------------------------

HIGH_PROGRESS_SPLICE = ASSUMPTIONS_TABLE.replace("'Low'", "'High'").replace("'Mid'", "'Advanced'")

FREIGHT_SERIES = _with(DEFLATE, f"freight AS ({FREIGHT_CROSSWALK})", """prepared AS (
  SELECT s.progress, s.model_year,
         CASE WHEN gross_weight_t <= 3.5 THEN 'Truck (0-3.5t)' WHEN gross_weight_t <= 16 THEN 'Truck (3.5-16t)'
              WHEN gross_weight_t > 16 THEN 'Truck (>16t)' END AS size_class,
         x.technology, x.sector, s.msrp_2023usd * (SELECT f23 FROM deflate) AS price, s.fe_mpgge, s.elec_wh_per_mile
  FROM sim_trucks s JOIN freight x ON s.powertrain IS NOT DISTINCT FROM x.powertrain
  WHERE s.progress IN ('Low', 'High') AND s.performance = 'Base')""",
    *[cte.replace("'LDV_4W'", "'Truck'") for cte in SERIES[len(PREPARED):]]) + f"SELECT {_PKS}, year, value FROM series"

_INTENSITY = ("CASE WHEN fuel = 'Electricity' THEN elec_wh_per_mile * 0.0036::DOUBLE / 1.60934::DOUBLE ELSE "
              + _economy_intensity("fe_mpgge") + " END")

MASKED_GAPS = _with(*SERIES, f"""run_values AS (
  SELECT * EXCLUDE (price, fe_mpgge, elec_wh_per_mile), 'Capital costs (purchase)' AS variable, price AS value FROM measures
  UNION ALL SELECT * EXCLUDE (price, fe_mpgge, elec_wh_per_mile), 'Capital costs (other)', price * 0.09::DOUBLE FROM measures
  UNION ALL SELECT * EXCLUDE (price, fe_mpgge, elec_wh_per_mile), 'intensity', {_INTENSITY} FROM measures)""", f"""cells AS (
  SELECT {_PKS}, year, count(*) AS n_rows, count(*) - count(value) AS n_failed, avg(value) AS good_mean
  FROM run_values GROUP BY ALL HAVING count(value) < count(*))""") + f"""SELECT c.*, s.value AS filled_value
FROM cells c LEFT JOIN series s ON {_nse('c', 's', [*_PK, 'year'])}"""

SERIES_VINTAGES = _with(*PREPARED[:-2], PREPARED[-2].replace("s.run_id,", "s.run_id, s.exported_at,"), """exported AS (
  SELECT * FROM prep0 UNION ALL SELECT * REPLACE ('Light Truck and SUV' AS size_class) FROM prep0 WHERE size_class = 'Large Car')""",
    f"""run_values AS (
  SELECT *, {_fuel('technology')} AS fuel FROM exported)""", f"""long_values AS (
  SELECT progress, size_class, technology, 'Capital costs (purchase)' AS variable, model_year,
         date_trunc('month', exported_at)::DATE AS vintage, price AS value FROM run_values
  UNION ALL SELECT progress, size_class, technology, 'intensity', model_year, date_trunc('month', exported_at)::DATE, {_INTENSITY}
  FROM run_values)""", """months AS (
  SELECT progress, size_class, technology, variable, model_year, vintage, count(*) AS n_new FROM long_values GROUP BY ALL)""",
    f"""vintages AS (
  SELECT m.progress, m.size_class, m.technology, m.variable, m.model_year, m.vintage, m.n_new, count(*) AS n_runs,
         {_strict_avg('v.value')} AS value
  FROM months m JOIN long_values v
    ON {_nse('m', 'v', ['progress', 'size_class', 'technology', 'variable', 'model_year'])} AND v.vintage <= m.vintage
  GROUP BY ALL)""") + """SELECT *, value / NULLIF(lag(value) OVER (
  PARTITION BY progress, size_class, technology, variable, model_year ORDER BY vintage), 0) AS ratio FROM vintages"""

SCENARIO_VALUES = _with(*WIDE, *[cte for cte in TARGET_FACTORS if cte not in WIDE], f"""published AS (
  SELECT * FROM base_assumptions b WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE {_BASE_MATCH})
  UNION ALL SELECT {BASE_KEYS}, {YEAR_COLS} FROM wide)""", f"""cells AS (
  SELECT * FROM (SELECT * FROM published WHERE ucd_region = 'USA' AND mode = 'LDV_4W'
    AND variable IN ('intensity', 'Capital costs (purchase)')) UNPIVOT INCLUDE NULLS (base_value FOR y IN ({YEAR_COLS})))""") + """
SELECT n.scenario, c.ucd_sector, c.size_class, h.rev_size_class AS subsector, c.ucd_technology, c.ucd_fuel, c.variable, c.unit,
       c.y[2:]::INTEGER AS year, c.base_value,
       CASE n.scenario WHEN 'HiTech' THEN f.factor_advanced ELSE f.factor_conservative END AS adj_factor,
       c.base_value * coalesce(CASE n.scenario WHEN 'HiTech' THEN f.factor_advanced ELSE f.factor_conservative END, 1) AS value
FROM cells c CROSS JOIN (VALUES ('HiTech'), ('IRA')) n(scenario)
LEFT JOIN hier h ON c.size_class = h.size_class
LEFT JOIN target_factors f ON f.year = c.y[2:]::INTEGER AND f.subsector = h.rev_size_class AND f.technology = c.ucd_technology
  AND f.variable = CASE c.variable WHEN 'intensity' THEN 'coefficient' ELSE 'input.cost' END"""

_UNROUNDED = {f"round_even({name} / NULLIF(mid, 0), 3)": f"{name} / NULLIF(mid, 0)" for name in ("advanced", "conservative")}
_PER_DRAW = {
    "SELECT scenario, year": "SELECT sample_id, scenario, year",
    "SELECT t.year": "SELECT t.sample_id, t.year",
    "SELECT year, 'trn": "SELECT sample_id, year, 'trn",
}
_POOLED_FACTORS = _replaced(_with(*TARGET_FACTORS), _UNROUNDED)
FACTOR_SPREAD = f"""WITH draws AS ({_replaced(_POOLED_FACTORS, _PER_DRAW)} SELECT * FROM target_factors),
pooled AS ({_POOLED_FACTORS} SELECT * FROM target_factors),
of_draws AS (
  SELECT 'HiTech' AS scenario, year, subsector, technology, variable, factor_advanced AS factor FROM draws
  UNION ALL SELECT 'IRA', year, subsector, technology, variable, factor_conservative FROM draws),
of_all AS (
  SELECT 'HiTech' AS scenario, year, subsector, technology, variable, factor_advanced AS pooled FROM pooled
  UNION ALL SELECT 'IRA', year, subsector, technology, variable, factor_conservative FROM pooled)
SELECT d.scenario, d.year, d.subsector, d.technology, d.variable, count(factor) AS n_draws, quantile_cont(factor, 0.05) AS low,
       quantile_cont(factor, 0.5) AS median, quantile_cont(factor, 0.95) AS high, any_value(pooled) AS pooled
FROM of_draws d JOIN of_all a USING (scenario, year, subsector, technology, variable)
WHERE d.year <> 2023 GROUP BY ALL"""

_OTHER_KEYS = ", ".join(BASE_KEY_LIST[1:])
REGIONAL_ASSUMPTIONS = f"""WITH published AS ({ASSUMPTIONS_TABLE}),
changes AS (SELECT {_OTHER_KEYS}, year, ratio AS value FROM ({ASSUMPTIONS_CHANGES})),
{_fill("changes", _OTHER_KEYS, True, "ratios")},
wide_ratios AS (
  SELECT {_OTHER_KEYS}, {", ".join(f"max(CASE WHEN year = {y} THEN value END) AS r{y}" for y in YEARS)}
  FROM ratios WHERE value IS NOT NULL GROUP BY ALL)
SELECT p.{BASE_KEYS.replace(", ", ", p.")}, {", ".join(f"p.y{y} * coalesce(r.r{y}, 1) AS y{y}" for y in YEARS)}
FROM published p LEFT JOIN wide_ratios r ON p.ucd_region IS DISTINCT FROM 'USA' AND {_nse("p", "r", BASE_KEY_LIST[1:])}"""
