"""Plain-SQL statements of what the planning queries return.

Each constant is a standalone query over the raw extract tables, registered as
views under their own names (``dispo_export``, ``group_master``, ...). They are
written in a portable SQL dialect (run with DuckDB in the tests) as a second,
independent statement of each query's result: the Spark plans are optimised
differently (pre-aggregation, multiplicities instead of fan-out copies), and the
tests compare both on the same data.

The planning week is derived the same way as in the queries: the first week of
the disposition export.
"""

from __future__ import annotations

# ---- shared fragments ----------------------------------------------------

_MONDAY_OF_LABEL = (
    "CAST(date_trunc('week', make_date(CAST(regexp_extract({c}, 'W(\\d+)\\.(\\d{{4}})', 2) AS INTEGER), 1, 4)) AS DATE)"
    " + 7 * (CAST(regexp_extract({c}, 'W(\\d+)\\.(\\d{{4}})', 1) AS INTEGER) - 1)"
)

_CALENDAR = f"""
weeks AS (
  SELECT DISTINCT {_MONDAY_OF_LABEL.format(c='week_label')} AS week_start
  FROM dispo_export WHERE regexp_matches(week_label, 'W\\d+\\.\\d{{4}}')
),
cal AS (SELECT min(week_start) AS as_of, max(week_start) AS horizon_end FROM weeks)"""

_CLEAN_DISPO = f"""
dcells AS (
  SELECT DISTINCT ON (src_file, src_row, col_idx)
         src_file, src_row, col_idx, codenumber, figure, week_label, qty_text
  FROM dispo_export
),
drows AS (
  SELECT src_file, src_row FROM dcells GROUP BY src_file, src_row
  HAVING count(codenumber) + count(figure) + count(qty_text) > 0
),
clean_dispo AS (
  SELECT c.src_file, c.src_row,
         replace(c.codenumber, '''', '') AS codenumber,
         replace(c.figure, '''', '') AS measure,
         {_MONDAY_OF_LABEL.format(c='c.week_label')} AS week_start,
         CASE WHEN c.qty_text IS NULL OR trim(replace(c.qty_text, '''', '')) = '' THEN CAST(0 AS BIGINT)
              ELSE CAST(trunc(CAST(trim(replace(c.qty_text, '''', '')) AS DECIMAL(38, 10))) AS BIGINT)
         END AS qty
  FROM dcells c JOIN drows r ON c.src_file = r.src_file AND c.src_row = r.src_row
)"""

_MAPPING = """
mapping AS (
  SELECT DISTINCT group_code, component, codenumber, group_description, group_status FROM group_master
),
dwg AS (
  SELECT c.src_file, c.src_row, c.codenumber, m.group_code, m.group_description,
         c.measure, c.week_start, c.qty
  FROM clean_dispo c LEFT JOIN mapping m ON c.codenumber = m.codenumber
),
group_rows AS (
  SELECT DISTINCT group_code, group_description FROM group_master WHERE group_code IS NOT NULL
)"""

_LINES = """
pcells AS (
  SELECT DISTINCT ON (src_file, src_row, col_idx) *
  FROM supply_plan
  WHERE factory = 'CZ' AND week_header >= (SELECT as_of FROM cal)
    AND qty IS NOT NULL AND qty <> 0
),
comp_groups AS (
  SELECT DISTINCT component, group_code FROM group_master WHERE component IS NOT NULL
),
tag_kinds AS (
  SELECT 'confirmed' AS kind, ': C' AS frag UNION ALL SELECT 'requested', ':B'
),
lines AS (
  SELECT k.kind, g.group_code, p.component, p.supplier, p.week_header AS etd_week, p.qty,
         CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS shipment_id,
         CAST(NULL AS VARCHAR) AS comment, CAST(NULL AS DATE) AS eta_week,
         CAST(NULL AS BOOLEAN) AS in_sap, p.src_file, p.src_row
  FROM pcells p
  JOIN tag_kinds k ON contains(p.date_tag, k.frag)
  JOIN comp_groups g ON g.component = p.component
)"""


def _flows(dedupe: bool) -> str:
    if dedupe:
        src = """
cn_groups AS (
  SELECT DISTINCT codenumber, group_code, group_description FROM group_master
  WHERE codenumber IS NOT NULL AND group_code IS NOT NULL
),
dfacts AS (
  SELECT g.group_code, g.group_description, c.measure, c.week_start, c.qty
  FROM clean_dispo c JOIN cn_groups g ON c.codenumber = g.codenumber
),"""
        keys = "group_code, group_description"
        join_stock = """ON s.group_code = grid.group_code
    AND s.group_description IS NOT DISTINCT FROM grid.group_description"""
        join_d = """ON d.group_code = grid.group_code AND d.week_start = grid.week_start
    AND d.group_description IS NOT DISTINCT FROM grid.group_description"""
    else:
        src = """
dfacts AS (
  SELECT group_code, measure, week_start, qty FROM dwg WHERE group_code IS NOT NULL
),"""
        keys = "group_code"
        join_stock = "ON s.group_code = grid.group_code"
        join_d = "ON d.group_code = grid.group_code AND d.week_start = grid.week_start"
    return f"""{src}
stock AS (
  SELECT {keys}, sum(qty) AS stock FROM dfacts
  WHERE measure = 'Stock' AND week_start = (SELECT as_of FROM cal) GROUP BY {keys}
),
dflows AS (
  SELECT {keys}, week_start,
         sum(CASE WHEN measure = 'NetForecast' THEN qty END) AS forecast,
         sum(CASE WHEN measure = 'CustOrders CDD' THEN qty END) AS orders_cdd,
         sum(CASE WHEN measure = 'CustOrders RDD' THEN qty END) AS orders_rdd
  FROM dfacts GROUP BY {keys}, week_start
),
sflows AS (
  SELECT group_code, etd_week AS week_start,
         sum(CASE WHEN kind = 'confirmed' THEN qty END) AS confirmed,
         sum(CASE WHEN kind = 'requested' THEN qty END) AS requested
  FROM lines WHERE group_code IS NOT NULL GROUP BY group_code, etd_week
),
grid AS (SELECT g.group_code, g.group_description, w.week_start FROM group_rows g, weeks w),
flows AS (
  SELECT grid.group_code, grid.group_description, grid.week_start,
         CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
         CAST(coalesce(d.forecast, 0) AS BIGINT) AS forecast,
         CAST(coalesce(d.orders_cdd, 0) AS BIGINT) AS orders_cdd,
         CAST(coalesce(d.orders_rdd, 0) AS BIGINT) AS orders_rdd,
         CAST(coalesce(f.confirmed, 0) AS DOUBLE) AS confirmed,
         CAST(coalesce(f.requested, 0) AS DOUBLE) AS requested
  FROM grid
  LEFT JOIN stock s {join_stock}
  LEFT JOIN dflows d {join_d}
  LEFT JOIN sflows f ON f.group_code = grid.group_code AND f.week_start = grid.week_start
)"""


_BALANCES = """
scen AS (
  SELECT * FROM (VALUES ('Forecast_confirmed'), ('Forecast_requested'), ('Healthy_stock_forecast'),
                        ('Orders_CDD_confirmed'), ('Orders_RDD_confirmed')) t(scenario)
),
net AS (
  SELECT f.group_code, f.group_description, f.week_start, f.stock, s.scenario,
         CASE s.scenario
           WHEN 'Forecast_confirmed' THEN f.confirmed - f.forecast - f.orders_rdd
           WHEN 'Forecast_requested' THEN f.requested - f.forecast - f.orders_rdd
           WHEN 'Orders_CDD_confirmed' THEN f.confirmed - f.orders_cdd
           WHEN 'Orders_RDD_confirmed' THEN f.confirmed - f.orders_rdd
         END AS net
  FROM flows f, scen s
),
bal AS (
  SELECT group_code, group_description, scenario, week_start,
         CASE WHEN scenario <> 'Healthy_stock_forecast' THEN
           CAST(stock + sum(net) OVER (PARTITION BY group_code, group_description, scenario
                                       ORDER BY week_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         END AS balance
  FROM net
),
balances AS (
  SELECT group_code, group_description, scenario, week_start,
         'W' || CAST(weekofyear(week_start) AS VARCHAR) || '.' || CAST(year(week_start) AS VARCHAR) AS week_label,
         balance,
         balance < 0 AS is_negative,
         coalesce(min(CASE WHEN week_start < (SELECT as_of FROM cal) + 7 * 19 THEN balance END)
                  OVER (PARTITION BY group_code, group_description, scenario) < 0, false) AS negative_balance,
         CAST(NULL AS VARCHAR) AS comments
  FROM bal
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


# ---- disposition ---------------------------------------------------------

CLEAN_DISPOSITION_SQL = _with(_CLEAN_DISPO) + """
SELECT src_file, src_row, codenumber, measure, week_start, qty FROM clean_dispo"""

DISPOSITION_WITH_GROUPS_SQL = _with(_CLEAN_DISPO, _MAPPING) + """
SELECT src_file, src_row, codenumber, group_code, group_description, measure, week_start, qty
FROM dwg"""

PLANNED_RECEIPTS_SQL = _with(_CLEAN_DISPO, _MAPPING) + """
SELECT codenumber, group_code, group_description, week_start AS eta_week, qty
FROM dwg WHERE measure = 'Supply LP' AND qty <> 0"""

OPENING_STOCK_BY_GROUP_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING) + """
SELECT g.group_code, g.group_description, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock
FROM group_rows g LEFT JOIN (
  SELECT group_code, sum(qty) AS stock FROM dwg
  WHERE measure = 'Stock' AND week_start = (SELECT as_of FROM cal) GROUP BY group_code
) s USING (group_code)"""

SCENARIO_GRID_SQL = _with(_CALENDAR) + """
SELECT g.group_code, g.group_description, s.scenario, w.week_start
FROM (SELECT DISTINCT group_code, group_description FROM group_master WHERE group_code IS NOT NULL) g,
     (VALUES ('Forecast_confirmed'), ('Forecast_requested'), ('Healthy_stock_forecast'),
             ('Orders_CDD_confirmed'), ('Orders_RDD_confirmed')) s(scenario),
     weeks w"""

# ---- supply schedule -----------------------------------------------------

BUILD_SUPPLY_SCHEDULE_SQL = _with(_CALENDAR, _LINES) + """
SELECT * FROM lines"""

UNCOUNTED_SUPPLY_SQL = _with(_CALENDAR, _LINES) + """
SELECT kind, group_code, component, supplier, etd_week, qty, src_file, src_row, 'after_horizon' AS reason
FROM lines WHERE etd_week > (SELECT horizon_end FROM cal)
UNION ALL
SELECT kind, group_code, component, supplier, etd_week, qty, src_file, src_row, 'no_group'
FROM lines WHERE group_code IS NULL"""

_LOOKUP = """
placed AS (
  SELECT group_code, component, codenumber, group_description, group_status, min(src_row) AS first_row
  FROM group_master GROUP BY ALL
),
lookup AS (
  SELECT component, arg_max_null(codenumber, first_row) AS codenumber
  FROM placed WHERE component IS NOT NULL GROUP BY component
),
labelled AS (
  SELECT l.kind, l.group_code, l.component, l.supplier, l.etd_week,
         'W' || CAST(weekofyear(l.etd_week) AS VARCHAR) || '.' || CAST(year(l.etd_week) AS VARCHAR) AS week_label,
         k.codenumber, l.qty, l.src_file, l.src_row
  FROM lines l LEFT JOIN lookup k ON l.component = k.component
)"""

LABEL_SUPPLY_SCHEDULE_SQL = _with(_CALENDAR, _LINES, _LOOKUP) + """
SELECT * FROM labelled"""

LEGACY_WEEK_LABEL_MISMATCH_SQL = _with(_CALENDAR, _LINES, _LOOKUP) + """
SELECT kind, etd_week, week_label,
       'W' || CAST(weekofyear(etd_week) AS VARCHAR) || '.' || CAST(isoyear(etd_week) AS VARCHAR) AS iso_label,
       count(*) AS n_lines, sum(qty) AS qty
FROM labelled
GROUP BY kind, etd_week, week_label
HAVING week_label <> iso_label"""

COMPONENT_CODENUMBER_LOOKUP_SQL = """
WITH placed AS (
  SELECT group_code, component, codenumber, group_description, group_status, min(src_row) AS first_row
  FROM group_master GROUP BY ALL
)
SELECT component, arg_max_null(codenumber, first_row) AS codenumber,
       count(DISTINCT codenumber) AS n_codenumbers
FROM placed WHERE component IS NOT NULL GROUP BY component"""

SUPPLIER_CONCENTRATION_SQL = _with(_CALENDAR, _LINES) + """
, per AS (
  SELECT group_code, supplier, sum(qty) AS q FROM lines
  WHERE kind = 'confirmed' AND group_code IS NOT NULL GROUP BY group_code, supplier
)
SELECT group_code, count(DISTINCT supplier) AS n_suppliers, sum(q) AS total_qty,
       arg_max_null(supplier, struct_pack(q := q, s := supplier)) AS top_supplier,
       max(q) AS top_qty,
       CASE WHEN sum(q) > 0 THEN max(q) / sum(q) END AS top_share
FROM per GROUP BY group_code"""

SUPPLY_PLAN_REJECTS_SQL = _with(_CALENDAR) + """
, judged AS (
  SELECT p.*,
    CASE
      WHEN p.factory IS NULL OR p.factory <> 'CZ' THEN 1
      WHEN p.date_tag IS NULL OR NOT (contains(p.date_tag, ': C') OR contains(p.date_tag, ':B')) THEN 2
      WHEN NOT EXISTS (SELECT 1 FROM group_master g WHERE g.component = p.component) THEN 3
      WHEN p.week_header >= (SELECT as_of FROM cal) AND p.qty <> 0 THEN 5
      ELSE 4
    END AS step
  FROM supply_plan p
)
SELECT src_file, src_row, max(component) AS component, max(factory) AS factory,
       max(date_tag) AS date_tag, max(supplier) AS supplier,
       ['factory', 'tag', 'no_group', 'no_quantity'][max(step)] AS reason
FROM judged GROUP BY src_file, src_row HAVING max(step) < 5"""

# ---- balances ------------------------------------------------------------

WEEKLY_FLOWS_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False)) + """
SELECT * FROM flows"""

PROJECTED_BALANCES_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False),
                               _BALANCES) + """
SELECT * FROM balances"""

PROJECTED_BALANCES_DEDUPE_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(True),
                                      _BALANCES) + """
SELECT * FROM balances"""

_FLAGS = """
flags AS (
  SELECT group_code, group_description, scenario,
         bool_or(negative_balance) AS negative_balance,
         min(CASE WHEN week_start < (SELECT as_of FROM cal) + 7 * 19 THEN balance END) AS min_balance_19,
         min(CASE WHEN balance < 0 THEN week_start END) AS first_short_week,
         max(CASE WHEN week_start = (SELECT horizon_end FROM cal) THEN balance END) AS closing_balance
  FROM balances GROUP BY group_code, group_description, scenario
)"""

SHORTAGE_FLAGS_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False), _BALANCES,
                           _FLAGS) + """
SELECT * FROM flags"""

SHORTAGE_FLAGS_AS_SAVED_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False),
                                    _BALANCES) + """
SELECT group_code, group_description, scenario,
       coalesce(min(CASE WHEN week_start < (SELECT as_of FROM cal) + 14 THEN balance END) < 0, false)
         AS negative_balance
FROM balances GROUP BY group_code, group_description, scenario"""

NET_REQUIREMENTS_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False),
                             _BALANCES) + """
, cum AS (
  SELECT group_code, group_description, week_start, balance,
         max(greatest(0.0, -balance)) OVER (PARTITION BY group_code, group_description ORDER BY week_start
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_requirement
  FROM balances WHERE scenario = 'Forecast_confirmed'
),
needs AS (
  SELECT *, cumulative_requirement - coalesce(lag(cumulative_requirement) OVER
           (PARTITION BY group_code, group_description ORDER BY week_start), 0.0) AS net_requirement
  FROM cum
)
SELECT * FROM needs WHERE net_requirement > 0"""

SHORT_GROUP_COMPONENTS_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False),
                                   _BALANCES, _FLAGS) + """
SELECT f.group_code, f.group_description, p.component, p.codenumber, f.first_short_week, f.min_balance_19
FROM flags f
JOIN (SELECT DISTINCT group_code, component, codenumber FROM group_master) p ON p.group_code = f.group_code
WHERE f.scenario = 'Forecast_confirmed' AND f.negative_balance"""

# ---- allocation, overview, audits ------------------------------------------

ALLOCATION_DEMAND_SQL = _with(_CALENDAR, _CLEAN_DISPO) + """
, triples AS (SELECT DISTINCT component, codenumber, group_code FROM group_master),
joined AS (
  SELECT c.measure, c.week_start, c.qty, t.component
  FROM clean_dispo c LEFT JOIN triples t ON c.codenumber = t.codenumber
),
dem AS (
  SELECT component, week_start, sum(qty) AS gross FROM joined
  WHERE measure IN ('NetForecast', 'CustOrders RDD') AND component IS NOT NULL
  GROUP BY component, week_start
),
stk AS (
  SELECT component, qty AS stock FROM joined
  WHERE measure = 'Stock' AND week_start = (SELECT as_of FROM cal) AND component IS NOT NULL
)
SELECT d.component, d.week_start, s.stock, CAST(d.gross AS BIGINT) AS gross_demand
FROM dem d LEFT JOIN stk s ON d.component = s.component"""

OVERVIEW_DISPOSITION_SQL = _with(_CLEAN_DISPO) + """
SELECT t.group_code, t.group_description, c.codenumber, c.measure, c.week_start, c.qty, c.src_file, c.src_row
FROM clean_dispo c
LEFT JOIN (SELECT DISTINCT codenumber, group_code, group_description FROM group_master) t
  ON c.codenumber = t.codenumber
WHERE c.measure IN ('Stock', 'CustOrders CDD', 'CustOrders RDD', 'NetForecast', 'Supply LP')"""

GROUP_CONFIRMED_SUPPLY_SQL = _with(_CALENDAR, _LINES) + """
SELECT k.codenumber, l.group_code, l.component, l.supplier, l.etd_week, l.qty, l.src_file, l.src_row
FROM lines l
LEFT JOIN (SELECT DISTINCT codenumber, component FROM group_master WHERE component IS NOT NULL) k
  ON l.component = k.component
WHERE l.kind = 'confirmed'"""

BOM_MATRIX_SQL = """
SELECT group_code, soi_status, soi, component_status, codenumber, sum(coalesce(usage, 0.0)) AS usage
FROM group_master
WHERE group_code IS NOT NULL AND soi_status IS NOT NULL AND soi IS NOT NULL
  AND component_status IS NOT NULL AND codenumber IS NOT NULL
GROUP BY group_code, soi_status, soi, component_status, codenumber"""

GROUP_INDEX_SQL = """
SELECT DISTINCT group_code, group_description, group_status FROM group_master"""

MASTER_FANOUT_SQL = """
SELECT codenumber, count(*) AS n_mapping_rows, count(DISTINCT group_code) AS n_groups
FROM (SELECT DISTINCT group_code, component, codenumber, group_description, group_status
      FROM group_master WHERE codenumber IS NOT NULL)
GROUP BY codenumber HAVING count(*) > 1"""

UNMAPPED_DISPOSITION_SQL = _with(_CLEAN_DISPO) + """
SELECT codenumber, count(DISTINCT (src_file, src_row)) AS n_rows, count(DISTINCT src_file) AS n_files
FROM clean_dispo
WHERE codenumber IS NOT NULL
  AND codenumber NOT IN (SELECT codenumber FROM group_master WHERE codenumber IS NOT NULL)
GROUP BY codenumber"""

DISPO_LOAD_AUDIT_SQL = """
WITH blank AS (
  SELECT src_file, count(*) AS n FROM (
    SELECT src_file, src_row FROM dispo_export GROUP BY src_file, src_row
    HAVING count(codenumber) + count(figure) + count(qty_text) = 0) GROUP BY src_file
)
SELECT d.src_file, count(DISTINCT d.src_row) AS n_rows,
       count(DISTINCT (d.src_row, d.col_idx)) AS n_cells,
       count(*) AS n_landed, count(DISTINCT d.loaded_at) AS n_loads,
       min(d.loaded_at) AS first_loaded_at, max(d.loaded_at) AS last_loaded_at,
       coalesce(any_value(b.n), 0) AS blank_rows
FROM dispo_export d LEFT JOIN blank b ON b.src_file = d.src_file
GROUP BY d.src_file"""

# ---- option forecast and demand rates --------------------------------------

_OPTION_FORECAST = """
fc AS (
  SELECT src_file, src_row, product_code AS soi, measure, col_idx, period_header, qty
  FROM option_forecast WHERE contains(period_header, '[')
),
fci AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY src_file, src_row ORDER BY col_idx) - 1 AS INTEGER)
           AS period_idx
  FROM fc
),
per_option AS (
  SELECT g.group_code, p.soi, p.measure, p.average_5mth, p.src_file, p.src_row
  FROM (
    SELECT src_file, src_row, any_value(soi) AS soi, any_value(measure) AS measure,
           round_even(avg(qty) FILTER (WHERE period_idx BETWEEN 1 AND 5), 0) AS average_5mth
    FROM fci GROUP BY src_file, src_row
  ) p
  LEFT JOIN (SELECT DISTINCT soi, group_code FROM group_master WHERE soi IS NOT NULL) g
    ON p.soi = g.soi
)"""

CLEAN_OPTION_FORECAST_SQL = _with(_OPTION_FORECAST) + """
SELECT src_file, src_row, soi, measure, period_idx, period_header AS period_label, qty FROM fci"""

DEMAND_RATE_BY_OPTION_SQL = _with(_OPTION_FORECAST) + """
SELECT * FROM per_option"""

DEMAND_RATE_BY_GROUP_SQL = _with(_OPTION_FORECAST) + """
SELECT group_code, sum(coalesce(average_5mth, 0.0)) AS average_5mth
FROM per_option WHERE group_code IS NOT NULL GROUP BY group_code"""

DEMAND_RATE_BY_GROUP_MEASURE_SQL = _with(_OPTION_FORECAST) + """
SELECT group_code, measure, sum(coalesce(average_5mth, 0.0)) AS average_5mth, count(*) AS n_rows
FROM per_option WHERE group_code IS NOT NULL GROUP BY group_code, measure"""

UNMAPPED_OPTIONS_SQL = """
SELECT product_code AS soi, count(DISTINCT (src_file, src_row)) AS n_rows
FROM option_forecast
WHERE product_code IS NOT NULL
  AND product_code NOT IN (SELECT soi FROM group_master WHERE soi IS NOT NULL)
GROUP BY product_code"""

# ---- attach rates ------------------------------------------------------------

_FISCAL_MONTH = (
    "make_date(2000 + CAST(substring({l}, 7) AS INTEGER)"
    " + CASE WHEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],"
    " left({l}, 3)) < 4 THEN 1 ELSE 0 END,"
    " list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], left({l}, 3)), 1)"
)
_LABEL = "substring(month_header, 29, length(month_header) - 29)"

_ATTACH = f"""
attach_rows AS (
  SELECT * REPLACE (
    coalesce(system_submodel, max(system_submodel) OVER (PARTITION BY src_file, src_row)) AS system_submodel,
    coalesce(measure, max(measure) OVER (PARTITION BY src_file, src_row)) AS measure)
  FROM attach_export
),
attach_clean AS (
  SELECT src_file, src_row, system_submodel AS system, system_status, soi_code AS soi,
         soi_sales_text AS soi_description, soi_status, av_comment, measure,
         {_FISCAL_MONTH.format(l=_LABEL)} AS month_start,
         coalesce(rate, 0.0) AS rate
  FROM attach_rows
  WHERE system_submodel IS NOT NULL AND NOT contains(system_submodel, ' CS')
),
keyed AS (
  SELECT * REPLACE (substring(replace(system, ' ', '_'), 1, 31) AS system) FROM attach_clean
)"""

CLEAN_ATTACH_RATES_SQL = _with(_ATTACH) + """
SELECT * FROM attach_clean"""

ATTACH_MONTHS_SQL = f"""
SELECT month_header, {_LABEL} AS label,
       {_FISCAL_MONTH.format(l=_LABEL)} AS month_start,
       2000 + CAST(substring({_LABEL}, 7) AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT month_header FROM attach_export)"""

SYSTEM_INDEX_SQL = _with(_ATTACH) + """
SELECT DISTINCT system, system_status FROM keyed"""

SYSTEM_NAME_COLLISIONS_SQL = _with(_ATTACH) + """
SELECT substring(replace(system, ' ', '_'), 1, 31) AS system_key,
       count(DISTINCT system) AS n_names, count(DISTINCT (src_file, src_row)) AS n_rows
FROM attach_clean GROUP BY 1 HAVING count(DISTINCT system) >= 2"""

EXCLUDED_CS_SYSTEMS_SQL = """
SELECT system_submodel, count(DISTINCT (src_file, src_row)) AS n_rows
FROM attach_export
WHERE system_submodel IS NOT NULL AND contains(system_submodel, ' CS')
GROUP BY system_submodel"""

_STATS = """
avg(rate) FILTER (WHERE {w3}) AS average_3_mth,
avg(rate) FILTER (WHERE {w6}) AS average_6_mth,
median(rate) FILTER (WHERE {w3}) AS median_3_mth,
median(rate) FILTER (WHERE {w6}) AS median_6_mth"""

FORECAST_CHECK_SQL = _with(_CALENDAR, _ATTACH) + """
, cur AS (SELECT CAST(date_trunc('month', as_of) AS DATE) AS m FROM cal),
asis AS (
  SELECT k.*, k.month_start >= CAST(c.m - INTERVAL 3 MONTH AS DATE) AND k.month_start < c.m AS w3,
         k.month_start >= CAST(c.m - INTERVAL 6 MONTH AS DATE) AND k.month_start < c.m AS w6
  FROM keyed k, cur c WHERE k.measure = 'Attach Rate As Is'
),
freq AS (
  SELECT src_file, src_row, rate, count(*) FILTER (WHERE w3) AS c3, count(*) FILTER (WHERE w6) AS c6
  FROM asis GROUP BY src_file, src_row, rate
),
modes AS (
  SELECT src_file, src_row,
         first(rate ORDER BY c3 DESC, rate) FILTER (WHERE c3 > 0) AS mode_3_mth,
         first(rate ORDER BY c6 DESC, rate) FILTER (WHERE c6 > 0) AS mode_6_mth
  FROM freq GROUP BY src_file, src_row
),
stats AS (
  SELECT src_file, src_row, any_value(system) AS system, any_value(soi) AS soi,
         any_value(soi_description) AS soi_description, any_value(soi_status) AS soi_status,
         any_value(av_comment) AS av_comment,
""" + _STATS.format(w3="w3", w6="w6") + """
  FROM asis GROUP BY src_file, src_row
),
ovr AS (
  SELECT src_file, src_row, any_value(system) AS system, any_value(soi) AS soi,
         max(rate) FILTER (WHERE month_start = (SELECT m FROM cur)) AS actual_ar
  FROM keyed WHERE measure = 'Attach Rate Override' GROUP BY src_file, src_row
)
SELECT s.system, s.soi, s.soi_description, s.soi_status, s.av_comment, o.actual_ar,
       s.average_3_mth, s.average_6_mth, s.median_3_mth, s.median_6_mth,
       m.mode_3_mth, m.mode_6_mth, s.src_file, s.src_row,
       o.src_file AS override_src_file, o.src_row AS override_src_row
FROM stats s JOIN modes m USING (src_file, src_row)
JOIN ovr o ON o.system = s.system AND o.soi = s.soi"""

ROLLING_ATTACH_STATS_SQL = _with(_ATTACH) + """
, bounds AS (SELECT min(month_start) AS lo, max(month_start) AS hi FROM (
    SELECT """ + _FISCAL_MONTH.format(l=_LABEL) + """ AS month_start
    FROM (SELECT DISTINCT month_header FROM attach_export))),
cells AS (SELECT * FROM attach_clean WHERE measure = 'Attach Rate As Is'),
targets AS (
  SELECT DISTINCT month_start AS m FROM cells, bounds
  WHERE month_start >= CAST(lo + INTERVAL 6 MONTH AS DATE) AND month_start <= hi
),
vals AS (
  SELECT c.src_file, c.src_row, c.system, c.soi, t.m, c.rate,
         c.month_start >= CAST(t.m - INTERVAL 3 MONTH AS DATE) AS w3, TRUE AS w6
  FROM cells c JOIN targets t
    ON c.month_start >= CAST(t.m - INTERVAL 6 MONTH AS DATE) AND c.month_start < t.m
),
freq AS (
  SELECT src_file, src_row, m, rate, count(*) FILTER (WHERE w3) AS c3, count(*) AS c6
  FROM vals GROUP BY src_file, src_row, m, rate
),
modes AS (
  SELECT src_file, src_row, m,
         first(rate ORDER BY c3 DESC, rate) FILTER (WHERE c3 > 0) AS mode_3_mth,
         first(rate ORDER BY c6 DESC, rate) AS mode_6_mth
  FROM freq GROUP BY src_file, src_row, m
),
stats AS (
  SELECT src_file, src_row, m, any_value(system) AS system, any_value(soi) AS soi,
""" + _STATS.format(w3="w3", w6="w6") + """
  FROM vals GROUP BY src_file, src_row, m
)
SELECT s.src_file, s.src_row, s.system, s.soi, s.m AS month_start,
       s.average_3_mth, s.average_6_mth, s.median_3_mth, s.median_6_mth,
       o.mode_3_mth, o.mode_6_mth
FROM stats s JOIN modes o USING (src_file, src_row, m)"""

# ---- schedule edits ----------------------------------------------------------

_EDITS = """
ed AS (SELECT DISTINCT ON (edit_id) * FROM schedule_edits),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sheet, group_code, component, supplier, etd_week
                               ORDER BY edited_at DESC, edit_id DESC) AS rk
  FROM ed
  WHERE group_code IS NOT NULL AND component IS NOT NULL AND supplier IS NOT NULL
),
applied AS (
  SELECT l.kind, l.group_code, l.component, l.supplier, l.etd_week, l.qty,
         w.status, w.shipment_id, w.comment, w.eta_week,
         CASE w.in_sap WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS in_sap,
         w.edit_id AS last_edit_id, l.src_file, l.src_row
  FROM lines l
  LEFT JOIN (SELECT * FROM ranked WHERE rk = 1) w
    ON w.sheet = 'supply_' || l.kind AND w.group_code = l.group_code AND w.component = l.component
   AND w.supplier = l.supplier AND w.etd_week = l.etd_week
)"""

APPLY_SCHEDULE_EDITS_SQL = _with(_CALENDAR, _LINES, _EDITS) + """
SELECT * FROM applied"""

CONFIRMED_SUPPLY_BY_STATUS_SQL = _with(_CALENDAR, _LINES, _EDITS) + """
SELECT group_code, status, count(*) AS n_lines, sum(qty) AS qty
FROM applied WHERE kind = 'confirmed' GROUP BY group_code, status"""

CONFIRMED_RECEIPTS_BY_ETA_SQL = _with(_CALENDAR, _LINES, _EDITS) + """
SELECT group_code, coalesce(CAST(date_trunc('week', eta_week) AS DATE), etd_week) AS arrival_week,
       sum(qty) AS qty, count(*) AS n_lines, count(eta_week) AS n_with_eta
FROM applied WHERE kind = 'confirmed' GROUP BY 1, 2"""

CHECK_TRACKING_VALUES_SQL = """
WITH ed AS (SELECT DISTINCT ON (edit_id) * FROM schedule_edits WHERE sheet = 'supply_confirmed')
SELECT edit_id, 'status' AS "column", status AS value FROM ed
WHERE status IS NOT NULL AND status NOT IN ('Shipped', 'Open_WH', 'Delivered', 'Other')
UNION ALL
SELECT edit_id, 'in_sap', in_sap FROM ed
WHERE in_sap IS NOT NULL AND in_sap NOT IN ('True', 'False')"""

LATE_EDITS_SQL = """
WITH ed AS (SELECT DISTINCT ON (edit_id) * FROM schedule_edits)
SELECT e.edit_id, e.sheet, e.group_code, e.component, e.supplier, e.etd_week, e.edited_at, e.loaded_at,
       CAST(floor((epoch_us(e.loaded_at) - epoch_us(e.edited_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ed e
WHERE EXISTS (
  SELECT 1 FROM ed f
  WHERE f.sheet IS NOT DISTINCT FROM e.sheet AND f.group_code IS NOT DISTINCT FROM e.group_code
    AND f.component IS NOT DISTINCT FROM e.component AND f.supplier IS NOT DISTINCT FROM e.supplier
    AND f.etd_week IS NOT DISTINCT FROM e.etd_week
    AND (f.edited_at > e.edited_at OR (f.edited_at = e.edited_at AND f.edit_id > e.edit_id))
    AND f.loaded_at < e.loaded_at)"""

SCHEDULE_EDIT_LAG_SQL = """
WITH ed AS (SELECT DISTINCT ON (edit_id) * FROM schedule_edits),
late AS (
  SELECT e.edit_id FROM ed e
  WHERE EXISTS (
    SELECT 1 FROM ed f
    WHERE f.sheet IS NOT DISTINCT FROM e.sheet AND f.group_code IS NOT DISTINCT FROM e.group_code
      AND f.component IS NOT DISTINCT FROM e.component AND f.supplier IS NOT DISTINCT FROM e.supplier
      AND f.etd_week IS NOT DISTINCT FROM e.etd_week
      AND (f.edited_at > e.edited_at OR (f.edited_at = e.edited_at AND f.edit_id > e.edit_id))
      AND f.loaded_at < e.loaded_at)
)
SELECT ed.edited_by, CAST(date_trunc('week', CAST(ed.edited_at AS DATE)) AS DATE) AS edit_week,
       count(*) AS n_edits,
       avg((epoch_us(ed.loaded_at) - epoch_us(ed.edited_at)) / 1000000.0) AS mean_lag_seconds,
       max((epoch_us(ed.loaded_at) - epoch_us(ed.edited_at)) / 1000000.0) AS max_lag_seconds,
       CAST(count(late.edit_id) AS BIGINT) AS n_late
FROM ed LEFT JOIN late ON late.edit_id = ed.edit_id
GROUP BY 1, 2"""

SCHEDULE_EDITS_LATEST_SQL = """
WITH ed AS (SELECT DISTINCT ON (edit_id) * FROM schedule_edits),
ranked AS (
  SELECT *, row_number() OVER w AS rk, count(*) OVER (PARTITION BY sheet, group_code, component, supplier, etd_week) AS n_edits
  FROM ed
  WINDOW w AS (PARTITION BY sheet, group_code, component, supplier, etd_week ORDER BY edited_at DESC, edit_id DESC)
)
SELECT sheet, group_code, component, supplier, etd_week, status, shipment_id, comment, eta_week, in_sap,
       edited_by, edited_at, edit_id, n_edits
FROM ranked WHERE rk = 1"""

# ---- purchase orders -----------------------------------------------------------

VENDOR_CODE_LOOKUP_SQL = """
SELECT vendor, arg_max_null(code, src_row) AS code, count(DISTINCT code) AS n_codes,
       CASE WHEN arg_max_null(code, src_row) IS NOT NULL
            THEN '000' || CAST(arg_max_null(code, src_row) AS VARCHAR) END AS vendor_number
FROM vendor_codes WHERE vendor IS NOT NULL GROUP BY vendor"""

PO_VENDOR_CHECK_SQL = """
SELECT vendor, count(*) AS n_lines FROM po_requests
WHERE vendor IS NOT NULL AND vendor NOT IN (SELECT vendor FROM vendor_codes WHERE vendor IS NOT NULL)
GROUP BY vendor"""

PURCHASE_ORDERS_SQL = _with(_CALENDAR) + """
, codes AS (SELECT vendor, arg_max_null(code, src_row) AS code FROM vendor_codes
            WHERE vendor IS NOT NULL GROUP BY vendor)
SELECT 'C1' AS CCN, 'M1' AS MAS_LOC, 'R1' AS REQUEST_DIV,
       strftime((SELECT as_of FROM cal), '%Y/%m/%d') AS PLACED_DATE,
       p.requestor AS REQUESTOR, '000' || CAST(c.code AS VARCHAR) AS VENDOR, 'P1' AS PUR_LOC,
       p.pr_item AS PR_ITEM, ' ' AS PR_REVISION, strftime(p.reqd_date, '%Y/%m/%d') AS REQD_DATE,
       CAST(p.order_qty AS DOUBLE) AS ORDER_QTY, ' ' AS FJ_SEIBAN, 'D1' AS DELIVERY,
       'I1' AS INSPECTION, ' ' AS APPLY_SEC_CODE, p.vendor AS vendor_name, p.src_file, p.src_row
FROM po_requests p LEFT JOIN codes c ON p.vendor = c.vendor"""

DAYS_OF_SUPPLY_BY_WEEK_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False), _BALANCES,
                                   _OPTION_FORECAST) + """
, rate AS (
  SELECT group_code, sum(coalesce(average_5mth, 0.0)) AS average_5mth
  FROM per_option WHERE group_code IS NOT NULL GROUP BY group_code
)
SELECT b.group_code, b.group_description, b.week_start, b.balance,
       coalesce(r.average_5mth, 0.0) AS demand_per_month,
       CASE WHEN r.average_5mth > 0 THEN b.balance / (r.average_5mth / 30.0) END AS days_of_supply
FROM balances b LEFT JOIN rate r ON b.group_code = r.group_code
WHERE b.scenario = 'Forecast_confirmed'"""

# ---- scarce parts, receipts and suppliers --------------------------------------

_USAGE = """
option_usage AS (
  SELECT soi, codenumber, max(usage) AS usage FROM (
    SELECT soi, codenumber, group_code, sum(coalesce(usage, 0.0)) AS usage
    FROM group_master WHERE soi IS NOT NULL AND codenumber IS NOT NULL GROUP BY ALL)
  GROUP BY soi, codenumber
)"""

ALLOCATION_PROPOSAL_SQL = _with(_CALENDAR, _CLEAN_DISPO) + """
, figures AS (
  SELECT p.component, c.measure, c.week_start, c.qty
  FROM clean_dispo c
  JOIN (SELECT DISTINCT component, codenumber FROM group_master WHERE component IS NOT NULL) p USING (codenumber)
),
demand AS (
  SELECT component, week_start, CAST(sum(qty) AS BIGINT) AS gross_demand FROM figures
  WHERE measure IN ('NetForecast', 'CustOrders RDD') GROUP BY component, week_start
),
opening AS (
  SELECT component, CAST(sum(qty) AS BIGINT) AS stock FROM figures
  WHERE measure = 'Stock' AND week_start = (SELECT as_of FROM cal) GROUP BY component
),
earlier AS (
  SELECT d.component, d.week_start, coalesce(o.stock, 0) AS opening_stock, d.gross_demand,
         coalesce((SELECT sum(greatest(e.gross_demand, 0)) FROM demand e
                   WHERE e.component = d.component AND e.week_start < d.week_start), 0) AS taken
  FROM demand d LEFT JOIN opening o ON o.component = d.component
),
split AS (
  SELECT *, least(greatest(gross_demand, 0), greatest(greatest(opening_stock, 0) - taken, 0)) AS allocated FROM earlier
)
SELECT component, week_start, opening_stock, gross_demand, CAST(allocated AS BIGINT) AS allocated,
       CAST(greatest(gross_demand, 0) - allocated AS BIGINT) AS uncovered
FROM split"""

CLEAR_TO_BUILD_SQL = _with(_CALENDAR, _CLEAN_DISPO, _USAGE) + """
, needs AS (
  SELECT u.soi, u.codenumber, greatest(coalesce(sum(c.qty), 0), 0) AS stock,
         floor(greatest(coalesce(sum(c.qty), 0), 0) / u.usage) AS units
  FROM option_usage u
  LEFT JOIN clean_dispo c ON c.codenumber = u.codenumber AND c.measure = 'Stock' AND c.week_start = (SELECT as_of FROM cal)
  WHERE u.usage > 0 GROUP BY u.soi, u.codenumber, u.usage
)
SELECT soi, CAST(min(units) AS BIGINT) AS buildable, first(codenumber ORDER BY units, codenumber) AS limiting_codenumber,
       CAST(first(stock ORDER BY units, codenumber) AS BIGINT) AS limiting_stock, count(*) AS n_codenumbers
FROM needs GROUP BY soi"""

OPTION_DEMAND_VS_ERP_FORECAST_SQL = _with(_CALENDAR, _CLEAN_DISPO, _USAGE) + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', week_start) AS DATE) AS month_start FROM weeks),
forecast AS (
  SELECT product_code AS soi, measure, qty,
         CAST(strptime(regexp_extract(period_header, '\\[(.*)\\]', 1), '%b %Y') AS DATE) AS month_start
  FROM option_forecast WHERE contains(period_header, '[')
),
need AS (
  SELECT u.codenumber, f.measure, f.month_start, sum(coalesce(f.qty, 0) * u.usage) AS option_need
  FROM forecast f JOIN option_usage u ON u.soi = f.soi SEMI JOIN months m ON m.month_start = f.month_start
  GROUP BY u.codenumber, f.measure, f.month_start
),
erp AS (
  SELECT codenumber, CAST(date_trunc('month', week_start) AS DATE) AS month_start, CAST(sum(qty) AS BIGINT) AS qty
  FROM clean_dispo WHERE measure = 'NetForecast' GROUP BY ALL
)
SELECT n.codenumber, n.measure, n.month_start, n.option_need, coalesce(e.qty, 0) AS erp_forecast,
       n.option_need - coalesce(e.qty, 0) AS difference
FROM need n LEFT JOIN erp e ON e.codenumber = n.codenumber AND e.month_start = n.month_start"""

ERP_RECEIPTS_VS_SUPPLIER_PLAN_SQL = _with(_CALENDAR, _CLEAN_DISPO, _LINES, _EDITS) + """
, both_sides AS (
  SELECT g.group_code, c.week_start AS arrival_week, c.qty AS erp, 0.0 AS confirmed, 0.0 AS in_sap
  FROM clean_dispo c
  JOIN (SELECT DISTINCT codenumber, group_code FROM group_master WHERE group_code IS NOT NULL) g ON g.codenumber = c.codenumber
  WHERE c.measure = 'Supply LP' AND c.qty <> 0
  UNION ALL
  SELECT group_code, coalesce(CAST(date_trunc('week', eta_week) AS DATE), etd_week), 0, qty, CASE WHEN in_sap THEN qty ELSE 0 END
  FROM applied WHERE kind = 'confirmed' AND group_code IS NOT NULL
),
weekly AS (
  SELECT group_code, arrival_week, CAST(sum(erp) AS BIGINT) AS erp_qty, CAST(sum(confirmed) AS DOUBLE) AS confirmed_qty,
         CAST(sum(in_sap) AS DOUBLE) AS in_sap_qty
  FROM both_sides, cal WHERE arrival_week BETWEEN as_of AND horizon_end GROUP BY group_code, arrival_week
)
SELECT *, (SELECT sum(e.confirmed_qty - e.erp_qty) FROM weekly e
           WHERE e.group_code = w.group_code AND e.arrival_week <= w.arrival_week) AS open_difference
FROM weekly w"""

UNCONFIRMED_REQUESTS_SQL = _with(_CALENDAR) + """
, cells AS (
  SELECT DISTINCT ON (src_file, src_row, col_idx) * FROM supply_plan
  WHERE factory = 'CZ' AND week_header >= (SELECT as_of FROM cal) AND qty <> 0
    AND (contains(date_tag, ': C') OR contains(date_tag, ':B'))
),
weekly AS (
  SELECT component, supplier, week_header AS etd_week,
         sum(CASE WHEN contains(date_tag, ':B') THEN qty ELSE 0 END) AS requested,
         sum(CASE WHEN contains(date_tag, ': C') THEN qty ELSE 0 END) AS confirmed
  FROM cells GROUP BY ALL
)
SELECT *, (SELECT sum(e.requested - e.confirmed) FROM weekly e
           WHERE e.component IS NOT DISTINCT FROM w.component AND e.supplier IS NOT DISTINCT FROM w.supplier
             AND e.etd_week <= w.etd_week) AS open_qty
FROM weekly w"""

ETA_SLIPPAGE_BY_SUPPLIER_SQL = _with(_CALENDAR, _LINES, _EDITS) + """
, slips AS (
  SELECT supplier, eta_week, datediff('day', date_trunc('week', etd_week), date_trunc('week', eta_week)) // 7 AS slip
  FROM applied WHERE kind = 'confirmed'
)
SELECT supplier, count(*) AS n_lines, count(eta_week) AS n_with_eta, avg(slip) AS avg_slip_weeks,
       min(slip) AS min_slip_weeks, max(slip) AS max_slip_weeks
FROM slips GROUP BY supplier"""

ATTACH_RATE_BACKTEST_SQL = ROLLING_ATTACH_STATS_SQL.replace("SELECT s.src_file", """, rolled AS (
SELECT s.src_file""", 1) + """
), """ + _CALENDAR.strip() + """,
whole AS (
  SELECT * REPLACE (coalesce(soi, max(soi) OVER (PARTITION BY src_file, src_row)) AS soi) FROM keyed
),
pairs AS (
  SELECT a.src_file, a.src_row, a.system, a.month_start, a.rate AS actual, o.rate AS planned
  FROM whole a JOIN whole o ON o.system = a.system AND o.soi = a.soi AND o.month_start = a.month_start, cal
  WHERE a.measure = 'Attach Rate As Is' AND o.measure = 'Attach Rate Override'
    AND a.month_start >= CAST(date_trunc('month', as_of) - INTERVAL 13 MONTH AS DATE) AND a.month_start < date_trunc('month', as_of)
),
predictions AS (
  SELECT system, method, actual, predicted FROM (
    SELECT p.system, p.actual, p.planned AS override, r.average_3_mth, r.average_6_mth, r.median_3_mth, r.median_6_mth,
           r.mode_3_mth, r.mode_6_mth
    FROM pairs p JOIN rolled r USING (src_file, src_row, month_start))
  UNPIVOT (predicted FOR method IN (override, average_3_mth, average_6_mth, median_3_mth, median_6_mth, mode_3_mth, mode_6_mth))
)
SELECT system, method, count(*) AS n, avg(abs(predicted - actual)) AS mean_abs_error, avg(predicted) AS mean_predicted,
       avg(actual) AS mean_actual
FROM predictions GROUP BY system, method"""

SHORTAGE_WORKLIST_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False), _BALANCES, _FLAGS) + """
SELECT c.group_code, c.group_description, c.first_short_week, -c.min_balance_19 AS missing_qty,
       NOT r.negative_balance AS requested_covers
FROM flags c JOIN flags r ON r.group_code = c.group_code AND r.group_description IS NOT DISTINCT FROM c.group_description
WHERE c.scenario = 'Forecast_confirmed' AND r.scenario = 'Forecast_requested' AND c.negative_balance"""


RESCHEDULE_PROPOSAL_SQL = _with(_CALENDAR, _CLEAN_DISPO, _MAPPING, _LINES, _flows(False)) + """
, needs AS (
  SELECT group_code, week_start, sum(demand) OVER (PARTITION BY group_code ORDER BY week_start) - stock AS needed
  FROM (SELECT DISTINCT group_code, week_start, stock, forecast + orders_rdd AS demand FROM flows)
),
placed AS (
  SELECT *, coalesce(sum(qty) OVER (PARTITION BY group_code ORDER BY etd_week, src_file, src_row
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM lines WHERE kind = 'confirmed' AND group_code IS NOT NULL
),
judged AS (
  SELECT *, (SELECT min(n.week_start) FROM needs n WHERE n.group_code = p.group_code AND n.needed > p.earlier) AS need_week
  FROM placed p WHERE qty > 0
)
SELECT group_code, component, supplier, etd_week, qty, need_week, datediff('day', etd_week, need_week) // 7 AS shift_weeks,
       CASE WHEN need_week < etd_week THEN 'pull_in' WHEN need_week > etd_week THEN 'push_out'
            WHEN need_week = etd_week OR etd_week > horizon_end THEN 'keep' ELSE 'cancel' END AS action, src_file, src_row
FROM judged, cal"""

PURCHASE_PROPOSAL_SQL = _with(_CALENDAR, _CLEAN_DISPO) + """
, changes AS (
  SELECT codenumber, week_start, CASE WHEN measure IN ('NetForecast', 'CustOrders RDD') THEN -qty ELSE qty END AS change
  FROM clean_dispo, cal
  WHERE codenumber IS NOT NULL AND (measure IN ('NetForecast', 'CustOrders RDD', 'Supply LP') OR measure = 'Stock' AND week_start = as_of)
  UNION ALL
  SELECT pr_item, greatest(CAST(date_trunc('week', reqd_date) AS DATE), as_of), order_qty FROM po_requests, cal
  WHERE reqd_date IS NOT NULL AND order_qty IS NOT NULL AND pr_item IN (SELECT codenumber FROM clean_dispo)
),
balance AS (
  SELECT w.codenumber, w.week_start, (SELECT sum(c.change) FROM changes c WHERE c.codenumber = w.codenumber AND c.week_start <= w.week_start) AS balance
  FROM (SELECT DISTINCT codenumber, week_start FROM changes, cal WHERE week_start <= horizon_end) w
),
short AS (
  SELECT *, coalesce(greatest(-min(balance) OVER (PARTITION BY codenumber ORDER BY week_start
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS covered
  FROM balance
),
vendors AS (SELECT replace(codenumber, '''', '') AS codenumber, min(vendor_name) AS vendor FROM dispo_export GROUP BY ALL)
SELECT v.vendor, n.vendor_number, s.codenumber AS pr_item, s.week_start AS reqd_date, CAST(-s.balance - s.covered AS DOUBLE) AS order_qty
FROM short s LEFT JOIN vendors v ON v.codenumber = s.codenumber LEFT JOIN (""" + VENDOR_CODE_LOOKUP_SQL + """) n ON n.vendor = v.vendor
WHERE -s.balance > s.covered"""

# What the shared build plan starts from: each option's forecast and needed code numbers with their stock.
OPTION_NEEDS_SQL = _with(_CALENDAR, _CLEAN_DISPO, _USAGE) + """
, wanted AS (
  SELECT product_code AS soi, measure, sum(qty) AS forecast_qty FROM option_forecast
  WHERE contains(period_header, '[') GROUP BY ALL HAVING sum(qty) > 0
),
stock AS (
  SELECT codenumber, sum(qty) AS stock FROM clean_dispo, cal WHERE measure = 'Stock' AND week_start = as_of GROUP BY codenumber
)
SELECT w.soi, w.measure, u.codenumber, w.forecast_qty, u.usage, CAST(greatest(coalesce(s.stock, 0), 0) AS DOUBLE) AS stock
FROM wanted w JOIN option_usage u ON u.soi = w.soi AND u.usage > 0 LEFT JOIN stock s ON s.codenumber = u.codenumber"""

CURRENT_SHORTAGES_SQL = f"""
WITH figures AS (SELECT DISTINCT group_code, week_start, stock, forecast + orders_rdd AS demand FROM ({WEEKLY_FLOWS_SQL})),
span AS (SELECT min(week_start) AS first_week, max(week_start) AS last_week FROM figures),
arrivals AS (
  SELECT group_code, greatest(coalesce(CAST(date_trunc('week', eta_week) AS DATE), etd_week), first_week) AS week_start, qty
  FROM ({APPLY_SCHEDULE_EDITS_SQL}), span WHERE kind = 'confirmed'
),
balances AS (
  SELECT group_code, week_start, stock - sum(demand) OVER (PARTITION BY group_code ORDER BY week_start)
         + coalesce((SELECT sum(qty) FROM arrivals a WHERE a.group_code = f.group_code AND a.week_start <= f.week_start), 0) AS balance
  FROM figures f
)
SELECT group_code, min(balance) FILTER (week_start < first_week + 7 * 19) < 0 AS negative_balance,
       CAST(min(balance) FILTER (week_start < first_week + 7 * 19) AS DOUBLE) AS min_balance_19,
       min(week_start) FILTER (balance < 0) AS first_short_week,
       CAST(max(balance) FILTER (week_start = last_week) AS DOUBLE) AS closing_balance
FROM balances, span GROUP BY group_code"""
