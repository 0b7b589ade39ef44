"""Reference SQL (DuckDB dialect) for the report stages and reports.

Each constant states, over the seven input tables registered as views under
their own names, what one job returns.  The SQL is written in the plain
join-and-union form, one aggregate per hour class, so that comparing it with
the Spark jobs checks the rewrites the jobs make (one scan per fact, summing
before joining, grouping sets instead of a union).  Hours are cast to double
at the end; rates divide doubles.
"""

from __future__ import annotations

# Shared building blocks, with the default settings written in.
_PERIODS = """
periods AS (
    SELECT * FROM (
        SELECT DISTINCT period_label, period_start, period_end, period_end_id, fiscal_period, fiscal_year
        FROM fiscal_calendar WHERE period_end <= DATE '{cutoff}'
    ) q
    ORDER BY period_end DESC, period_label DESC, period_start DESC, period_end_id DESC,
             fiscal_period DESC, fiscal_year DESC
    LIMIT 39
)"""

_SCOPED_TEMPLATE = """
scoped AS (
    SELECT o.entity, o.entity_program,
           CASE WHEN o.unit_id = 3 THEN 'Volunteer Resources' ELSE o.program END AS program,
           o.sub_program, h.cost_center, h.site AS hours_site, o.site AS org_site, o.unit_id,
           h.fiscal_year, h.fiscal_period, h.hour_code, h.actual_hours, h.budget_hours
    FROM {hours} h
    JOIN cost_centers c ON h.cost_center = c.cost_center
    JOIN units u ON u.cost_center_id = c.cost_center_id AND u.site = h.site
    JOIN org_programs o ON o.unit_id = u.unit_id
    WHERE o.entity IN ('Main Hospital') AND o.entity_program IN ('Acute Care', 'Community Care')
      AND h.fiscal_year >= 2015
)"""
_SCOPED = _SCOPED_TEMPLATE.format(hours="pay_hours")


def _grain(name: str, code_filter: str, site: str) -> str:
    return f"""
{name} AS (
    SELECT entity, program, sub_program, cost_center, {site} AS site, fiscal_year, fiscal_period,
           SUM(actual_hours) AS act, SUM(budget_hours) AS bud
    FROM scoped WHERE {code_filter}
    GROUP BY entity, program, sub_program, cost_center, {site}, fiscal_year, fiscal_period
)"""


_CASUAL = """
casual AS (
    SELECT o.entity, CASE WHEN o.unit_id = 3 THEN 'Volunteer Resources' ELSE o.program END AS program,
           o.sub_program, c.cost_center, c.site, c.fiscal_year, c.fiscal_period,
           SUM(c.productive_hours) AS cp, SUM(c.sick_hours) AS cs, SUM(c.overtime_hours) AS co
    FROM casual_hours c LEFT JOIN org_programs o ON c.unit_id = o.unit_id
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)"""


def _on(a: str, b: str, keys: tuple[str, ...], null_safe: bool = False) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f"{a}.{k} {op} {b}.{k}" for k in keys)


_K7 = ("entity", "program", "sub_program", "cost_center", "site", "fiscal_year", "fiscal_period")
_K6 = ("entity", "program", "cost_center", "site", "fiscal_year", "fiscal_period")


def _overtime_detail(strict: bool = False, net: bool = False) -> str:
    casual_keys = _K7 if strict else _K6
    prod = "prod_hrs" if strict else "prod_org"
    ot = "ot_hrs" if strict else "ot_org"
    productive = "p.act - COALESCE(c.cp, 0)" if net else "p.act"
    overtime = "COALESCE(o.act, 0) - COALESCE(c.co, 0)" if net else "COALESCE(o.act, 0)"
    return f"""
ot_detail AS (
    SELECT p.entity, p.program, p.sub_program, p.cost_center, p.site, p.fiscal_year, p.fiscal_period,
           {productive} AS productive_hours, COALESCE(c.cp, 0) AS casual_productive_hours,
           {overtime} AS overtime_hours, p.bud AS budget_productive_hours,
           COALESCE(o.bud, 0) AS budget_overtime_hours
    FROM {prod} p
    LEFT JOIN {ot} o ON {_on('p', 'o', _K7, strict)}
    LEFT JOIN casual c ON {_on('p', 'c', casual_keys, strict)}
)"""


def _sick_detail(strict: bool = False) -> str:
    keys = _K7 if strict else _K6
    return f"""
st_detail AS (
    SELECT p.entity, p.program, p.sub_program, p.cost_center, p.site, p.fiscal_year, p.fiscal_period,
           p.act - COALESCE(c.cp, 0) AS productive_hours, COALESCE(c.cp, 0) AS casual_productive_hours,
           COALESCE(s.act, 0) - COALESCE(c.cs, 0) AS sick_hours, c.cs AS casual_sick_hours,
           p.bud AS budget_productive_hours, COALESCE(s.bud, 0) AS budget_sick_hours
    FROM prod_hrs p
    LEFT JOIN sick s ON {_on('p', 's', keys, strict)}
    LEFT JOIN casual c ON {_on('p', 'c', keys, strict)}
)"""


def _owned(name: str, detail: str) -> str:
    return f"""
{name} AS (
    SELECT d.*,
           CASE WHEN d.cost_center IN ('0000420') AND d.site = '100' THEN 'Unallocated'
                ELSE m.director END AS director,
           CASE WHEN d.cost_center IN ('0000420') AND d.site = '100' THEN 'Unallocated'
                ELSE COALESCE(m.manager, m.director) END AS manager
    FROM {detail} d LEFT JOIN owner_map m ON d.cost_center = m.cost_center AND d.site = m.site
    WHERE d.program NOT IN ('Volunteer Services', 'Research Operations', 'Retail Food Services')
)"""


def _ratio(num: str, den: str) -> str:
    return (f"CASE WHEN SUM({den}) IS NULL THEN NULL WHEN SUM({den}) = 0 THEN 0.0 "
            f"ELSE CAST(SUM({num}) AS DOUBLE) / CAST(SUM({den}) AS DOUBLE) END")


def _level(owned: str, caption: str, measure: str, budget: str, rate: str, level: str) -> str:
    senior, junior, group = {
        "TOP": ("'ORG'", "director", "director"),
        "MIDDLE": ("director", "manager", "director, manager"),
        "BOTTOM": ("manager", "cost_center", "manager, cost_center"),
    }[level]
    return f"""
    SELECT fiscal_year, fiscal_period, '{level}' AS level, '{caption}' AS indicator_name,
           {senior} AS senior, {junior} AS junior,
           CAST(SUM({measure}) AS DOUBLE) AS {measure}, CAST(SUM({budget}) AS DOUBLE) AS {budget},
           CAST(SUM(productive_hours) AS DOUBLE) AS productive_hours,
           CAST(SUM(casual_productive_hours) AS DOUBLE) AS casual_productive_hours,
           CAST(SUM(budget_productive_hours) AS DOUBLE) AS budget_productive_hours,
           {_ratio(measure, 'productive_hours')} AS {rate}
    FROM {owned} GROUP BY fiscal_year, fiscal_period, {group}"""


def _rollup(name: str, owned: str, caption: str, measure: str, budget: str, rate: str, levels=("TOP", "MIDDLE", "BOTTOM")) -> str:
    body = "\n    UNION ALL".join(_level(owned, caption, measure, budget, rate, lv) for lv in levels)
    return f"\n{name} AS ({body}\n)"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CUTOFF = "2027-01-07"

_BASE_OT = [_SCOPED, _grain("prod_org", "hour_code <= 199", "org_site"),
            _grain("ot_org", "hour_code = 104", "org_site"), _CASUAL]
_BASE_OT_STRICT = [_SCOPED, _grain("prod_hrs", "hour_code <= 199", "hours_site"),
                   _grain("ot_hrs", "hour_code = 104", "hours_site"), _CASUAL]
_BASE_ST = [_SCOPED, _grain("prod_hrs", "hour_code <= 199", "hours_site"),
            _grain("sick", "hour_code = 206", "hours_site"), _CASUAL]

_OT_COLS = ("overtime_hours", "budget_overtime_hours", "overtime_rate")
_ST_COLS = ("sick_hours", "budget_sick_hours", "sick_rate")

REPORTING_PERIODS = _with(_PERIODS.format(cutoff=CUTOFF)) + "\nSELECT * FROM periods"

SCOPED_HOURS = _with(_SCOPED) + """
SELECT entity, entity_program, program, sub_program, cost_center, hours_site, org_site, unit_id,
       fiscal_year, fiscal_period, hour_code, CAST(actual_hours AS DOUBLE) AS actual_hours,
       CAST(budget_hours AS DOUBLE) AS budget_hours
FROM scoped"""

PRODUCTIVE_HOURS = _with(_SCOPED, _grain("prod_org", "hour_code <= 199", "org_site")) + """
SELECT entity, program, sub_program, cost_center, site, fiscal_year, fiscal_period,
       CAST(act AS DOUBLE) AS actual_hours, CAST(bud AS DOUBLE) AS budget_hours
FROM prod_org"""

OVERTIME_HOURS = _with(_SCOPED, _grain("ot_org", "hour_code = 104", "org_site")) + """
SELECT entity, program, sub_program, cost_center, site, fiscal_year, fiscal_period,
       CAST(act AS DOUBLE) AS overtime_hours, CAST(bud AS DOUBLE) AS budget_overtime_hours
FROM ot_org"""

SICK_HOURS = _with(_SCOPED, _grain("sick", "hour_code = 206", "hours_site")) + """
SELECT entity, program, sub_program, cost_center, site, fiscal_year, fiscal_period,
       CAST(act AS DOUBLE) AS sick_hours, CAST(bud AS DOUBLE) AS budget_sick_hours
FROM sick"""

CASUAL_TOTALS = _with(_CASUAL) + """
SELECT entity, program, sub_program, cost_center, site, fiscal_year, fiscal_period,
       CAST(cp AS DOUBLE) AS casual_productive_hours, CAST(cs AS DOUBLE) AS casual_sick_hours,
       CAST(co AS DOUBLE) AS casual_overtime_hours
FROM casual"""

_OT_DETAIL_SELECT = """
SELECT entity, program, sub_program, cost_center, site, fiscal_year, fiscal_period,
       CAST(productive_hours AS DOUBLE) AS productive_hours,
       CAST(casual_productive_hours AS DOUBLE) AS casual_productive_hours,
       CAST(overtime_hours AS DOUBLE) AS overtime_hours,
       CAST(budget_productive_hours AS DOUBLE) AS budget_productive_hours,
       CAST(budget_overtime_hours AS DOUBLE) AS budget_overtime_hours{extra}
FROM {src}"""

OVERTIME_DETAIL = _with(*_BASE_OT, _overtime_detail()) + _OT_DETAIL_SELECT.format(extra="", src="ot_detail")

SICK_DETAIL = _with(*_BASE_ST, _sick_detail()) + """
SELECT entity, program, cost_center, site, fiscal_year, fiscal_period,
       CAST(productive_hours AS DOUBLE) AS productive_hours,
       CAST(casual_productive_hours AS DOUBLE) AS casual_productive_hours,
       CAST(sick_hours AS DOUBLE) AS sick_hours, CAST(casual_sick_hours AS DOUBLE) AS casual_sick_hours,
       CAST(budget_productive_hours AS DOUBLE) AS budget_productive_hours,
       CAST(budget_sick_hours AS DOUBLE) AS budget_sick_hours
FROM st_detail"""

ASSIGN_OWNERS = _with(*_BASE_OT, _overtime_detail(), _owned("ot_owned", "ot_detail")) + _OT_DETAIL_SELECT.format(
    extra=", director, manager", src="ot_owned")


def _ot_rollup_sql(levels, strict=False, net=False, caption="Overtime rate") -> str:
    base = _BASE_OT_STRICT if strict else _BASE_OT
    return _with(*base, _overtime_detail(strict, net), _owned("ot_owned", "ot_detail"),
                 _rollup("ot_rollup", "ot_owned", caption, *_OT_COLS, levels=levels))


def _st_rollup_sql(strict=False) -> str:
    return _with(*_BASE_ST, _sick_detail(strict), _owned("st_owned", "st_detail"),
                 _rollup("st_rollup", "st_owned", "Sick rate", *_ST_COLS))


LEVEL_TOP = _ot_rollup_sql(("TOP",)) + "\nSELECT * FROM ot_rollup"
LEVEL_MIDDLE = _ot_rollup_sql(("MIDDLE",)) + "\nSELECT * FROM ot_rollup"
LEVEL_BOTTOM = _ot_rollup_sql(("BOTTOM",)) + "\nSELECT * FROM ot_rollup"
OVERTIME_ROLLUP = _ot_rollup_sql(("TOP", "MIDDLE", "BOTTOM")) + "\nSELECT * FROM ot_rollup"
SICK_ROLLUP = _st_rollup_sql() + "\nSELECT * FROM st_rollup"


def _ot_report(strict=False, net=False, caption="Overtime rate") -> str:
    return (_ot_rollup_sql(("TOP", "MIDDLE", "BOTTOM"), strict, net, caption) + "," +
            _PERIODS.format(cutoff=CUTOFF) +
            "\nSELECT d.period_label, d.period_end, r.* FROM ot_rollup r "
            "JOIN periods d ON r.fiscal_year = d.fiscal_year AND r.fiscal_period = d.fiscal_period")


def _st_report(strict=False) -> str:
    return (_st_rollup_sql(strict) + "," + _PERIODS.format(cutoff=CUTOFF) +
            "\nSELECT r.*, d.period_label, d.period_end FROM st_rollup r "
            "JOIN periods d ON r.fiscal_year = d.fiscal_year AND r.fiscal_period = d.fiscal_period")


OVERTIME_REPORT = _ot_report()
SICK_REPORT = _st_report()
OVERTIME_REPORT_STRICT = _ot_report(strict=True)
SICK_REPORT_STRICT = _st_report(strict=True)
OVERTIME_RATE_NET_OF_CASUAL = _ot_report(net=True, caption="Overtime rate excluding casual")


# ---------------------------------------------------------------------------
# Analytic views over the stages above.

def _ot_top_cte() -> str:
    return (",\not_top AS (SELECT fiscal_year, fiscal_period, junior AS director, overtime_hours, productive_hours, "
            "overtime_rate FROM ot_rollup WHERE level = 'TOP')")


_SCOPED_ONLY = _with(_SCOPED)

BUDGET_VARIANCE = _SCOPED_ONLY + """,
classes AS (
    SELECT cost_center, fiscal_year, fiscal_period, 'productive' AS hour_class, actual_hours, budget_hours
    FROM scoped WHERE hour_code <= 199
    UNION ALL
    SELECT cost_center, fiscal_year, fiscal_period, 'overtime', actual_hours, budget_hours
    FROM scoped WHERE hour_code = 104
    UNION ALL
    SELECT cost_center, fiscal_year, fiscal_period, 'sick', actual_hours, budget_hours
    FROM scoped WHERE hour_code = 206
),
g AS (
    SELECT cost_center, fiscal_year, fiscal_period, hour_class,
           CAST(SUM(actual_hours) AS DOUBLE) AS a, CAST(SUM(budget_hours) AS DOUBLE) AS b
    FROM classes GROUP BY 1, 2, 3, 4
)
SELECT cost_center, fiscal_year, fiscal_period, hour_class, a AS actual_hours, b AS budget_hours,
       a - b AS variance, CASE WHEN b IS NULL OR b = 0 THEN NULL ELSE (a - b) / b END AS variance_ratio
FROM g"""

ROLLING_OVERTIME_RATE = _ot_rollup_sql(("TOP",)) + _ot_top_cte() + """,
w AS (
    SELECT fiscal_year, fiscal_period, director,
           SUM(overtime_hours) OVER win AS window_overtime_hours,
           SUM(productive_hours) OVER win AS window_productive_hours,
           CAST(COUNT(*) OVER win AS INTEGER) AS periods_present
    FROM ot_top
    WINDOW win AS (PARTITION BY director ORDER BY fiscal_year * 13 + fiscal_period - 1
                   RANGE BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT fiscal_year, fiscal_period, director, window_overtime_hours, window_productive_hours,
       CASE WHEN window_productive_hours IS NULL THEN NULL WHEN window_productive_hours = 0 THEN 0.0
            ELSE window_overtime_hours / window_productive_hours END AS rolling_rate,
       periods_present
FROM w"""


def _both_rollups() -> str:
    return _with(*_BASE_OT, _overtime_detail(), _owned("ot_owned", "ot_detail"),
                 _rollup("ot_rollup", "ot_owned", "Overtime rate", *_OT_COLS),
                 _grain("prod_hrs", "hour_code <= 199", "hours_site"),
                 _grain("sick", "hour_code = 206", "hours_site"),
                 _sick_detail(), _owned("st_owned", "st_detail"),
                 _rollup("st_rollup", "st_owned", "Sick rate", *_ST_COLS))


YEAR_TO_DATE_RATES = _both_rollups() + """,
keys AS (
    SELECT fiscal_year, fiscal_period, junior AS director FROM ot_rollup WHERE level = 'TOP'
    UNION
    SELECT fiscal_year, fiscal_period, junior FROM st_rollup WHERE level = 'TOP'
),
ytd AS (
    SELECT k.fiscal_year, k.fiscal_period, k.director,
           COALESCE((SELECT SUM(o.overtime_hours) FROM ot_rollup o WHERE o.level = 'TOP'
                     AND o.junior IS NOT DISTINCT FROM k.director AND o.fiscal_year = k.fiscal_year
                     AND o.fiscal_period <= k.fiscal_period), 0) AS ytd_overtime_hours,
           COALESCE((SELECT SUM(o.productive_hours) FROM ot_rollup o WHERE o.level = 'TOP'
                     AND o.junior IS NOT DISTINCT FROM k.director AND o.fiscal_year = k.fiscal_year
                     AND o.fiscal_period <= k.fiscal_period), 0) AS ytd_productive_hours,
           COALESCE((SELECT SUM(s.sick_hours) FROM st_rollup s WHERE s.level = 'TOP'
                     AND s.junior IS NOT DISTINCT FROM k.director AND s.fiscal_year = k.fiscal_year
                     AND s.fiscal_period <= k.fiscal_period), 0) AS ytd_sick_hours,
           COALESCE((SELECT SUM(s.productive_hours) FROM st_rollup s WHERE s.level = 'TOP'
                     AND s.junior IS NOT DISTINCT FROM k.director AND s.fiscal_year = k.fiscal_year
                     AND s.fiscal_period <= k.fiscal_period), 0) AS ytd_net_productive_hours
    FROM keys k
)
SELECT fiscal_year, fiscal_period, director, ytd_overtime_hours, ytd_productive_hours,
       CASE WHEN ytd_productive_hours = 0 THEN 0.0 ELSE ytd_overtime_hours / ytd_productive_hours END,
       ytd_sick_hours, ytd_net_productive_hours,
       CASE WHEN ytd_net_productive_hours = 0 THEN 0.0 ELSE ytd_sick_hours / ytd_net_productive_hours END
FROM ytd"""

RATE_CHANGE = _both_rollups() + "," + _PERIODS.format(cutoff=CUTOFF) + """,
tops AS (
    SELECT 'overtime' AS report, fiscal_year, fiscal_period, junior AS director, overtime_rate AS rate,
           fiscal_year * 13 + fiscal_period - 1 AS idx FROM ot_rollup WHERE level = 'TOP'
    UNION ALL
    SELECT 'sick', fiscal_year, fiscal_period, junior, sick_rate, fiscal_year * 13 + fiscal_period - 1
    FROM st_rollup WHERE level = 'TOP'
)
SELECT t.report, t.fiscal_year, t.fiscal_period, t.director, t.rate, p.rate AS prev_rate,
       y.rate AS year_ago_rate, t.rate - p.rate AS change_prev, t.rate - y.rate AS change_year
FROM tops t
JOIN periods d ON d.fiscal_year = t.fiscal_year AND d.fiscal_period = t.fiscal_period
LEFT JOIN tops p ON p.report = t.report AND p.director IS NOT DISTINCT FROM t.director AND p.idx = t.idx - 1
LEFT JOIN tops y ON y.report = t.report AND y.director IS NOT DISTINCT FROM t.director AND y.idx = t.idx - 13"""

_KEPT = "program IS NOT NULL AND program NOT IN ('Volunteer Services', 'Research Operations', 'Retail Food Services')"

PROGRAM_RATES = _with(*_BASE_OT, _overtime_detail(), _grain("prod_hrs", "hour_code <= 199", "hours_site"),
                      _grain("sick", "hour_code = 206", "hours_site"), _sick_detail()) + f""",
o AS (SELECT program, fiscal_year, fiscal_period, SUM(overtime_hours) AS oh, SUM(productive_hours) AS ph
      FROM ot_detail WHERE {_KEPT} GROUP BY 1, 2, 3),
s AS (SELECT program, fiscal_year, fiscal_period, SUM(sick_hours) AS sh, SUM(productive_hours) AS nh
      FROM st_detail WHERE {_KEPT} GROUP BY 1, 2, 3)
SELECT COALESCE(o.program, s.program) AS program, COALESCE(o.fiscal_year, s.fiscal_year) AS fiscal_year,
       COALESCE(o.fiscal_period, s.fiscal_period) AS fiscal_period,
       CAST(o.oh AS DOUBLE), CAST(o.ph AS DOUBLE),
       CASE WHEN o.ph IS NULL THEN NULL WHEN o.ph = 0 THEN 0.0 ELSE CAST(o.oh AS DOUBLE) / CAST(o.ph AS DOUBLE) END,
       CAST(s.sh AS DOUBLE), CAST(s.nh AS DOUBLE),
       CASE WHEN s.nh IS NULL THEN NULL WHEN s.nh = 0 THEN 0.0 ELSE CAST(s.sh AS DOUBLE) / CAST(s.nh AS DOUBLE) END
FROM o FULL JOIN s ON o.program = s.program AND o.fiscal_year = s.fiscal_year AND o.fiscal_period = s.fiscal_period"""

SITE_RATES = _SCOPED_ONLY + """,
g AS (
    SELECT hours_site AS site, fiscal_year, fiscal_period,
           CAST(COALESCE(SUM(CASE WHEN hour_code <= 199 THEN actual_hours END), 0) AS DOUBLE) AS p,
           CAST(COALESCE(SUM(CASE WHEN hour_code = 104 THEN actual_hours END), 0) AS DOUBLE) AS o,
           CAST(COALESCE(SUM(CASE WHEN hour_code = 206 THEN actual_hours END), 0) AS DOUBLE) AS s
    FROM scoped GROUP BY 1, 2, 3
)
SELECT site, fiscal_year, fiscal_period, p, o, s,
       CASE WHEN p = 0 THEN 0.0 ELSE o / p END, CASE WHEN p = 0 THEN 0.0 ELSE s / p END
FROM g"""

CASUAL_SHARE = _with(_SCOPED, _grain("prod_org", "hour_code <= 199", "org_site"), _CASUAL) + """,
p AS (SELECT program, fiscal_year, fiscal_period, SUM(act) AS ph FROM prod_org GROUP BY 1, 2, 3),
c AS (SELECT program, fiscal_year, fiscal_period, SUM(cp) AS ch FROM casual GROUP BY 1, 2, 3)
SELECT p.program, p.fiscal_year, p.fiscal_period, CAST(p.ph AS DOUBLE), CAST(COALESCE(c.ch, 0) AS DOUBLE),
       CASE WHEN p.ph IS NULL THEN NULL WHEN p.ph = 0 THEN 0.0
            ELSE CAST(COALESCE(c.ch, 0) AS DOUBLE) / CAST(p.ph AS DOUBLE) END
FROM p LEFT JOIN c ON p.program IS NOT DISTINCT FROM c.program AND p.fiscal_year = c.fiscal_year
    AND p.fiscal_period = c.fiscal_period"""

OVERTIME_STREAKS = _ot_rollup_sql(("BOTTOM",)) + """,
per AS (
    SELECT junior AS cost_center, fiscal_year, fiscal_period, SUM(overtime_hours) AS oh,
           SUM(productive_hours) AS ph, fiscal_year * 13 + fiscal_period - 1 AS idx
    FROM ot_rollup GROUP BY 1, 2, 3
),
high AS (
    SELECT *, idx - ROW_NUMBER() OVER (PARTITION BY cost_center ORDER BY idx) AS run
    FROM per WHERE (CASE WHEN ph IS NULL THEN NULL WHEN ph = 0 THEN 0.0 ELSE oh / ph END) > 0.10
),
runs AS (
    SELECT cost_center, MIN(idx) AS s, MAX(idx) AS e, COUNT(*) AS n, SUM(oh) AS oh, SUM(ph) AS ph
    FROM high GROUP BY cost_center, run
)
SELECT cost_center, CAST(s // 13 AS INTEGER), CAST(s % 13 + 1 AS INTEGER), CAST(e // 13 AS INTEGER),
       CAST(e % 13 + 1 AS INTEGER), CAST(n AS INTEGER), oh, ph
FROM runs WHERE n >= 3"""

TOP_COST_CENTERS_BY_DIRECTOR = (_with(*_BASE_OT, _overtime_detail(), _owned("ot_owned", "ot_detail"))
                                + "," + _PERIODS.format(cutoff=CUTOFF) + """,
per AS (
    SELECT o.fiscal_year, o.fiscal_period, o.director, o.cost_center,
           CAST(SUM(o.overtime_hours) AS DOUBLE) AS oh, CAST(SUM(o.productive_hours) AS DOUBLE) AS ph
    FROM ot_owned o JOIN periods d ON d.fiscal_year = o.fiscal_year AND d.fiscal_period = o.fiscal_period
    GROUP BY 1, 2, 3, 4
),
ranked AS (
    SELECT *, oh / ph AS rate,
           ROW_NUMBER() OVER (PARTITION BY fiscal_year, fiscal_period, director
                              ORDER BY oh / ph DESC, cost_center ASC) AS rnk
    FROM per WHERE director IS NOT NULL AND ph >= 100
)
SELECT fiscal_year, fiscal_period, director, CAST(rnk AS INTEGER), cost_center, oh, ph, rate
FROM ranked WHERE rnk <= 5""")

OVERTIME_OUTLIERS = _SCOPED_ONLY + """,
per AS (
    SELECT cost_center, fiscal_year, fiscal_period, fiscal_year * 13 + fiscal_period - 1 AS idx,
           SUM(CASE WHEN hour_code <= 199 THEN actual_hours END) AS p,
           COALESCE(SUM(CASE WHEN hour_code = 104 THEN actual_hours END), 0) AS o
    FROM scoped GROUP BY 1, 2, 3
),
r AS (
    SELECT cost_center, fiscal_year, fiscal_period, idx,
           CASE WHEN p IS NULL OR p <= 0 THEN NULL ELSE CAST(o AS DOUBLE) / CAST(p AS DOUBLE) END AS rate
    FROM per
),
b AS (
    SELECT *, COUNT(rate) OVER win AS n, AVG(rate) OVER win AS m, STDDEV_POP(rate) OVER win AS sd
    FROM r WINDOW win AS (PARTITION BY cost_center ORDER BY idx RANGE BETWEEN 13 PRECEDING AND 1 PRECEDING)
)
SELECT cost_center, fiscal_year, fiscal_period, rate, m, sd, (rate - m) / sd
FROM b WHERE n >= 8 AND rate IS NOT NULL AND sd <> 0 AND ABS((rate - m) / sd) >= 3"""

BUDGET_RATE_REPORT = (_both_rollups() + "," + _PERIODS.format(cutoff=CUTOFF) + """,
t AS (
    SELECT 'overtime' AS report, fiscal_year, fiscal_period, junior AS director, overtime_rate AS rate,
           budget_overtime_hours AS bm, budget_productive_hours AS bp FROM ot_rollup WHERE level = 'TOP'
    UNION ALL
    SELECT 'sick', fiscal_year, fiscal_period, junior, sick_rate, budget_sick_hours, budget_productive_hours
    FROM st_rollup WHERE level = 'TOP'
),
r AS (
    SELECT t.*, CASE WHEN bp IS NULL THEN NULL WHEN bp = 0 THEN 0.0 ELSE bm / bp END AS budget_rate
    FROM t JOIN periods d ON d.fiscal_year = t.fiscal_year AND d.fiscal_period = t.fiscal_period
)
SELECT report, fiscal_year, fiscal_period, director, rate, budget_rate, rate - budget_rate FROM r""")

# ---------------------------------------------------------------------------
# Audits and profiles.

_DISTINCT_POSTINGS = "postings AS (SELECT DISTINCT * FROM pay_hours)"

PAY_RUN_TOTALS = "WITH " + _DISTINCT_POSTINGS + """
SELECT pay_date, site, CASE WHEN hour_code <= 199 THEN 'productive' ELSE 'non_productive' END AS hour_class,
       COUNT(*) AS postings, CAST(SUM(actual_hours) AS DOUBLE) AS actual_hours,
       COUNT(DISTINCT cost_center) AS cost_centers
FROM postings GROUP BY 1, 2, 3"""

UNRESOLVED_HOURS_AUDIT = """
WITH r AS (
    SELECT h.fiscal_year, h.actual_hours,
           CASE WHEN NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.cost_center = h.cost_center)
                    THEN 'no_cost_center'
                WHEN NOT EXISTS (SELECT 1 FROM cost_centers c JOIN units u ON u.cost_center_id = c.cost_center_id
                                 WHERE c.cost_center = h.cost_center AND u.site = h.site) THEN 'no_unit'
                WHEN NOT EXISTS (SELECT 1 FROM cost_centers c JOIN units u ON u.cost_center_id = c.cost_center_id
                                 JOIN org_programs o ON o.unit_id = u.unit_id
                                 WHERE c.cost_center = h.cost_center AND u.site = h.site) THEN 'no_program'
                WHEN NOT EXISTS (SELECT 1 FROM owner_map m WHERE m.cost_center = h.cost_center AND m.site = h.site)
                    THEN 'no_owner'
           END AS reason
    FROM pay_hours h
)
SELECT reason, fiscal_year, COUNT(*) AS rows, CAST(SUM(actual_hours) AS DOUBLE) AS actual_hours
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

GRAIN_MULTIPLICATION_AUDIT = _with(*_BASE_OT, _overtime_detail()) + """,
per AS (
    SELECT entity, program, cost_center, site, fiscal_year, fiscal_period, COUNT(*) AS detail_rows,
           COUNT(DISTINCT sub_program) AS sub_programs, SUM(casual_productive_hours) AS dc
    FROM ot_detail GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) > 1
),
c6 AS (SELECT entity, program, cost_center, site, fiscal_year, fiscal_period, SUM(cp) AS c
       FROM casual GROUP BY 1, 2, 3, 4, 5, 6)
SELECT p.entity, p.program, p.cost_center, p.site, p.fiscal_year, p.fiscal_period, p.detail_rows,
       p.sub_programs, CAST(p.dc - COALESCE(c.c, 0) AS DOUBLE)
FROM per p LEFT JOIN c6 c ON p.entity = c.entity AND p.program = c.program AND p.cost_center = c.cost_center
    AND p.site = c.site AND p.fiscal_year = c.fiscal_year AND p.fiscal_period = c.fiscal_period"""

CASUAL_ORPHAN_AUDIT = """
WITH r AS (
    SELECT h.fiscal_year, h.productive_hours,
           CASE WHEN NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_id = h.unit_id) THEN 'unknown_unit'
                WHEN NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_id = h.unit_id AND u.site = h.site)
                    THEN 'site_mismatch'
                WHEN NOT EXISTS (SELECT 1 FROM units u JOIN cost_centers c ON c.cost_center_id = u.cost_center_id
                                 WHERE u.unit_id = h.unit_id AND c.cost_center = h.cost_center)
                    THEN 'cost_center_mismatch'
           END AS issue
    FROM casual_hours h
)
SELECT issue, fiscal_year, COUNT(*) AS rows, CAST(SUM(productive_hours) AS DOUBLE) AS productive_hours
FROM r WHERE issue IS NOT NULL GROUP BY 1, 2"""

CALENDAR_VALIDATION = """
WITH per AS (
    SELECT fiscal_year, fiscal_period, COUNT(*) AS n, COUNT(DISTINCT calendar_date) AS nd,
           COUNT(DISTINCT (period_label, period_start, period_end, period_end_id)) AS nl,
           MIN(calendar_date) AS d0, MAX(calendar_date) AS d1, MIN(period_start) AS s, MAX(period_end) AS e,
           BOOL_OR(period_end_id IS NULL OR period_end_id <> CAST(strftime(period_end, '%Y%m%d') AS INTEGER)) AS bad_id
    FROM fiscal_calendar GROUP BY 1, 2
),
o AS (SELECT *, LAG(e) OVER (ORDER BY fiscal_year, fiscal_period) AS pe FROM per)
SELECT fiscal_year, fiscal_period, 'one_label' AS rule FROM o WHERE nl > 1
UNION ALL
SELECT fiscal_year, fiscal_period, 'days' FROM o
WHERE NOT COALESCE(n = nd AND n = date_diff('day', s, e) + 1 AND d0 = s AND d1 = e, FALSE)
UNION ALL
SELECT fiscal_year, fiscal_period, 'end_id' FROM o WHERE bad_id
UNION ALL
SELECT fiscal_year, fiscal_period, 'contiguous' FROM o WHERE pe IS NOT NULL AND NOT COALESCE(s = pe + 1, FALSE)
UNION ALL
SELECT fiscal_year, CAST(NULL AS INTEGER), 'count' FROM per GROUP BY fiscal_year HAVING COUNT(*) <> 13"""

POSTING_LAG_PROFILE = "WITH " + _DISTINCT_POSTINGS + """,
ends AS (SELECT DISTINCT fiscal_year, fiscal_period, period_end FROM fiscal_calendar),
l AS (
    SELECT p.posting_id, p.fiscal_year, p.fiscal_period, p.actual_hours,
           date_diff('day', e.period_end, CAST(p.posted_at AS DATE)) AS lag
    FROM postings p JOIN ends e ON e.fiscal_year = p.fiscal_year AND e.fiscal_period = p.fiscal_period
)
SELECT fiscal_year, fiscal_period,
       CASE WHEN lag < 0 THEN 'before_end' WHEN lag <= 7 THEN '0-7' WHEN lag <= 30 THEN '8-30'
            WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS band,
       COUNT(DISTINCT posting_id) AS rows, CAST(SUM(actual_hours) AS DOUBLE) AS actual_hours
FROM l GROUP BY 1, 2, 3"""

CODE_TEXT_AUDIT = r"""
WITH v AS (
    SELECT cost_center, COUNT(*) AS rows, CAST(SUM(actual_hours) AS DOUBLE) AS actual_hours
    FROM pay_hours GROUP BY cost_center
)
SELECT v.cost_center,
       CASE WHEN EXISTS (SELECT 1 FROM cost_centers c
                         WHERE regexp_replace(c.cost_center, '^\s+|\s+$', '', 'g')
                             = regexp_replace(v.cost_center, '^\s+|\s+$', '', 'g'))
            THEN 'trim_match' ELSE 'unknown' END AS status,
       v.rows, v.actual_hours
FROM v WHERE NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.cost_center = v.cost_center)"""

REVERSAL_SUMMARY = "WITH " + _DISTINCT_POSTINGS + """
SELECT cost_center, fiscal_year, COUNT(*) FILTER (WHERE actual_hours < 0) AS reversals,
       CAST(SUM(actual_hours) FILTER (WHERE actual_hours < 0) AS DOUBLE),
       CAST(SUM(actual_hours) FILTER (WHERE actual_hours > 0) AS DOUBLE),
       CAST(SUM(actual_hours) AS DOUBLE)
FROM postings GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE actual_hours < 0) > 0"""

DEDUP_POSTINGS = """
WITH a AS (SELECT fiscal_year, COUNT(*) AS rows, SUM(actual_hours) AS s FROM pay_hours GROUP BY 1),
d AS (SELECT fiscal_year, COUNT(*) AS n, SUM(actual_hours) AS s FROM (SELECT DISTINCT * FROM pay_hours) q GROUP BY 1)
SELECT a.fiscal_year, a.rows, d.n, a.rows - d.n, CAST(COALESCE(a.s - d.s, 0) AS DOUBLE)
FROM a JOIN d ON a.fiscal_year IS NOT DISTINCT FROM d.fiscal_year"""

HOT_COST_CENTER_PROFILE = """
WITH per AS (
    SELECT cost_center, COUNT(*) AS rows, CAST(SUM(actual_hours) AS DOUBLE) AS actual_hours,
           COUNT(DISTINCT site) AS sites
    FROM pay_hours GROUP BY cost_center
),
t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rows DESC, cost_center ASC NULLS LAST) AS rnk FROM per)
SELECT CAST(rnk AS INTEGER), cost_center, rows, rows / (SELECT CAST(COUNT(*) AS DOUBLE) FROM pay_hours),
       actual_hours, sites
FROM t WHERE rnk <= 20"""

APPROX_HEAVY_COST_CENTERS = """
SELECT cost_center, COUNT(*) AS est_rows FROM pay_hours GROUP BY cost_center
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM pay_hours)"""

CASUAL_EMPLOYEE_SUMMARY = """
SELECT employee_id, fiscal_year, CAST(SUM(productive_hours) AS DOUBLE), CAST(SUM(sick_hours) AS DOUBLE),
       CAST(SUM(overtime_hours) AS DOUBLE), COUNT(DISTINCT unit_id), COUNT(DISTINCT cost_center),
       COUNT(DISTINCT fiscal_period)
FROM (SELECT DISTINCT * FROM casual_hours) q GROUP BY 1, 2"""

CASUAL_CROSS_PROGRAM_STAFF = """
WITH l AS (
    SELECT DISTINCT c.employee_id, c.fiscal_year, c.fiscal_period,
           CASE WHEN o.unit_id = 3 THEN 'Volunteer Resources' ELSE o.program END AS program
    FROM casual_hours c JOIN org_programs o ON o.unit_id = c.unit_id
)
SELECT employee_id, fiscal_year, fiscal_period, COUNT(*) AS programs, list_sort(list(program)) AS program_list
FROM l WHERE program IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2"""

HOURS_BY_CODE_WIDE = "WITH " + _DISTINCT_POSTINGS + """,
g AS (
    SELECT cost_center, site, fiscal_year, fiscal_period,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code = 101), 0) AS a,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code = 104), 0) AS b,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code <= 199 AND hour_code NOT IN (101, 104)), 0) AS c,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code = 206), 0) AS d,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code = 201), 0) AS e,
           COALESCE(SUM(actual_hours) FILTER (WHERE hour_code > 199 AND hour_code NOT IN (201, 206)), 0) AS f
    FROM postings GROUP BY 1, 2, 3, 4
)
SELECT cost_center, site, fiscal_year, fiscal_period, CAST(a AS DOUBLE), CAST(b AS DOUBLE), CAST(c AS DOUBLE),
       CAST(d AS DOUBLE), CAST(e AS DOUBLE), CAST(f AS DOUBLE), CAST(a + b + c + d + e + f AS DOUBLE)
FROM g"""

BUDGET_FIT_BY_COST_CENTER = "WITH " + _DISTINCT_POSTINGS + """,
per AS (
    SELECT cost_center, fiscal_year, fiscal_period, CAST(SUM(actual_hours) AS DOUBLE) AS y,
           CAST(SUM(budget_hours) AS DOUBLE) AS x
    FROM postings WHERE hour_code <= 199 GROUP BY 1, 2, 3
)
SELECT cost_center, COUNT(*) AS n, regr_slope(y, x), regr_intercept(y, x), corr(x, y) * corr(x, y)
FROM per WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY cost_center
HAVING COUNT(*) >= 3 AND var_pop(x) > 0"""

PERIOD_COVERAGE = _with(_PERIODS.format(cutoff=CUTOFF)) + """,
g AS (
    SELECT fiscal_year, fiscal_period, COUNT(DISTINCT posting_id) AS n, COUNT(DISTINCT cost_center) AS c
    FROM pay_hours WHERE actual_hours IS NOT NULL GROUP BY 1, 2
)
SELECT p.period_label, p.fiscal_year, p.fiscal_period, p.period_end, COALESCE(g.n, 0), COALESCE(g.c, 0)
FROM periods p LEFT JOIN g ON g.fiscal_year = p.fiscal_year AND g.fiscal_period = p.fiscal_period"""

LOAD_DIMENSIONS = """
SELECT 'cost_centers' AS dimension, cost_center AS key, COUNT(*) AS rows,
       COUNT(DISTINCT (cost_center_id, cost_center, cost_center_name)) AS distinct_rows
FROM cost_centers WHERE cost_center IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'units', CAST(cost_center_id AS VARCHAR) || '|' || site, COUNT(*), COUNT(DISTINCT (unit_id, cost_center_id, site))
FROM units WHERE cost_center_id IS NOT NULL AND site IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'org_programs', CAST(unit_id AS VARCHAR), COUNT(*),
       COUNT(DISTINCT (unit_id, entity, entity_program, program, sub_program, site))
FROM org_programs WHERE unit_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'owner_map', cost_center || '|' || site, COUNT(*), COUNT(DISTINCT (cost_center, site, director, manager))
FROM owner_map WHERE cost_center IS NOT NULL AND site IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1"""

OWNER_HIERARCHY = """
WITH pairs AS (
    SELECT DISTINCT c.cost_center, u.site FROM units u JOIN cost_centers c ON c.cost_center_id = u.cost_center_id
)
SELECT p.cost_center, p.site,
       CASE WHEN p.cost_center IN ('0000420') AND p.site = '100' THEN 'Unallocated' ELSE m.director END,
       CASE WHEN p.cost_center IN ('0000420') AND p.site = '100' THEN 'Unallocated'
            ELSE COALESCE(m.manager, m.director) END,
       CASE WHEN p.cost_center IN ('0000420') AND p.site = '100' THEN 'override'
            WHEN m.cost_center IS NOT NULL THEN 'map' ELSE 'unmapped' END
FROM pairs p LEFT JOIN owner_map m ON m.cost_center = p.cost_center AND m.site = p.site"""

UNIT_DIMENSION = """
SELECT u.unit_id, u.cost_center_id, c.cost_center, u.site, o.entity, o.entity_program,
       CASE WHEN o.unit_id = 3 THEN 'Volunteer Resources' ELSE o.program END, o.sub_program,
       o.site AS org_site, m.director, m.manager
FROM units u
LEFT JOIN cost_centers c ON c.cost_center_id = u.cost_center_id
LEFT JOIN org_programs o ON o.unit_id = u.unit_id
LEFT JOIN owner_map m ON m.cost_center = c.cost_center AND m.site = u.site"""


# ---------------------------------------------------------------------------
# Scheduled runs, point-in-time views and ingestion.

_REFRESH_SELECT = """
SELECT '{report}' AS report, d.period_label, d.period_end, r.fiscal_year, r.fiscal_period, r.level,
       r.indicator_name, r.senior, r.junior, r.{measure} AS measure_hours, r.{budget} AS budget_measure_hours,
       r.productive_hours, r.casual_productive_hours, r.budget_productive_hours, r.{rate} AS rate
FROM {rollup} r JOIN periods d ON r.fiscal_year = d.fiscal_year AND r.fiscal_period = d.fiscal_period"""

WORKFORCE_REPORTS_REFRESH = (_both_rollups() + "," + _PERIODS.format(cutoff=CUTOFF)
                             + _REFRESH_SELECT.format(report="overtime", measure="overtime_hours",
                                                      budget="budget_overtime_hours", rate="overtime_rate",
                                                      rollup="ot_rollup")
                             + "\nUNION ALL" + _REFRESH_SELECT.format(report="sick", measure="sick_hours",
                                                                      budget="budget_sick_hours", rate="sick_rate",
                                                                      rollup="st_rollup"))

INCREMENTAL_REPORT_REFRESH = WORKFORCE_REPORTS_REFRESH

LEVEL_TOTALS_CHECK = f"""
WITH r AS ({WORKFORCE_REPORTS_REFRESH}),
s AS (
    SELECT report, fiscal_year, fiscal_period, level, SUM(measure_hours) AS m, SUM(productive_hours) AS p,
           SUM(budget_productive_hours) AS b
    FROM r GROUP BY 1, 2, 3, 4
)
SELECT a.report, a.fiscal_year, a.fiscal_period, a.level, a.m, a.p, a.b,
       NOT EXISTS (
           SELECT 1 FROM s o WHERE o.report = a.report AND o.fiscal_year = a.fiscal_year
             AND o.fiscal_period = a.fiscal_period AND o.level <> a.level
             AND ((a.m IS NULL) <> (o.m IS NULL) OR abs(a.m - o.m) > 1e-9 * greatest(abs(a.m), abs(o.m))
               OR (a.p IS NULL) <> (o.p IS NULL) OR abs(a.p - o.p) > 1e-9 * greatest(abs(a.p), abs(o.p))
               OR (a.b IS NULL) <> (o.b IS NULL) OR abs(a.b - o.b) > 1e-9 * greatest(abs(a.b), abs(o.b)))
       ) AS consistent
FROM s a"""


def _point_in_time(known_at: str, cutoff: str) -> str:
    hours = f"(SELECT * FROM pay_hours WHERE posted_at < TIMESTAMP '{known_at}')"
    base = [_SCOPED_TEMPLATE.format(hours=hours), _grain("prod_org", "hour_code <= 199", "org_site"),
            _grain("ot_org", "hour_code = 104", "org_site"), _CASUAL]
    return (_with(*base, _overtime_detail(), _owned("ot_owned", "ot_detail"),
                  _rollup("ot_rollup", "ot_owned", "Overtime rate", *_OT_COLS))
            + "," + _PERIODS.format(cutoff=cutoff)
            + "\nSELECT d.period_label, d.period_end, r.* FROM ot_rollup r "
              "JOIN periods d ON r.fiscal_year = d.fiscal_year AND r.fiscal_period = d.fiscal_period")


POINT_IN_TIME_OVERTIME_REPORT = _point_in_time("2026-07-01 00:00:00", "2026-06-30")


def _diff(a: str, b: str) -> str:
    return (f"(NOT ({a} IS NULL AND {b} IS NULL) AND (({a} IS NULL) <> ({b} IS NULL) "
            f"OR abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b}))))")


OVERTIME_RESTATEMENTS = f"""
WITH o AS ({_point_in_time("2026-10-01 00:00:00", "2026-09-30")}),
n AS ({_point_in_time("2027-01-08 00:00:00", "2026-09-30")}),
j AS (
    SELECT o.fiscal_year AS oy, n.fiscal_year AS ny, o.fiscal_period AS op, n.fiscal_period AS np,
           o.level AS ol, n.level AS nl, o.senior AS os, n.senior AS ns, o.junior AS oj, n.junior AS nj,
           o.overtime_hours AS a1, n.overtime_hours AS b1, o.productive_hours AS a2, n.productive_hours AS b2,
           o.overtime_rate AS a3, n.overtime_rate AS b3, o.level IS NOT NULL AS has_old, n.level IS NOT NULL AS has_new
    FROM o FULL JOIN n ON o.fiscal_year = n.fiscal_year AND o.fiscal_period = n.fiscal_period
        AND o.level = n.level AND o.senior IS NOT DISTINCT FROM n.senior AND o.junior IS NOT DISTINCT FROM n.junior
)
SELECT COALESCE(ny, oy), COALESCE(np, op), COALESCE(nl, ol), CASE WHEN has_new THEN ns ELSE os END,
       CASE WHEN has_new THEN nj ELSE oj END,
       CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'removed' ELSE 'changed' END,
       a1, b1, a2, b2, a3, b3
FROM j WHERE {_diff('a1', 'b1')} OR {_diff('a2', 'b2')} OR {_diff('a3', 'b3')}"""

INGEST_PAY_HOURS = """
SELECT DISTINCT h.* FROM pay_hours h
WHERE h.fiscal_year IS NOT NULL AND h.fiscal_period IS NOT NULL
  AND EXISTS (SELECT 1 FROM fiscal_calendar c WHERE c.fiscal_year = h.fiscal_year
              AND c.fiscal_period = h.fiscal_period)
  AND h.hour_code BETWEEN 100 AND 299 AND h.cost_center IS NOT NULL AND h.site IS NOT NULL"""

INGEST_CASUAL_HOURS = """
SELECT DISTINCT h.* FROM casual_hours h
WHERE EXISTS (SELECT 1 FROM units u WHERE u.unit_id = h.unit_id)
  AND EXISTS (SELECT 1 FROM fiscal_calendar c WHERE c.fiscal_year = h.fiscal_year
              AND c.fiscal_period = h.fiscal_period)
  AND NOT (h.productive_hours IS NULL AND h.sick_hours IS NULL AND h.overtime_hours IS NULL)"""

UPSERT_PAY_HOURS = "SELECT DISTINCT * FROM pay_hours"

# ---------------------------------------------------------------------------
# Streaming jobs, stated over their whole input.

STREAM_PERIOD_HOURS = "WITH " + _DISTINCT_POSTINGS + """
SELECT cost_center, site, fiscal_year, fiscal_period, hour_code, COUNT(*) AS postings,
       CAST(SUM(actual_hours) AS DOUBLE), CAST(SUM(budget_hours) AS DOUBLE), MAX(posted_at)
FROM postings GROUP BY 1, 2, 3, 4, 5"""

STREAM_CLOSED_PERIOD_HOURS = "WITH " + _DISTINCT_POSTINGS + """,
ends AS (SELECT DISTINCT fiscal_year, fiscal_period, period_end FROM fiscal_calendar),
p AS (
    SELECT p.*, p.posted_at < CAST(e.period_end + 15 AS TIMESTAMP) AS on_time
    FROM postings p JOIN ends e ON e.fiscal_year = p.fiscal_year AND e.fiscal_period = p.fiscal_period
)
SELECT fiscal_year, fiscal_period, hour_code, COUNT(*) FILTER (WHERE on_time),
       COUNT(*) FILTER (WHERE NOT on_time),
       CAST(SUM(actual_hours) FILTER (WHERE on_time) AS DOUBLE),
       CAST(SUM(budget_hours) FILTER (WHERE on_time) AS DOUBLE)
FROM p GROUP BY 1, 2, 3"""

BUDGET_RATE_ROLLUP = f"""
WITH r AS ({WORKFORCE_REPORTS_REFRESH})
SELECT report, period_label, period_end, fiscal_year, fiscal_period, level, senior, junior, rate AS actual_rate,
       CASE WHEN budget_productive_hours IS NULL THEN NULL WHEN budget_productive_hours = 0 THEN 0.0
            ELSE budget_measure_hours / budget_productive_hours END AS budget_rate,
       rate - CASE WHEN budget_productive_hours IS NULL THEN NULL WHEN budget_productive_hours = 0 THEN 0.0
                   ELSE budget_measure_hours / budget_productive_hours END AS gap
FROM r"""

MANAGER_SPAN = (_with(*_BASE_OT, _overtime_detail(), _owned("ot_owned", "ot_detail"))
                + "," + _PERIODS.format(cutoff=CUTOFF) + f"""
SELECT d.period_label, d.period_end, o.fiscal_year, o.fiscal_period, o.manager,
       CAST(COUNT(DISTINCT o.director) AS INTEGER) AS directors,
       CAST(COUNT(DISTINCT o.cost_center) AS INTEGER) AS cost_centers,
       CAST(COUNT(DISTINCT o.site) AS INTEGER) AS sites,
       CAST(SUM(o.productive_hours) AS DOUBLE) AS productive_hours,
       CAST(SUM(o.overtime_hours) AS DOUBLE) AS overtime_hours,
       {_ratio('o.overtime_hours', 'o.productive_hours')} AS overtime_rate
FROM ot_owned o JOIN periods d ON d.fiscal_year = o.fiscal_year AND d.fiscal_period = o.fiscal_period
GROUP BY d.period_label, d.period_end, o.fiscal_year, o.fiscal_period, o.manager""")


FINAL_HOURS_ESTIMATE = "WITH " + _PERIODS.format(cutoff=CUTOFF) + """,
known AS (
    SELECT DISTINCT h.posting_id, h.fiscal_year, h.fiscal_period, h.hour_code, h.actual_hours, h.posted_at
    FROM pay_hours h JOIN cost_centers c ON h.cost_center = c.cost_center
    JOIN units u ON u.cost_center_id = c.cost_center_id AND u.site = h.site JOIN org_programs o ON o.unit_id = u.unit_id
    WHERE o.entity = 'Main Hospital' AND o.entity_program IN ('Acute Care', 'Community Care')
      AND h.fiscal_year >= 2015 AND h.posted_at < TIMESTAMP '2027-01-08'
),
classes AS (SELECT UNNEST(['productive', 'overtime', 'sick']) AS hour_class),
grid AS (SELECT *, DATE '2027-01-08' - period_end AS days FROM periods CROSS JOIN classes),
lines AS (
    SELECT g.fiscal_year, g.fiscal_period, g.hour_class, g.days, g.period_end, k.actual_hours, k.posted_at
    FROM grid g JOIN known k USING (fiscal_year, fiscal_period)
    WHERE CASE g.hour_class WHEN 'productive' THEN k.hour_code <= 199 WHEN 'overtime' THEN k.hour_code = 104 ELSE k.hour_code = 206 END
),
settled AS (SELECT * FROM lines WHERE days >= 420),
shares AS (
    SELECT g.fiscal_year, g.fiscal_period, g.hour_class,
           CASE WHEN g.days >= 420 THEN 1.0 ELSE (
               SELECT CAST(SUM(s.actual_hours) FILTER (s.posted_at < s.period_end + CAST(g.days AS INTEGER)) AS DOUBLE)
                      / NULLIF(CAST(SUM(s.actual_hours) AS DOUBLE), 0)
               FROM settled s WHERE s.hour_class = g.hour_class) END AS completeness
    FROM grid g
),
posted AS (SELECT fiscal_year, fiscal_period, hour_class, CAST(SUM(actual_hours) AS DOUBLE) AS posted_hours FROM lines GROUP BY ALL)
SELECT fiscal_year, fiscal_period, hour_class, posted_hours, completeness,
       posted_hours / NULLIF(completeness, 0) AS estimated_hours
FROM shares LEFT JOIN posted USING (fiscal_year, fiscal_period, hour_class)"""


def _step(report: str, step: int, name: str, rows: str, productive: str, measure: str) -> str:
    return f"""
    SELECT '{report}' AS report, fiscal_year, {step} AS step, '{name}' AS step_name,
           CAST(SUM({productive}) AS DOUBLE) AS productive, CAST(SUM({measure}) AS DOUBLE) AS measure
    FROM {rows} GROUP BY fiscal_year"""


def _reconciliation_steps() -> str:
    steps = []
    for report, code, short in (("overtime", 104, "ot"), ("sick", 206, "st")):
        productive, measure = (f"CASE WHEN hour_code {test} THEN actual_hours END" for test in ("<= 199", f"= {code}"))
        raw = [("payroll", "postings"), ("delivered", "pay_hours"), ("resolved", "resolved"), ("scoped", "scoped")]
        steps += [_step(report, i, name, rows, productive, measure) for i, (name, rows) in enumerate(raw, 1)]
        done = [("detail", f"{short}_detail"), ("kept", f"{short}_kept"), ("reported", f"(SELECT * FROM {short}_rollup WHERE level = 'TOP')")]
        steps += [_step(report, i, name, rows, "productive_hours", f"{report}_hours") for i, (name, rows) in enumerate(done, 5)]
    return "\n    UNION ALL".join(steps)


REPORT_RECONCILIATION = _both_rollups() + f""",
postings AS (SELECT DISTINCT * FROM pay_hours),
resolved AS (
    SELECT h.* FROM pay_hours h JOIN cost_centers c ON h.cost_center = c.cost_center
    JOIN units u ON u.cost_center_id = c.cost_center_id AND u.site = h.site JOIN org_programs o ON o.unit_id = u.unit_id
),
ot_kept AS (SELECT * FROM ot_detail WHERE {_KEPT}),
st_kept AS (SELECT * FROM st_detail WHERE {_KEPT}),
steps AS ({_reconciliation_steps()}
),
names AS (SELECT DISTINCT report, step, step_name FROM steps),
years AS (SELECT DISTINCT fiscal_year FROM pay_hours WHERE fiscal_year >= 2015),
filled AS (
    SELECT n.report, y.fiscal_year, n.step, n.step_name, COALESCE(s.productive, 0) AS p, COALESCE(s.measure, 0) AS m
    FROM names n CROSS JOIN years y
    LEFT JOIN steps s ON s.report = n.report AND s.step = n.step AND s.fiscal_year = y.fiscal_year
)
SELECT report, fiscal_year, step, step_name,
       ROUND(p, 2) AS productive_hours, ROUND(p - LAG(p) OVER w, 2) AS productive_change,
       ROUND(m, 2) AS measure_hours, ROUND(m - LAG(m) OVER w, 2) AS measure_change
FROM filled WINDOW w AS (PARTITION BY report, fiscal_year ORDER BY step)"""

_TEXT_COLUMNS = {
    "pay_hours": ("cost_center", "site"), "casual_hours": ("cost_center", "site"), "cost_centers": ("cost_center",),
    "units": ("site",), "org_programs": ("entity", "entity_program", "program", "sub_program", "site"),
    "owner_map": ("cost_center", "site", "director", "manager"),
}

CONFORM_TEXT_KEYS = "WITH found AS (" + " UNION ALL ".join(
    f"SELECT '{column}' AS field, {column} AS value FROM {table} WHERE {column} IS NOT NULL"
    for table, columns in _TEXT_COLUMNS.items() for column in columns
) + """),
spellings AS (
    SELECT field, RTRIM(value, ' ') AS spelling, COUNT(*) AS uses FROM found GROUP BY ALL
),
best AS (
    SELECT field, LOWER(spelling) AS same, spelling AS new_value FROM spellings
    QUALIFY ROW_NUMBER() OVER (PARTITION BY field, LOWER(spelling) ORDER BY uses DESC, spelling DESC) = 1
)
SELECT f.field, f.value, b.new_value, COUNT(*) AS rows
FROM found f JOIN best b ON b.field = f.field AND b.same = LOWER(RTRIM(f.value, ' '))
WHERE f.value <> b.new_value GROUP BY ALL"""
