"""DuckDB statement of what ``severe_risk_combinations`` returns."""

from __future__ import annotations

from crashlens.plans.combinations import CONDITIONS
from crashlens.plans.riders_sql import SPEEDING
from crashlens.plans.sql_rules import RIDERS_CTE, in_list_sql, with_sql

_VALUES = {"Biker_Alcohol": "CASE Biker_Alcohol WHEN 0 THEN '0' WHEN 1 THEN '1' END", "speeding": f"CAST({SPEEDING} AS VARCHAR)"}
_PARTS = " UNION ALL ".join(
    f"SELECT id, severe, '{name}' AS f, '{name}=' || v AS p FROM (SELECT id, severe, {_VALUES.get(name, name)} AS v FROM n) WHERE v IN {in_list_sql(levels)}"
    for name, levels in CONDITIONS.items()
)

SEVERE_RISK_COMBINATIONS_SQL = with_sql(
    RIDERS_CTE,
    "n AS (SELECT *, row_number() OVER () AS id FROM riders)",
    f"l AS ({_PARTS})",
    "one AS (SELECT p, 100.0::DOUBLE * count_if(severe) / count(*) AS r FROM l GROUP BY 1)",
    "two AS (SELECT a.p AS p, b.p AS q, count(*) AS n, count_if(a.severe) AS s, 100.0::DOUBLE * s / count(*) AS r "
    "FROM l a JOIN l b ON a.id = b.id AND a.f < b.f GROUP BY 1, 2)",
    "three AS (SELECT a.p AS p, b.p AS q, c.p AS t, count(*) AS n, count_if(a.severe) AS s, 100.0::DOUBLE * s / count(*) AS r "
    "FROM l a JOIN l b ON a.id = b.id AND a.f < b.f JOIN l c ON b.id = c.id AND b.f < c.f GROUP BY 1, 2, 3)",
) + (
    "SELECT two.p || ' & ' || q AS combination, 2 AS size, n AS rows, s AS severe, two.r AS severe_rate, two.r - greatest(x.r, y.r) AS uplift "
    "FROM two JOIN one x ON x.p = two.p JOIN one y ON y.p = q WHERE n >= 50 UNION ALL "
    "SELECT three.p || ' & ' || three.q || ' & ' || t, 3, three.n, three.s, three.r, three.r - greatest(x.r, y.r, z.r, u.r, v.r, w.r) "
    "FROM three JOIN one x ON x.p = three.p JOIN one y ON y.p = three.q JOIN one z ON z.p = t "
    "JOIN two u ON u.p = three.p AND u.q = three.q JOIN two v ON v.p = three.p AND v.q = t JOIN two w ON w.p = three.q AND w.q = t "
    "WHERE three.n >= 50"
)
